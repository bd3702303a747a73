"""Publishing pipelines: all-or-nothing writes, restartable ingest,
migrations and latest-wins merges, over the small landed table set."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows, table_root
from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import merges
from gridspread.plans import ingest, migrate, publish
from gridspread.schemas import FACT_COLUMNS
from gridspread.sources import staging
from gridspread.sources.tables import committed_versions, has_table, publish_tables, read_current


def fresh_warehouse() -> str:
    return tempfile.mkdtemp(prefix="gridspread-test-wh-")


@pytest.fixture(scope="module")
def inputs(spark):
    return MarketInputs(spark, table_root("sf0.01"))


def landed(m):
    return (m.calls, m.table("price_records"), m.table("fuel_records"), m.table("demand_records"))


def test_ingest_then_resume_after_stops(spark, inputs):
    wh = fresh_warehouse()
    counts = {r.table_name: r.row_count for r in ingest.ingest_feeds(spark, *landed(inputs), wh).collect()}
    assert counts["stg_system_prices"] == inputs.stg_prices.count()

    wh2 = fresh_warehouse()
    for stops in (1, 2):
        with pytest.raises(ingest.IngestStopped):
            ingest.resume_ingest(spark, *landed(inputs), wh2, days_per_batch=2, stop_after_batches=stops)
    resumed = {r.table_name: r.row_count for r in
               ingest.resume_ingest(spark, *landed(inputs), wh2, days_per_batch=2).collect()}
    assert resumed == counts
    for name in ingest.STAGING_TABLES:
        assert spark_rows(read_current(spark, wh2, name)) == spark_rows(read_current(spark, wh, name))
    again = {r.table_name: r.row_count for r in
             ingest.resume_ingest(spark, *landed(inputs), wh2, days_per_batch=2).collect()}
    assert again == counts


def test_bad_envelope_writes_nothing(spark, inputs):
    wh = fresh_warehouse()
    # a made-up later call whose response lacks the data member
    t = dt.datetime(2030, 1, 1)
    bad_call = spark.createDataFrame(
        [(999999, "system_prices", dt.date(2024, 4, 1), "u", "format=json&x=1", t, 200, 1, '{"oops": 1}')],
        inputs.calls.schema)
    with pytest.raises(RuntimeError, match="999999"):
        ingest.ingest_feeds(spark, inputs.calls.unionByName(bad_call), *landed(inputs)[1:], wh)
    assert not any(has_table(spark, wh, n) for n in ingest.STAGING_TABLES)


def test_reversed_range_writes_empty_tables(spark, inputs):
    wh = fresh_warehouse()
    out = ingest.ingest_feeds(spark, *landed(inputs), wh, date_from="2024-04-05", date_to="2024-04-01")
    assert {r.table_name: r.row_count for r in out.collect()} == {
        "stg_system_prices": 0, "stg_fuel_mix": 0, "stg_demand_indo": 0}
    assert read_current(spark, wh, "stg_fuel_mix").columns == ["date", "settlement_period", "fuel_type",
                                                                "generation_mw"]


def test_tables_of_a_run_appear_together(spark):
    """A write that fails after another table was written shows neither."""
    wh = fresh_warehouse()
    old, new = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))
    publish_tables(spark, {"first": old, "second": old}, wh)
    failing = new.select(F.raise_error(F.lit("stopped")).cast("int").alias("v"))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"first": new, "second": failing}, wh)
    assert [read_current(spark, wh, name).first().v for name in ("first", "second")] == [1, 1]
    publish_tables(spark, {"first": new, "second": new}, wh)
    publish_tables(spark, {"first": new}, wh, mode="append")
    assert [[r.v for r in read_current(spark, wh, name).collect()] for name in ("first", "second")] == [[2, 2], [2]]


def test_failed_gate_keeps_published_fact(spark, inputs):
    wh = fresh_warehouse()
    publish.publish_fact(spark, inputs.fact_rows, wh)
    before = committed_versions(spark, wh, publish.FACT_TABLE)
    bad = inputs.fact_rows.withColumn("settlement_period", F.lit(51))
    with pytest.raises(RuntimeError, match="outside"):
        publish.publish_fact(spark, bad, wh)
    assert committed_versions(spark, wh, publish.FACT_TABLE) == before
    assert read_current(spark, wh, publish.FACT_TABLE).count() == inputs.fact_rows.count()


def test_upsert_replaces_only_range(spark, inputs):
    wh = fresh_warehouse()
    publish.publish_fact(spark, inputs.fact_rows, wh)
    day = dt.date(2024, 4, 1)
    changed = inputs.fact_rows.where(F.col("date") == day).withColumn("sbp_gbp_mwh", F.lit(1.0))
    merged = publish.upsert_fact_days(spark, changed, wh, day, day)
    assert merged.where(F.col("date") == day).agg(F.max("sbp_gbp_mwh")).first()[0] == 1.0
    others = merged.where(F.col("date") != day)
    assert spark_rows(others.select(*FACT_COLUMNS)) == spark_rows(
        inputs.fact_rows.where(F.col("date") != day))
    # a range with no new rows empties those dates
    emptied = publish.upsert_fact_days(spark, changed.where(F.lit(False)), wh, day, day)
    assert emptied.where(F.col("date") == day).count() == 0


def test_views_follow_published_fact(spark, inputs):
    wh = fresh_warehouse()
    publish.publish_fact(spark, inputs.fact_rows, wh)
    counts = {r.view_name: r.row_count for r in publish.publish_analysis_views(spark, wh).collect()}
    assert counts["carbon_quartiles"] == 1
    assert counts["price_duration"] == spark.table("price_duration").count()


def test_migration_refuses_constraint_breaks(spark):
    m = MarketInputs(spark, table_root("odd"))
    legacy = {t: m.table(t) for t in ("system_prices", "fuel_mix", "demand_indo", "commodity_prices")}
    wh = fresh_warehouse()
    with pytest.raises(RuntimeError, match="breaks constraints"):
        migrate.migrate_tables(spark, legacy, wh)
    assert not any(has_table(spark, wh, t) for t in migrate.SOURCES)


def test_merge_order_and_split_do_not_matter(spark, inputs):
    typed = staging.typed_prices(inputs.table("price_records"))
    keys, order, values = merges.PRICE_KEYS, merges.price_order(), merges.PRICE_VALUES
    early = typed.where(F.col("landed_at") < F.lit(dt.datetime(2024, 4, 3)))
    late = typed.where(~(F.col("landed_at") < F.lit(dt.datetime(2024, 4, 3))))

    def merged(*batches):
        table = None
        for batch in batches:
            rows = batch.select(*keys, *values)
            table = merges.latest_per_key(rows if table is None else table.unionByName(rows), keys, order, values)
        return table

    whole, forward, backward = merged(typed), merged(early, late), merged(late, early)
    replayed = merged(early, late, late)
    assert spark_rows(forward) == spark_rows(whole) == spark_rows(backward) == spark_rows(replayed)


def test_resume_drops_rows_of_a_call_superseded_later(spark, inputs):
    wh = fresh_warehouse()
    ingest.resume_ingest(spark, *landed(inputs), wh)
    first = read_current(spark, wh, "stg_system_prices")
    day = dt.date(2024, 4, 1)
    old = inputs.calls.where((F.col("feed") == "system_prices") & (F.col("request_day") == day)).orderBy(
        F.col("fetched_at").desc()).first()
    # a made-up later call of the same feed, day and query, with one revised record
    later = spark.createDataFrame(
        [(888888, "system_prices", day, old.url, old.query, dt.datetime(2030, 1, 1), 200, 9, None)],
        inputs.calls.schema)
    record = spark.createDataFrame(
        [(888888, "2024-04-01", "1", "1.25", "1.00", dt.datetime(2030, 1, 1))], inputs.table("price_records").schema)
    calls2 = inputs.calls.unionByName(later)
    prices2 = inputs.table("price_records").unionByName(record)
    ingest.resume_ingest(spark, calls2, prices2, *landed(inputs)[2:], wh)
    staged = read_current(spark, wh, "stg_system_prices")
    on_day = staged.where(F.col("date") == day).collect()
    assert [(r.settlement_period, r.sbp_gbp_mwh) for r in on_day] == [(1, 1.25)]
    assert staged.where(F.col("date") != day).count() == first.where(F.col("date") != day).count()


def test_day_partitioned_merge_rewrites_only_touched_days(spark, inputs):
    from gridspread.plans import merges as merge_plans
    wh = fresh_warehouse()
    recs = inputs.table("price_records")
    cut = F.col("landed_at") < F.lit(dt.datetime(2024, 4, 3))
    merge_plans.merge_price_batch(spark, wh, recs.where(cut))
    first_days = merge_plans.current_days(spark, f"{wh}/{merge_plans.PRICE_TABLE}")
    second = merge_plans.merge_price_batch(spark, wh, recs.where(~cut))
    days = merge_plans.current_days(spark, f"{wh}/{merge_plans.PRICE_TABLE}")
    whole = merge_plans.merge_price_batch(spark, fresh_warehouse(), recs)
    assert spark_rows(second) == spark_rows(whole)
    # days the second batch did not touch still point at the first generation
    late_days = {str(r.date) for r in staging.typed_prices(recs.where(~cut)).select("date").distinct().collect()}
    for d, path in days.items():
        if d not in late_days:
            assert path == first_days[d]
