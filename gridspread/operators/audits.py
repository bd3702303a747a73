"""Audits of the landed feeds and the staged readings.

These explain the numbers the staging jobs produce: which calls counted,
what was dropped or would fail, how many units reported and how late.
Each is a grouped aggregate; record tables are reduced per call
(``request_id``) before they meet the call log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions import text as tx
from gridspread.functions.legacy import leading_number_state
from gridspread.functions.reporting import count_where
from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES
from gridspread.sources.feeds import counting_calls, envelope_outcome, records_of_counting_calls


def _date_fails(c) -> F.Column:
    prefix = F.regexp_extract(c, tx.ISO_DATE_PREFIX, 1)
    return c.isNotNull() & F.try_to_date(prefix, "yyyy-MM-dd").isNull()


def _period_fails(c) -> F.Column:
    x = tx.number(c)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(finite & (x != F.floor(x)), F.lit(False))


def _junk(c) -> F.Column:
    return c.isNotNull() & tx.number(c).isNull()


def feed_value_audit(calls: DataFrame, price_records: DataFrame, fuel_records: DataFrame,
                     demand_records: DataFrame) -> DataFrame:
    """Per feed: records of counting calls, dropped, failing and junk values."""
    def audit(feed, recs, extra_drop, junk_cols):
        r = records_of_counting_calls(recs, calls, feed)
        dropped = F.col("settlement_date").isNull() | ~tx.period_is_usable(F.col("settlement_period")) | extra_drop
        failing = _date_fails(F.col("settlement_date")) | _period_fails(F.col("settlement_period"))
        junk = sum((F.when(~dropped & _junk(c), 1).otherwise(0) for c in junk_cols), F.lit(0))
        return r.agg(
            F.count(F.lit(1)).alias("records"),
            count_where(dropped).alias("dropped_records"),
            count_where(failing).alias("failing_records"),
            F.coalesce(F.sum(junk), F.lit(0)).cast("long").alias("junk_values"),
        ).select(F.lit(feed).alias("feed"), "*")

    demand_src = F.when(F.col("demand").isNotNull(), F.col("demand")).otherwise(F.col("national_demand"))
    return (
        audit(FEED_PRICES, price_records, F.lit(False), [F.col("system_buy_price"), F.col("system_sell_price")])
        .unionByName(audit(FEED_FUEL, fuel_records, F.col("fuel_type").isNull(), [F.col("generation")]))
        .unionByName(audit(FEED_DEMAND, demand_records, F.lit(False), [demand_src]))
    )


def feed_landing_audit(calls: DataFrame, price_records: DataFrame, fuel_records: DataFrame,
                       demand_records: DataFrame) -> DataFrame:
    """Per feed and requested day: calls, failed calls, landed and counting records."""
    def per_call(records: DataFrame, feed: str) -> DataFrame:
        return records.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).withColumn("feed", F.lit(feed))

    # each feed's records count only toward calls of that feed
    counts = (per_call(price_records, FEED_PRICES).unionByName(per_call(fuel_records, FEED_FUEL))
              .unionByName(per_call(demand_records, FEED_DEMAND)))
    counting = counting_calls(calls).select("request_id", F.lit(True).alias("_counts"))
    c = (
        calls.select("request_id", "feed", "request_day",
                     envelope_outcome(F.col("http_status"), F.col("envelope")).alias("outcome"))
        .join(counts, ["request_id", "feed"], "left")
        .join(counting, "request_id", "left")
    )
    return c.groupBy("feed", "request_day").agg(
        F.count(F.lit(1)).alias("calls"),
        count_where(F.col("outcome") == "error").alias("failed_calls"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("landed_records"),
        F.coalesce(F.sum(F.when(F.col("_counts"), F.col("n"))), F.lit(0)).cast("long").alias("counting_records"),
    )


LEGACY_MEASURES = [
    ("system_prices", "system_buy_price"), ("system_prices", "system_sell_price"),
    ("fuel_mix", "generation"), ("demand_indo", "demand"),
    ("commodity_prices", "gas_p_therm"), ("commodity_prices", "carbon_eur_mwh"),
]


def legacy_cast_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per legacy measure column: values, nulls, zeros from text, truncations."""
    out = None
    for table, column in LEGACY_MEASURES:
        state = leading_number_state(F.col(column))
        part = tables[table].agg(
            F.count(F.lit(1)).alias("values"),
            count_where(state == "null").alias("null_values"),
            count_where(state == "zero").alias("zero_from_text"),
            count_where(state == "truncated").alias("truncated"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def fuel_groups(fuel_records: DataFrame, calls: DataFrame, keys: list[str], aggs: list) -> DataFrame:
    """Aggregates landed readings of counting calls by typed date and
    period plus ``keys``, typing key texts once per group.

    Readings are first aggregated per call and raw key text (map-side
    partial aggregation; only measures are parsed per reading), then calls
    that do not count are dropped with a join on the small per-call
    result, and the date and period texts are typed.  The same readings as
    staging keeps are counted, and a malformed key fails the job, also that of
    a reading without a fuel.
    ``aggs`` must be re-aggregatable (the caller combines the partials).
    """
    raw = (
        fuel_records.withColumn("_fuel", F.col("fuel_type").isNotNull())
        .groupBy("request_id", "settlement_date", "settlement_period", "_fuel", *keys).agg(*aggs)
    )
    ids = counting_calls(calls.where(F.col("feed") == FEED_FUEL)).select("request_id")
    parsed = raw.join(ids, "request_id", "inner").withColumn("_pn", tx.number("settlement_period"))
    date, period = tx.feed_date("settlement_date"), tx.period_of_number(F.col("_pn"), F.col("settlement_period"))
    return parsed.where(tx.all_present(date, period)).where("_fuel").select(
        date.alias("date"), period.alias("settlement_period"),
        *[c for c in parsed.columns if c not in ("request_id", "settlement_date", "settlement_period", "_pn", "_fuel")],
    )


def fuel_generation_daily(fuel_records: DataFrame, calls: DataFrame) -> DataFrame:
    """Per day and fuel label as delivered: readings, null readings, total
    and mean generation."""
    g = tx.number("generation")
    parts = fuel_groups(fuel_records, calls, ["fuel_type"], [
        F.count(F.lit(1)).alias("_n"), F.count(F.when(g.isNull(), 1)).alias("_nulls"),
        F.sum(g).alias("_s"), F.count(g).alias("_c"),
    ])
    d = parts.groupBy("date", "fuel_type").agg(
        F.sum("_n").alias("readings"), F.sum("_nulls").alias("null_readings"),
        F.sum("_s").alias("total_mw"), F.sum("_c").alias("_c"))
    return d.select("date", "fuel_type", F.col("readings").cast("long"), F.col("null_readings").cast("long"),
                    "total_mw", F.when(F.col("_c") > 0, F.col("total_mw") / F.col("_c")).alias("mean_mw"))


def unit_reporting_coverage(fuel_records: DataFrame, calls: DataFrame) -> DataFrame:
    """Per day and normalised fuel: distinct units and readings.

    Distinct units come from a (day, fuel, unit) aggregate, so a fuel with
    a third of all readings is still split across tasks.
    """
    parts = fuel_groups(fuel_records, calls, ["fuel_type", "bm_unit"], [F.count(F.lit(1)).alias("_n")])
    per_unit = parts.groupBy("date", F.upper(F.trim("fuel_type")).alias("fuel"), "bm_unit").agg(
        F.sum("_n").alias("_n"))
    return per_unit.groupBy("date", "fuel").agg(
        F.count(F.lit(1)).alias("units"), F.sum("_n").cast("long").alias("readings"))


def approx_unit_count(fuel_records: DataFrame, calls: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per day and fuel: estimated distinct units from mergeable HLL sketches.

    A sketch of the unit names is built per call, raw key and label, and
    the sketches are unioned per day and fuel; no per-unit rows are
    shuffled.  Small groups stay in the sketch's exact list mode.
    """
    parts = fuel_groups(fuel_records, calls, ["fuel_type"], [
        F.hll_sketch_agg("bm_unit", lg_config_k).alias("_sk"), F.count(F.lit(1)).alias("_n")])
    return parts.groupBy("date", F.upper(F.trim("fuel_type")).alias("fuel")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias("units_estimate"),
        F.sum("_n").cast("long").alias("readings"),
    )


def late_fuel_readings(fuel_records: DataFrame, calls: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per settlement day: readings, readings published more than an hour
    after their start, and the longest delay in whole minutes."""
    delay = F.unix_micros("publish_time") - F.unix_micros("start_time")
    parts = fuel_groups(fuel_records, calls, [], [
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(delay > F.lit(late_after_minutes * 60_000_000), 1)).alias("_late"),
        F.max(delay).alias("_max"),
    ])
    return parts.groupBy("date").agg(
        F.sum("_n").cast("long").alias("readings"), F.sum("_late").cast("long").alias("late_readings"),
        F.floor(F.max("_max") / F.lit(60_000_000)).cast("long").alias("max_delay_minutes"),
    )


def demand_by_period(typed_demand: DataFrame) -> DataFrame:
    """Latest published forecast per period (ties: largest demand, nulls last)."""
    g = typed_demand.groupBy("date", "settlement_period").agg(
        F.max(F.struct(
            "publish_time", F.col("demand_mw").isNotNull().alias("_has"),
            F.coalesce("demand_mw", F.lit(0.0)).alias("_v"), "demand_mw",
        )).alias("_w"),
        F.count(F.lit(1)).alias("publishes"),
    )
    return g.select("date", "settlement_period", F.col("_w.demand_mw").alias("demand_mw"), "publishes",
                    F.col("_w.publish_time").alias("last_publish"))
