"""Streaming jobs: restart without loss or repeats, late readings, and
withdrawal of rows whose call is superseded later."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows, table_root
from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import wind
from gridspread.sources.tables import added_part, publish_table, read_current
from gridspread.streaming import staging as st


def land_in_parts(df, order_col: str, parts: int, folder: str) -> list[str]:
    """Writes ``df`` as ``parts`` files in ``order_col`` order, one folder
    each, so they can be moved into a landing folder one at a time."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql").sql.Window.orderBy(order_col))).cache()
    out = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        out.append(p)
    return out


def move_in(part_dir: str, landing: str, tag: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(part_dir):
        if f.endswith(".parquet"):
            os.rename(os.path.join(part_dir, f), os.path.join(landing, f"{tag}-{f}"))


def stream_in_parts(spark, table: str, order_col: str, name: str) -> tuple[MarketInputs, str]:
    """Lands a table's records in three parts with a run of the stream after each,
    and one more run with nothing new."""
    m = MarketInputs(spark, table_root("sf0.01"))
    recs = m.table(table)
    scratch = tempfile.mkdtemp(prefix="gridspread-stream-")
    landing, wh = os.path.join(scratch, "landing"), os.path.join(scratch, "wh")
    for i, part in enumerate([*land_in_parts(recs, order_col, 3, os.path.join(scratch, "parts")), None]):
        if part:
            move_in(part, landing, f"f{i}")
        st.stream_table(spark, landing, recs.schema, lambda: m.calls, wh, name)
    return m, wh


def test_price_stream_restarts_without_loss_or_repeats(spark):
    m, wh = stream_in_parts(spark, "price_records", "landed_at", st.PRICES)
    assert spark_rows(read_current(spark, wh, st.PRICES).drop("request_id")) == spark_rows(m.stg_prices)


def test_fuel_stream_restarts_without_loss_or_repeats(spark):
    m, wh = stream_in_parts(spark, "fuel_records", "record_id", st.FUEL)
    assert spark_rows(read_current(spark, wh, st.FUEL).drop("request_id")) == spark_rows(m.stg_fuel)


def test_wind_stream_revises_with_late_readings(spark):
    m, wh = stream_in_parts(spark, "fuel_records", "record_id", st.WIND)
    assert_same_rows(spark_rows(st.wind_share(spark, wh, m.calls)), spark_rows(wind.wind_share(m.stg_fuel)))


CALL = ("request_id bigint, feed string, request_day date, url string, query string, "
        "fetched_at timestamp, http_status int, attempt int, envelope string")
PRICE = ("request_id bigint, settlement_date string, settlement_period string, "
         "system_buy_price string, system_sell_price string, landed_at timestamp")
NOON = dt.datetime(2026, 4, 2, 12, 0)


def price_call(spark, request_id: int):
    return spark.createDataFrame([(request_id, "system_prices", dt.date(2026, 4, 1), "u", "q",
                                   NOON + dt.timedelta(days=request_id), 200, 1, None)], CALL)


def land_price(spark, landing: str, request_id: int, price: str) -> None:
    spark.createDataFrame([(request_id, "2026-04-01", "1", price, "1", NOON)], PRICE).coalesce(1).write.parquet(
        os.path.join(landing, f"call{request_id}"))


def test_alerts_appear_with_their_batch_and_go_with_their_call(spark):
    scratch = tempfile.mkdtemp(prefix="gridspread-alerts-")
    landing, wh = os.path.join(scratch, "landing"), os.path.join(scratch, "wh")
    schema = spark.createDataFrame([], PRICE).schema
    log = {"calls": price_call(spark, 1)}
    seen = []

    def run():
        st.stream_table(spark, os.path.join(landing, "*"), schema, lambda: log["calls"], wh, st.ALERTS, 1,
                        on_change=lambda rows: seen.append(read_current(spark, wh, st.ALERTS).count()))
        return [r.sbp_gbp_mwh for r in read_current(spark, wh, st.ALERTS).collect()]

    land_price(spark, landing, 1, "-5")
    assert run() == [-5.0]
    assert seen == [1]  # readable before the stream ended
    land_price(spark, landing, 2, "7")
    log["calls"] = log["calls"].unionByName(price_call(spark, 2))
    assert run() == []


def test_repeated_batch_is_added_once(spark):
    wh = tempfile.mkdtemp(prefix="gridspread-repeat-")
    rows = spark.createDataFrame([(1,)], "v int")
    part = publish_table(spark, rows, wh, "t", mode="append", label="batch0")
    publish_table(spark, rows, wh, "t")  # a later version still knows the batch
    assert added_part(spark, wh, "t", "batch0") == part
    assert added_part(spark, wh, "t", "batch1") is None


def test_fact_refresh_follows_late_readings(spark):
    from gridspread.streaming import fact as sfact
    m = MarketInputs(spark, table_root("sf0.01"))
    prices, fuel = m.table("price_records"), m.table("fuel_records")
    scratch = tempfile.mkdtemp(prefix="gridspread-fact-")
    p_parts = land_in_parts(prices, "landed_at", 2, os.path.join(scratch, "pp"))
    # fuel lands in record order; its last part holds readings published late
    f_parts = land_in_parts(fuel, "record_id", 3, os.path.join(scratch, "fp"))
    p_land, f_land, wh = (os.path.join(scratch, x) for x in ("prices", "fuel", "wh"))
    steps = [(p_parts[0], None), (None, f_parts[0]), (p_parts[1], f_parts[1]), (None, f_parts[2])]
    for i, (pp, fp) in enumerate(steps):
        if pp:
            move_in(pp, p_land, f"p{i}")
        if fp:
            move_in(fp, f_land, f"f{i}")
        if not os.path.isdir(f_land):
            os.makedirs(f_land)
        out = sfact.stream_fact_refresh(spark, p_land, prices.schema, f_land, fuel.schema,
                                        lambda: m.calls, m.dimension, wh)
    a, b = spark_rows(out), spark_rows(m.fact_rows)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-6 * max(1.0, abs(v)))
