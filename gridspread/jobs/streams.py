"""Streaming and merge jobs over landed inputs.

The landed record tables are read with the file stream source; a table
stored as a single Parquet file is matched by a one-file glob, a landing
folder is read as a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.jobs.inputs import MarketInputs
from gridspread.plans import merges
from gridspread.sources.tables import _fs, run_dir
from gridspread.streaming import fact as sfact
from gridspread.streaming import staging as st


def landed_source(spark: SparkSession, root: str, name: str) -> str:
    """Stream source path of a landed table: its folder, or its one file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _stream(spark: SparkSession, root: str, records: str, name: str) -> tuple[str, DataFrame]:
    """Streams landed records into a table of a fresh warehouse; that folder and the call log."""
    m = MarketInputs(spark, root)
    warehouse = run_dir(spark, "stream")
    st.stream_table(spark, landed_source(spark, root, records), m.table(records).schema, lambda: m.calls,
                    warehouse, name)
    return warehouse, m.calls


def stream_stage_system_prices(spark: SparkSession, root: str) -> DataFrame:
    warehouse, calls = _stream(spark, root, "price_records", st.PRICES)
    return st.counting_rows(spark, warehouse, st.PRICES, calls)


def stream_stage_fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    warehouse, calls = _stream(spark, root, "fuel_records", st.FUEL)
    return st.counting_rows(spark, warehouse, st.FUEL, calls)


def stream_wind_share(spark: SparkSession, root: str) -> DataFrame:
    warehouse, calls = _stream(spark, root, "fuel_records", st.WIND)
    return st.wind_share(spark, warehouse, calls)


def stream_negative_price_alerts(spark: SparkSession, root: str) -> DataFrame:
    warehouse, calls = _stream(spark, root, "price_records", st.ALERTS)
    return st.counting_rows(spark, warehouse, st.ALERTS, calls)


def stream_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    wh = run_dir(spark, "stream-fact")
    return sfact.stream_fact_refresh(
        spark, landed_source(spark, root, "price_records"), m.table("price_records").schema,
        landed_source(spark, root, "fuel_records"), m.table("fuel_records").schema,
        lambda: m.calls, m.dimension, wh)


def merge_price_revisions(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return merges.merge_price_batch(spark, run_dir(spark, "price-revisions"), m.table("price_records"))


def merge_fuel_revisions(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return merges.merge_fuel_batch(spark, run_dir(spark, "fuel-revisions"), m.table("fuel_records"))
