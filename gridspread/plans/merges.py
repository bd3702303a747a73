"""Upserting record revisions into keyed, day-partitioned tables.

A merge touches only the days its batch has records for.  The table is a
set of *generations*: each merge writes the merged rows of the days it
touched, partitioned by day, into a new folder ``<table>/gen=<n>``, and
the table's content for a day is that day's partition in the newest
committed generation holding it.  So a batch of one day rewrites one day,
a failed merge never becomes visible, and nothing is overwritten or
deleted (older generations remain until an operator removes them).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.operators import merges
from gridspread.sources import staging
from gridspread.sources.tables import _fs, ensure_checkpoint_dir, table_path

PRICE_TABLE = "price_revisions"
FUEL_TABLE = "fuel_revisions"


def _generations(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(r"gen=([0-9]+)", st.getPath().getName())
        if m and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def current_days(spark: SparkSession, root: str) -> dict[str, str]:
    """Day to the partition folder holding its current rows."""
    fs, _ = _fs(spark, root)
    out: dict[str, str] = {}
    for g in _generations(spark, root):
        gen = f"{root}/gen={g}"
        for st in fs.listStatus(_fs(spark, gen)[1]):
            m = re.fullmatch(r"day=(.+)", st.getPath().getName())
            if m:
                out[m.group(1)] = st.getPath().toString()
    return out


def read_keyed(spark: SparkSession, warehouse: str, name: str, schema: str) -> DataFrame:
    """The current rows of a day-partitioned keyed table."""
    paths = list(current_days(spark, table_path(warehouse, name)).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def merge_by_day(spark: SparkSession, warehouse: str, name: str, batch: DataFrame, day: Column,
                 keys: list[str], order: list[Column], values: list[str], schema: str) -> DataFrame:
    """Merges ``batch`` into the table, rewriting only the days it touches.

    The batch is reduced to one row per key first and read no more after that.
    """
    ensure_checkpoint_dir(spark)
    root = table_path(warehouse, name)
    b = merges.latest_per_key(batch, keys, order, values).withColumn("day", day.cast("string")).checkpoint(eager=True)
    touched = [r.day for r in b.select("day").distinct().collect()]  # one row per day of the batch
    current = current_days(spark, root)
    old_paths = [current[d] for d in touched if d in current]
    if old_paths:
        old = spark.read.schema(schema).parquet(*old_paths).withColumn("day", day.cast("string"))
        merged = merges.latest_per_key(old.unionByName(b), keys + ["day"], order, values)
    else:
        merged = b
    gens = _generations(spark, root)
    fs, p = _fs(spark, root)
    taken = [int(m.group(1)) for st in (fs.listStatus(p) if fs.exists(p) else [])
             for m in [re.fullmatch(r"gen=([0-9]+)", st.getPath().getName())] if m]
    nxt = max(gens + taken + [0]) + 1
    # range-partitioned on (day, key): each task writes few days, and a day
    # holding a large share of the rows is spread over several tasks
    (merged.repartitionByRange("day", *keys).write.mode("errorifexists")
     .partitionBy("day").parquet(f"{root}/gen={nxt}"))
    return read_keyed(spark, warehouse, name, schema)


PRICE_SCHEMA = ("date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double, "
                "landed_at timestamp, request_id bigint")
FUEL_SCHEMA = ("bm_unit string, start_time timestamp, record_id bigint, publish_time timestamp, date date, "
               "settlement_period int, fuel_type string, generation_mw double")


def merge_price_batch(spark: SparkSession, warehouse: str, price_records: DataFrame) -> DataFrame:
    """Merges landed price records into the table keyed by settlement period."""
    batch = staging.typed_prices(price_records)
    out = merge_by_day(spark, warehouse, PRICE_TABLE, batch, F.col("date"), merges.PRICE_KEYS,
                       merges.price_order(), merges.PRICE_VALUES, PRICE_SCHEMA)
    return out.select("date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh", "landed_at")


def _utc_day(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def merge_fuel_batch(spark: SparkSession, warehouse: str, fuel_records: DataFrame) -> DataFrame:
    """Merges fuel readings into the table keyed by unit and reading start."""
    batch = staging.typed_fuel(fuel_records)
    out = merge_by_day(spark, warehouse, FUEL_TABLE, batch, _utc_day("start_time"), merges.FUEL_KEYS,
                       merges.fuel_order(), merges.FUEL_VALUES, FUEL_SCHEMA)
    return out.select(*merges.FUEL_KEYS, *merges.FUEL_VALUES)
