"""Staging the landed feeds into typed tables.

``ingest_feeds`` replaces the three staging tables in one all-or-nothing
run.  ``resume_ingest`` does the same work call by call with a durable
ledger, so a run that stops part way can be restarted and ends with the
same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES
from gridspread.sources import feeds, staging
from gridspread.sources.tables import (
    _fs, ensure_checkpoint_dir, has_table, publish_tables, read_current, row_count, table_path,
)

STAGING_TABLES = ("stg_system_prices", "stg_fuel_mix", "stg_demand_indo")


def _range(calls: DataFrame, date_from, date_to):
    if date_from is None or date_to is None:
        lo, hi = feeds.call_range(calls)
        date_from = lo if date_from is None else date_from
        date_to = hi if date_to is None else date_to
    return date_from, date_to


def staged_frames(calls: DataFrame, price_records: DataFrame, fuel_records: DataFrame,
                  demand_records: DataFrame, date_from, date_to) -> dict[str, DataFrame]:
    if date_from is None or date_to is None:
        # an empty call log: nothing to stage
        date_from, date_to = dt.date(2000, 1, 2), dt.date(2000, 1, 1)
    return {
        "stg_system_prices": staging.stage_system_prices(price_records, calls, date_from, date_to),
        "stg_fuel_mix": staging.stage_fuel_mix(fuel_records, calls, None, date_from, date_to),
        "stg_demand_indo": staging.stage_demand(demand_records, calls, date_from, date_to),
    }


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def ingest_feeds(spark: SparkSession, calls: DataFrame, price_records: DataFrame,
                 fuel_records: DataFrame, demand_records: DataFrame, warehouse: str,
                 date_from=None, date_to=None) -> DataFrame:
    """Replaces the three staging tables with the counting calls' records.

    Fails, naming the call, when a counting call in range has an error
    envelope; then nothing is written.  The three tables are written first
    and committed together, so a typing error in any of them also leaves
    every table as it was.
    """
    date_from, date_to = _range(calls, date_from, date_to)
    if date_from is not None:
        feeds.fail_on_bad_envelopes(calls, date_from, date_to)
    frames = staged_frames(calls, price_records, fuel_records, demand_records, date_from, date_to)
    paths = publish_tables(spark, frames, warehouse)
    return counts_frame(spark, {n: row_count(spark, p) for n, p in paths.items()})


LEDGER = "_ingest_ledger"
CALL_ROWS = "_ingest_rows"


class IngestStopped(RuntimeError):
    """Raised by ``resume_ingest`` when asked to stop after some batches."""


def _ledger(spark: SparkSession, warehouse: str) -> DataFrame | None:
    fs, p = _fs(spark, table_path(warehouse, LEDGER))
    if not fs.exists(p):
        return None
    return spark.read.parquet(table_path(warehouse, LEDGER))


def resume_ingest(spark: SparkSession, calls: DataFrame, price_records: DataFrame,
                  fuel_records: DataFrame, demand_records: DataFrame, warehouse: str,
                  date_from=None, date_to=None, days_per_batch: int | None = None,
                  stop_after_batches: int | None = None) -> DataFrame:
    """Restartable ingest with the same result as :func:`ingest_feeds`.

    All calls not yet staged go in one pass over the records, or, with
    ``days_per_batch``, in one pass for every so many request days that have
    such calls.  Each batch writes the typed rows
    of the counting calls not yet in the ledger into a fresh folder of its
    own, tagged with the batch's id, and only after that write has
    committed appends (call, batch) entries to the ledger.  A stop at any
    point leaves either a committed batch that the ledger names, or a
    folder the ledger never names and no reader uses; the restart redoes
    the latter's calls.  At the end the staging tables are published from
    the ledger's rows of calls that still count, so rows of superseded
    calls drop out.  Nothing is overwritten or deleted.
    """
    date_from, date_to = _range(calls, date_from, date_to)
    if date_from is None:
        frames = staged_frames(calls, price_records, fuel_records, demand_records, None, None)
        paths = publish_tables(spark, frames, warehouse)
        return counts_frame(spark, {n: row_count(spark, p) for n, p in paths.items()})
    if isinstance(date_from, str):
        date_from = dt.date.fromisoformat(date_from)
    if isinstance(date_to, str):
        date_to = dt.date.fromisoformat(date_to)
    feeds.fail_on_bad_envelopes(calls, date_from, date_to)

    record_sets = {
        "stg_system_prices": (FEED_PRICES, price_records, lambda r: staging.typed_prices(r).select(
            "request_id", "date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh")),
        "stg_fuel_mix": (FEED_FUEL, fuel_records, lambda r: staging.typed_fuel(r).select(
            "request_id", "date", "settlement_period", "fuel_type", "generation_mw")),
        "stg_demand_indo": (FEED_DEMAND, demand_records, lambda r: staging.typed_demand(r).select(
            "request_id", "date", "settlement_period", "demand_mw")),
    }
    ensure_checkpoint_dir(spark)
    rows_root = table_path(warehouse, CALL_ROWS)
    batch_no = 0
    lo = date_from
    while lo <= date_to:
        hi = min(lo + dt.timedelta(days=days_per_batch - 1), date_to) if days_per_batch else date_to
        counting = feeds.counting_calls(calls, lo, hi).select("request_id", "feed")
        ledger = _ledger(spark, warehouse)
        todo = counting if ledger is None else counting.join(ledger.select("request_id"), "request_id", "left_anti")
        todo = todo.checkpoint(eager=True)
        if todo.isEmpty():
            lo = hi + dt.timedelta(days=1)
            continue
        batch = uuid.uuid4().hex[:12]
        for name, (feed, recs, typer) in record_sets.items():
            ids = todo.where(F.col("feed") == feed).select("request_id")
            rows = typer(recs.join(ids, "request_id", "left_semi")).withColumn(
                "batch", F.lit(batch))
            rows.write.mode("errorifexists").parquet(f"{rows_root}/{name}/run-{batch}")
        todo.select("request_id", "feed", F.lit(batch).alias("batch")).write.mode("append").parquet(
            table_path(warehouse, LEDGER))
        batch_no += 1
        if stop_after_batches is not None and batch_no >= stop_after_batches and hi < date_to:
            raise IngestStopped(f"stopped after {batch_no} batches (up to {hi})")
        lo = hi + dt.timedelta(days=1)

    counting = feeds.counting_calls(calls, date_from, date_to).select("request_id")
    ledger = _ledger(spark, warehouse)
    staged = counting.withColumn("batch", F.lit(None).cast("string")) if ledger is None else ledger
    active = staged.select("request_id", "batch").join(counting, "request_id", "left_semi")
    frames = {}
    for name in record_sets:
        fs, p = _fs(spark, f"{rows_root}/{name}")
        if fs.exists(p):
            rows = (spark.read.parquet(f"{rows_root}/{name}/run-*")
                    .join(active, ["request_id", "batch"], "left_semi")
                    .drop("request_id", "batch"))
        else:
            rows = staged_frames(calls, price_records, fuel_records, demand_records,
                                 dt.date(2000, 1, 2), dt.date(2000, 1, 1))[name]
        frames[name] = rows
    paths = publish_tables(spark, frames, warehouse)
    return counts_frame(spark, {n: row_count(spark, p) for n, p in paths.items()})


def staged_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_current(spark, warehouse, name)


__all__ = ["ingest_feeds", "resume_ingest", "IngestStopped", "STAGING_TABLES", "has_table"]
