"""Landed feed records turned into published tables as they land.

Every stream adds one part per micro-batch to a published table of the
warehouse.  A part is labelled with its micro-batch, so a batch that is
repeated after a stop is not added again.  Calls can be superseded after their
records were added; each run ends by withdrawing the rows of such calls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspread.operators.wind import call_sums, share_of_totals, totals_of_sums, typed_sums
from gridspread.params import FEED_FUEL, FEED_PRICES
from gridspread.sources import feeds, staging
from gridspread.sources.tables import added_part, has_table, publish_table, read_current

PRICES = "stg_system_prices"
FUEL = "stg_fuel_mix"
ALERTS = "negative_price_alerts"
WIND = "wind_by_call"
FEED_OF = {PRICES: FEED_PRICES, FUEL: FEED_FUEL, ALERTS: FEED_PRICES, WIND: FEED_FUEL}


def staged_prices(records: DataFrame) -> DataFrame:
    return staging.typed_prices(records).select("date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh", "request_id")


def staged_fuel(records: DataFrame) -> DataFrame:
    return staging.typed_fuel(records).select("date", "settlement_period", "fuel_type", "generation_mw", "request_id")


def price_alerts(records: DataFrame) -> DataFrame:
    """Price records with a buy price below zero."""
    return staging.typed_prices(records).where(F.col("sbp_gbp_mwh") < 0).select(
        "date", "settlement_period", "sbp_gbp_mwh", "landed_at", "request_id")


def wind_by_call(records: DataFrame) -> DataFrame:
    """Total and wind generation that the records add to their periods."""
    return typed_sums(call_sums(records))


ROWS_OF = {PRICES: staged_prices, FUEL: staged_fuel, ALERTS: price_alerts, WIND: wind_by_call}


def superseded_calls(calls: DataFrame, feed: str) -> DataFrame:
    """Ids of a feed's logged calls that don't count."""
    log = calls.where(F.col("feed") == feed)
    return log.select("request_id").join(feeds.counting_calls(log).select("request_id"), "request_id", "left_anti")


def counting_rows(spark: SparkSession, warehouse: str, name: str, calls: DataFrame) -> DataFrame:
    """A streamed table's rows of calls that count."""
    counting = feeds.counting_calls(calls.where(F.col("feed") == FEED_OF[name])).select("request_id")
    return read_current(spark, warehouse, name).join(counting, "request_id", "left_semi").drop("request_id")


def wind_share(spark: SparkSession, warehouse: str, calls: DataFrame) -> DataFrame:
    """Wind share per period.  A late reading is one more sum for its period."""
    return share_of_totals(totals_of_sums(counting_rows(spark, warehouse, WIND, calls)))


def stream_table(spark: SparkSession, source: str, schema: StructType, calls_reader: Callable[[], DataFrame],
                 warehouse: str, name: str, max_files_per_trigger: int | None = None,
                 on_change: Callable[[DataFrame], None] | None = None) -> None:
    """Adds everything landed since the last run to table ``name``, then stops.

    ``name`` is a key of ``ROWS_OF``.  The stream's checkpoint lies beside its
    table, so that the two can't be mixed up with others.  No record is dropped
    for lateness.  ``on_change`` gets the rows of every micro-batch, and those
    about to be withdrawn; it may get them again after a stop.
    """
    feed, to_rows = FEED_OF[name], ROWS_OF[name]

    def add(records: DataFrame, batch_id: int) -> None:
        session, label = records.sparkSession, f"batch{batch_id}"
        part = added_part(session, warehouse, name, label)
        if part is None:
            records = records.join(superseded_calls(calls_reader(), feed), "request_id", "left_anti")
            part = publish_table(session, to_rows(records), warehouse, name, mode="append", label=label)
        if on_change is not None:
            on_change(session.read.parquet(part))

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(add).trigger(availableNow=True)
             .option("checkpointLocation", f"{warehouse.rstrip('/')}/_streams/{name}").start())
    query.awaitTermination()
    if not has_table(spark, warehouse, name):
        publish_table(spark, to_rows(spark.createDataFrame([], schema)), warehouse, name)
    withdraw_superseded(spark, calls_reader(), warehouse, name, on_change)


def withdraw_superseded(spark: SparkSession, calls: DataFrame, warehouse: str, name: str,
                        on_change: Callable[[DataFrame], None] | None = None) -> None:
    """Publishes a streamed table without the rows of calls superseded since; no
    write if there are none."""
    rows, gone = read_current(spark, warehouse, name), superseded_calls(calls, FEED_OF[name])
    withdrawn = rows.join(gone, "request_id", "left_semi")
    if withdrawn.isEmpty():
        return
    if on_change is not None:
        on_change(withdrawn)
    publish_table(spark, rows.join(gone, "request_id", "left_anti"), warehouse, name)
