"""From API requests to staging tables.

Answers are stored before anything reads them, so no step repeats a request.
Then the call log and every feed's records are landed with all their fields,
and the records staged.  Every answer is checked before anything is landed,
and the staging tables change only after all of them have been written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES
from gridspread.sources import staging
from gridspread.sources.feeds import envelope_outcome
from gridspread.sources.fetch import Transport, fetch_bodies, land_records
from gridspread.sources.tables import check_mode, has_table, publish_table, publish_tables, read_current

#: Staging tables with the measure that describes them best.
STAGED = {"stg_system_prices": "sbp_gbp_mwh", "stg_fuel_mix": "generation_mw", "stg_demand_indo": "demand_mw"}


def _new_id(spark: SparkSession, warehouse: str, name: str, column: str):
    """Ids for rows being written, above all that the table has."""
    last = read_current(spark, warehouse, name).agg(F.max(column)).first()[0] if has_table(spark, warehouse, name) else 0
    return (F.monotonically_increasing_id() + F.lit((last or 0) + 1)).alias(column)


def fail_on_bad_answers(answers: DataFrame) -> None:
    """Raises naming a request whose answer isn't one JSON object with ``data``."""
    good = F.col("body").isNotNull() & (envelope_outcome(F.col("http_status"), F.col("body")) != "error")
    for r in answers.where(~good).select("url", "query").take(1):
        raise RuntimeError(f"request {r.url}?{r.query} got an answer without data; nothing staged")


def land_answers(spark: SparkSession, answers: DataFrame, warehouse: str) -> dict[str, str]:
    """Adds the call log and the records to the landed tables; the folder of
    the added rows by table name."""
    empty = envelope_outcome(F.col("http_status"), F.col("body")) == "empty"
    request = ["url", "query", "request_day", "fetched_at"]
    fuel = land_records(answers, FEED_FUEL).drop(*request)
    return publish_tables(spark, {
        "feed_requests": answers.select(
            "request_id", "feed", "request_day", "url", "query", "fetched_at", "http_status",
            F.lit(1).alias("attempt"), F.when(empty, F.col("body")).alias("envelope")),
        "price_records": land_records(answers, FEED_PRICES).withColumn("landed_at", F.col("fetched_at")).drop(*request),
        "fuel_records": fuel.select(_new_id(spark, warehouse, "fuel_records", "record_id"), "*"),
        "demand_records": land_records(answers, FEED_DEMAND).drop(*request),
    }, warehouse, mode="append")


def fetch_and_stage(spark: SparkSession, requests: DataFrame, transport: Transport, warehouse: str,
                    mode: str = "replace", timeout: float = 20.0, partitions: int | None = None) -> None:
    """Fetches all requests, lands the answers and writes the staging tables.

    ``mode`` says what happens to staging tables that exist: ``replace``,
    ``append`` or ``fail``.  A failed request, a bad answer or a malformed key
    stops the run and leaves them as they were.
    """
    check_mode(spark, warehouse, list(STAGED), mode)
    fetched = fetch_bodies(requests, transport, partitions, timeout).select(
        _new_id(spark, warehouse, "feed_requests", "request_id"), "*")
    answers = spark.read.parquet(publish_table(spark, fetched, warehouse, "feed_answers", mode="append"))
    fail_on_bad_answers(answers)
    landed = {name: spark.read.parquet(path) for name, path in land_answers(spark, answers, warehouse).items()}
    key = ["date", "settlement_period"]
    publish_tables(spark, {
        "stg_system_prices": staging.typed_prices(landed["price_records"]).select(*key, "sbp_gbp_mwh", "ssp_gbp_mwh"),
        "stg_fuel_mix": staging.typed_fuel(landed["fuel_records"]).select(*key, "fuel_type", "generation_mw"),
        "stg_demand_indo": staging.typed_demand(landed["demand_records"]).select(*key, "demand_mw"),
    }, warehouse, mode=mode)


def staged_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows, nulls and total of each staging table's measure by date."""
    return reduce(DataFrame.unionByName, [
        read_current(spark, warehouse, name).groupBy(F.lit(name).alias("table_name"), "date").agg(
            F.count("*").alias("row_count"), F.count_if(F.col(measure).isNull()).alias("null_values"),
            F.sum(measure).alias("total_value"))
        for name, measure in STAGED.items()])
