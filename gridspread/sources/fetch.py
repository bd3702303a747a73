"""Fetching feed responses on the cluster and landing their records.

The driver only describes the requests (:func:`gridspread.sources.feeds.request_plan`);
executors make the calls, one request at a time, through an
injected *transport*: a picklable callable ``(request, timeout) -> (status,
body)``, where ``request`` has the plan's columns, ``url`` and ``query`` among them.  Any HTTP error or connection failure aborts the task, so
Spark retries it and, if it keeps failing, fails the job.  Bodies are landed
first and parsed by a second job, so later actions never repeat requests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES

Transport = Callable[[Any, float], "tuple[int | None, str | None]"]

FETCHED_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("request_day", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


#: Length of a column that every request and every answer is moved with.  Spark hands rows to Python and back
#: in batches that grow while they have few bytes, so short rows would bring many long ones after them at once.
PADDING = 1 << 17


class HttpTransport:
    """GET ``url?query`` with a timeout, using the standard library."""

    def __call__(self, request, timeout: float):
        import urllib.error
        import urllib.request
        full = f"{request.url}?{request.query}" if request.query else request.url
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None


class FeedFetchError(RuntimeError):
    pass


def fetch_bodies(plan: DataFrame, transport: Transport, partitions: int | None = None,
                 timeout: float = 20.0) -> DataFrame:
    """One response body per planned request, fetched on executors.

    ``partitions`` bounds the number of concurrent fetching tasks (and so
    the request rate the API sees); by default the plan's own partitioning.
    """
    def fetch(requests: Iterator[Row]) -> Iterator[tuple]:
        for r in requests:
            try:
                status, body = transport(r, timeout)
            except Exception as e:  # connection errors, timeouts
                raise FeedFetchError(f"request {r.url}?{r.query} failed: {e}") from e
            if status != 200:
                raise FeedFetchError(f"request {r.url}?{r.query} returned HTTP {status}")
            yield r.feed, r.request_day, r.url, r.query, int(status), dt.datetime.now(dt.timezone.utc), body, padding

    # as rows, which a worker holds a few of at a time
    padding = " " * PADDING
    requests = (plan.repartition(partitions) if partitions else plan).withColumn(
        "_padding", F.repeat(F.lit(" "), F.lit(PADDING)))
    schema = T.StructType([*FETCHED_SCHEMA, T.StructField("_padding", T.StringType())])
    return plan.sparkSession.createDataFrame(requests.rdd.mapPartitions(fetch), schema, verifySchema=False).drop("_padding")


class RecordedAnswers:
    """Answers requests from the columns that :func:`recorded_answers` added."""

    def __call__(self, request, timeout: float):
        return (404, None) if request.recorded_body is None else (int(request.recorded_status), request.recorded_body)


def recorded_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct request with its latest recorded answer, so that a range
    can be landed and staged again without calling the API.

    Only the narrow request columns are shuffled to find the latest answer;
    bodies are read once, for the chosen answers.
    """
    key = ["feed", "request_day", "url", "query"]
    latest = responses.groupBy(*key).agg(F.max(F.struct("recorded_at", "response_id")).alias("latest"))
    chosen = requests.select(*key).distinct().join(latest, key, "left").select(
        *key, F.col("latest.response_id").alias("response_id"))
    bodies = responses.select("response_id", F.col("http_status").alias("recorded_status"),
                              F.col("body").alias("recorded_body"))
    return chosen.join(bodies, "response_id", "left").drop("response_id")


#: Fields of each feed's records and the columns they land in.
RECORD_COLUMNS = {
    FEED_PRICES: {"settlementDate": "settlement_date", "settlementPeriod": "settlement_period",
                  "systemBuyPrice": "system_buy_price", "systemSellPrice": "system_sell_price",
                  "startTime": "start_time"},
    FEED_FUEL: {"settlementDate": "settlement_date", "settlementPeriod": "settlement_period",
                "fuelType": "fuel_type", "generation": "generation", "dataset": "dataset", "bmUnit": "bm_unit",
                "publishTime": "publish_time", "startTime": "start_time"},
    FEED_DEMAND: {"settlementDate": "settlement_date", "settlementPeriod": "settlement_period",
                  "demand": "demand", "nationalDemand": "national_demand", "publishTime": "publish_time"},
}
TIMES = ("publish_time", "start_time")


def check_envelopes(bodies: DataFrame) -> DataFrame:
    """Adds ``has_data``; raises naming the request when a body is not a
    JSON object with a ``data`` key (malformed JSON included)."""
    keys = F.json_object_keys("body")
    single = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    ok = F.coalesce(F.array_contains(keys, "data") & single, F.lit(False))
    return bodies.withColumn(
        "has_data",
        F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("response without a data member for "), F.col("url"), F.lit("?"), F.col("query")))),
    )


def land_records(bodies: DataFrame, feed: str) -> DataFrame:
    """Flattens the ``data`` list of each body into one row per record, after
    the columns of its request.  Instants become timestamps, every other field
    stays text (numbers keep their JSON spelling).  A null or empty ``data``
    gives no rows."""
    columns = RECORD_COLUMNS[feed]
    rec = T.StructType([T.StructField(f, T.StringType()) for f in columns])
    env = T.StructType([T.StructField("data", T.ArrayType(rec))])
    request = [c for c in ("request_id", "url", "query", "request_day", "fetched_at") if c in bodies.columns]
    checked = check_envelopes(bodies.where(F.col("feed") == feed)).where("has_data")
    flat = checked.select(*request, F.from_json("body", env)["data"].alias("data")).select(*request, F.inline("data"))
    return flat.select(*request, *[
        (F.col(f).try_cast("timestamp") if c in TIMES else F.col(f)).alias(c) for f, c in columns.items()])
