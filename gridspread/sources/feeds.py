"""The call log of the three API feeds and the requests behind it.

Every API call is logged in ``feed_requests`` with its feed, requested day,
query string, fetch time, HTTP status and, when it landed no records, its
response envelope.  Retries and re-landings mean several calls can exist for
one feed, day and query; only the latest one *counts*.  These functions
decide which calls count, classify their envelopes, and plan new requests.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.params import (
    DEFAULT_BASE_URL, DEFAULT_DEMAND_DATASET, FEED_DEMAND, FEED_FUEL, FEED_PRICES,
)


def _as_date(d) -> Column | None:
    if d is None:
        return None
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def counting_calls(calls: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """One row per counting call: the latest call of each feed, request_day
    and query (latest ``fetched_at``, ties to the larger ``request_id``).

    One partial/final aggregation over the call log; the winning call's
    status and envelope ride along in the aggregated struct, so no join
    back to the log is needed.
    """
    c = calls
    if date_from is not None:
        c = c.where(F.col("request_day") >= _as_date(date_from))
    if date_to is not None:
        c = c.where(F.col("request_day") <= _as_date(date_to))
    latest = F.max(F.struct(
        "fetched_at", "request_id", "http_status", "envelope", "url", "attempt",
    )).alias("w")
    return (
        c.groupBy("feed", "request_day", "query").agg(latest)
        .select(
            F.col("w.request_id").alias("request_id"), "feed", "request_day", "query",
            F.col("w.url").alias("url"), F.col("w.fetched_at").alias("fetched_at"),
            F.col("w.http_status").alias("http_status"), F.col("w.envelope").alias("envelope"),
        )
    )


def envelope_outcome(http_status: Column, envelope: Column) -> Column:
    """``error``, ``empty`` or ``records`` for one call.

    error: no status, a status other than 200, an envelope that is not a
    JSON object and nothing else, or an object without a ``data`` key.  empty: ``data`` is
    null or an empty list.  records: status 200 and no envelope.
    """
    keys = F.json_object_keys(envelope)
    # the key functions read only the first value; as a list, text after it is an error
    single = F.json_array_length(F.concat(F.lit("["), envelope, F.lit("]"))) == 1
    has_data = F.coalesce(F.array_contains(keys, "data") & single, F.lit(False))
    data = F.get_json_object(envelope, "$.data")
    empty_data = data.isNull() | (F.regexp_replace(data, r"\s", "") == "[]")
    return (
        F.when(http_status.isNull() | (http_status != 200), F.lit("error"))
        .when(envelope.isNull(), F.lit("records"))
        .when(~has_data, F.lit("error"))
        .when(empty_data, F.lit("empty"))
        .otherwise(F.lit("records"))
    )


def envelope_check(calls: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Outcome of every counting call: ``request_id, feed, request_day, outcome``."""
    return counting_calls(calls, date_from, date_to).select(
        "request_id", "feed", "request_day",
        envelope_outcome(F.col("http_status"), F.col("envelope")).alias("outcome"),
    )


def fail_on_bad_envelopes(calls: DataFrame, date_from=None, date_to=None) -> None:
    """Raises naming the first counting call whose envelope is an error."""
    bad = (
        envelope_check(calls, date_from, date_to)
        .where(F.col("outcome") == "error")
        .orderBy("request_id")
        .select("request_id", "feed", "request_day")
        .take(1)
    )
    if bad:
        r = bad[0]
        raise RuntimeError(
            f"feed call {r.request_id} ({r.feed}, {r.request_day}) returned an error "
            "envelope; nothing staged"
        )


def records_of_counting_calls(records: DataFrame, calls: DataFrame, feed: str,
                              date_from=None, date_to=None) -> DataFrame:
    """Landed records whose call counts for ``feed``.

    A left-semi join on ``request_id``; the call side has one row per call,
    and Spark broadcasts it or shuffles both sides by its size.
    """
    ids = counting_calls(calls.where(F.col("feed") == feed), date_from, date_to).select("request_id")
    return records.join(ids, "request_id", "left_semi")


def call_range(calls: DataFrame) -> tuple:
    """First and last ``request_day`` of the call log (one small aggregate)."""
    r = calls.agg(F.min("request_day").alias("lo"), F.max("request_day").alias("hi")).first()
    return r.lo, r.hi


def _days(spark: SparkSession, date_from, date_to) -> DataFrame:
    """One row per day of an inclusive range; empty when reversed."""
    lo, hi = _as_date(date_from), _as_date(date_to)
    return (
        spark.range(1)
        .select(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>")).alias("d"))
        .select(F.explode("d").alias("request_day"))
    )


def request_plan(spark: SparkSession, date_from, date_to, base_url: str = DEFAULT_BASE_URL,
                 fuel_types: Sequence[str] | None = None,
                 demand_dataset: str = DEFAULT_DEMAND_DATASET) -> DataFrame:
    """One request per feed and day of ``[date_from, date_to]``.

    Columns ``feed, request_day, url, query``.  A reversed range gives no
    rows and the full schema.
    """
    base = base_url.rstrip("/")
    day = F.date_format("request_day", "yyyy-MM-dd")
    fuel_suffix = "".join(f"&fuelType={f}" for f in (fuel_types or []))
    feeds = F.explode(F.array(F.lit(FEED_PRICES), F.lit(FEED_FUEL), F.lit(FEED_DEMAND))).alias("feed")
    url = (
        F.when(F.col("feed") == FEED_PRICES,
               F.concat(F.lit(f"{base}/balancing/settlement/system-prices/"), day))
        .when(F.col("feed") == FEED_FUEL, F.lit(f"{base}/datasets/FUELINST"))
        .otherwise(F.lit(f"{base}/datasets/{demand_dataset}"))
    )
    query = (
        F.when(F.col("feed") == FEED_PRICES, F.lit("format=json"))
        .when(F.col("feed") == FEED_FUEL,
              F.concat(F.lit("settlementDateFrom="), day, F.lit("&settlementDateTo="), day,
                       F.lit("&format=json" + fuel_suffix)))
        .otherwise(F.concat(F.lit("publishDateTimeFrom="), day, F.lit("T00:00:00Z&publishDateTimeTo="),
                            day, F.lit("T23:59:59Z&format=json")))
    )
    return (
        _days(spark, date_from, date_to)
        .select("request_day", feeds)
        .select("feed", "request_day", url.alias("url"), query.alias("query"))
    )


def publish_window_filter(demand_records: DataFrame, date_from, date_to) -> DataFrame:
    """Demand records published from ``date_from`` 00:00:00 to ``date_to``
    23:59:59 UTC inclusive; both are dates or ISO texts.

    The column is compared with two fixed instants, so Parquet can skip row
    groups and the session time zone plays no part.
    """
    day = lambda d: _dt.date.fromisoformat(d) if isinstance(d, str) else d
    at = lambda d, *clock: F.lit(_dt.datetime.combine(day(d), _dt.time(*clock), _dt.timezone.utc)).cast("timestamp")
    return demand_records.where(F.col("publish_time").between(at(date_from, 0, 0, 0), at(date_to, 23, 59, 59)))
