"""Fetch jobs, answered by the recorded responses of the API.

With :class:`gridspread.sources.fetch.HttpTransport` and a request plan in
place of the recording, the same steps call the API itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.params import FEED_PRICES
from gridspread.plans import fetch as plans
from gridspread.sources.feed_source import register_feed_source
from gridspread.sources.fetch import RecordedAnswers, fetch_bodies, land_records, recorded_answers
from gridspread.sources.tables import publish_table, read_current, read_table, run_dir


def fetch_and_stage(spark: SparkSession, root: str) -> DataFrame:
    """Fetches every recorded request, stages the records and sums them up by day."""
    responses = read_table(spark, root, "feed_responses")
    warehouse = run_dir(spark, "fetch")
    plans.fetch_and_stage(spark, recorded_answers(responses, responses), RecordedAnswers(), warehouse)
    return plans.staged_days(spark, warehouse)


def _fetched(spark: SparkSession, root: str, feed: str | None = None) -> DataFrame:
    requests = read_table(spark, root, "feed_requests")
    if feed:
        requests = requests.where(requests.feed == feed)
    answers = fetch_bodies(recorded_answers(requests, read_table(spark, root, "feed_responses")), RecordedAnswers())
    warehouse = run_dir(spark, "fetch")
    publish_table(spark, answers, warehouse, "feed_answers")
    return read_current(spark, warehouse, "feed_answers")


def feed_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Fetches every request of the call log again and lands the bodies."""
    return _fetched(spark, root)


def feed_source(spark: SparkSession, root: str) -> DataFrame:
    """All recorded answers, read through the ``market_feed`` data source."""
    register_feed_source(spark)
    recorded = f"{root.rstrip('/')}/feed_responses.parquet"
    return spark.read.format("market_feed").options(requests=recorded, answers=recorded).load()


def envelope_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The price records of the call log's requests, fetched again."""
    return land_records(_fetched(spark, root, FEED_PRICES), FEED_PRICES)
