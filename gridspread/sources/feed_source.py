"""The market feeds as a Spark data source: one table read straight from the API.

``register_feed_source(spark)`` makes the format ``market_feed`` known:

    spark.read.format("market_feed").options(
        requests=calls, feeds="system_prices", date_from="2026-04-01", date_to="2026-04-07").load()

``requests`` is a Parquet table of calls with feed, request_day, url and query,
such as a stored request plan or the call log.  ``feeds`` (separated by commas),
``date_from`` and ``date_to`` decide which calls are made, so a bad answer
elsewhere does no harm; each may be left out.  They are options because Spark
4.1 keeps the filters pushed into a Python source with the table, so that two
differently filtered reads of it in one query would get the same rows.  Every
feed and day is a partition of its own.  With ``answers``, a Parquet table of
recorded answers, calls are answered from it, and partitions follow its row
groups.  Both tables are read with Arrow, so their paths must be ones that Arrow
can open on the driver and the executors.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds

from gridspread.sources.fetch import FeedFetchError, HttpTransport

#: Columns and the record fields that they hold.
FIELDS = {
    "settlement_date": "settlementDate", "settlement_period": "settlementPeriod", "system_buy_price": "systemBuyPrice",
    "system_sell_price": "systemSellPrice", "bm_unit": "bmUnit", "fuel_type": "fuelType", "start_time": "startTime",
    "publish_time": "publishTime", "generation": "generation", "demand": "demand", "national_demand": "nationalDemand",
}


#: Parts that the answers of one Parquet row group are dealt to at most; each reads the group's bodies.
GROUP_PARTS = 8


class Call(NamedTuple):
    feed: str
    request_day: dt.date
    url: str
    query: str


@dataclass
class FeedDay(ds.InputPartition):
    """The calls of one feed and day."""

    calls: list[Call]

    def answers(self, timeout: float) -> Iterator[tuple[Call, int | None, str | None]]:
        ask = HttpTransport()
        for call in self.calls:
            try:
                status, body = ask(call, timeout)
            except Exception as e:
                raise _failure(call, e) from e
            yield call, status, body


@dataclass
class Recorded(ds.InputPartition):
    """Calls by the ``response_id`` of their answers, all in one row group."""

    group: Any
    calls: dict[int, Call]

    def answers(self, timeout: float) -> Iterator[tuple[Call, int | None, str | None]]:
        from pyarrow.parquet import ParquetFile

        # a few bodies at a time, as a group may have gigabytes of them
        with self.group.open() as file:
            batches = ParquetFile(file, buffer_size=1 << 20).iter_batches(
                16, [part.id for part in self.group.row_groups], ["response_id", "http_status", "body"], use_threads=False)
            for batch in batches:
                for at, response_id in enumerate(batch.column("response_id").to_pylist()):
                    if response_id in self.calls:
                        yield self.calls[response_id], batch.column("http_status")[at].as_py(), batch.column("body")[at].as_py()


@dataclass
class Unanswered(ds.InputPartition):
    """Calls that the recording has no answer to."""

    calls: list[Call]

    def answers(self, timeout: float) -> Iterator[tuple[Call, int | None, str | None]]:
        return ((call, 404, None) for call in self.calls)


def _failure(call: Call, error: Exception) -> FeedFetchError:
    return FeedFetchError(f"request {call.url}?{call.query} failed: {error!r}")


def records(body: str | None) -> list[dict]:
    """The records of an answer; numbers stay as written.  Fails on a body that
    isn't one JSON object with a ``data`` list or null."""
    answer = json.loads(body or "", parse_int=str, parse_float=str, parse_constant=str)
    data = answer["data"]
    if data is not None and not isinstance(data, list):
        raise ValueError("data is no list")
    return data or []


def _text(value: Any) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def recorded_parts(path: str, calls: set[Call], chosen: Any) -> list[ds.InputPartition]:
    """Deals the calls out by where their latest recorded answers stand, so that
    no task looks for its answers in all of them.  Bodies aren't read here."""
    import pyarrow.dataset as arrow

    groups = [g for f in arrow.dataset(path).get_fragments(filter=chosen) for g in f.split_by_row_group(filter=chosen)]
    latest: dict[Call, tuple] = {}
    for at, group in enumerate(groups):
        for batch in group.to_batches(columns=[*Call._fields, "recorded_at", "response_id"], filter=chosen):
            for *call, recorded_at, response_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (call := Call(*call)) in calls:
                    latest[call] = max(latest.get(call, (recorded_at, response_id, at)), (recorded_at, response_id, at))
    found = defaultdict(list)
    for call, (_, response_id, at) in latest.items():
        found[at].append((response_id, call))
    parts = [Recorded(groups[at], dict(some[k::GROUP_PARTS])) for at, some in found.items() for k in range(min(GROUP_PARTS, len(some)))]
    missing = sorted(calls - latest.keys())
    return parts + ([Unanswered(missing)] if missing else [])


class FeedReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.requests, self.answers = options["requests"], options.get("answers")
        self.timeout = float(options.get("timeout", "20"))
        self.feeds = [f.strip() for f in options["feeds"].split(",")] if "feeds" in options else None
        self.first = dt.date.fromisoformat(options.get("date_from", "0001-01-01"))
        self.last = dt.date.fromisoformat(options.get("date_to", "9999-12-31"))

    def partitions(self):
        import pyarrow.dataset as arrow

        chosen = (arrow.field("request_day") >= self.first) & (arrow.field("request_day") <= self.last)
        if self.feeds is not None:
            chosen &= arrow.field("feed").isin(self.feeds)
        calls = {Call(*r) for b in arrow.dataset(self.requests).to_batches(columns=list(Call._fields), filter=chosen)
                 for r in zip(*(c.to_pylist() for c in b.columns))}
        if self.answers:
            return recorded_parts(self.answers, calls, chosen)
        days = defaultdict(list)
        for call in sorted(calls):
            days[call.feed, call.request_day].append(call)
        return [FeedDay(some) for some in days.values()]

    def read(self, partition):
        import pyarrow as pa

        if partition is None:  # there is no call to make
            return
        names = ["feed", "request_day", *FIELDS]
        for call, status, body in partition.answers(self.timeout):
            try:
                if status != 200:
                    raise ValueError(f"HTTP {status}")
                found = [record or {} for record in records(body)]
                columns = [pa.array([_text(record.get(field)) for record in found], pa.string()) for field in FIELDS.values()]
            except Exception as e:
                raise _failure(call, e) from e
            yield pa.RecordBatch.from_arrays(
                [pa.array([call.feed] * len(found), pa.string()), pa.array([call.request_day] * len(found), pa.date32()), *columns],
                names=names)


class FeedSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "market_feed"

    def schema(self) -> str:
        return ", ".join(["feed string", "request_day date", *[f"{column} string" for column in FIELDS]])

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)


def register_feed_source(spark: SparkSession) -> None:
    """Makes ``market_feed`` known to the session."""
    spark.dataSource.register(FeedSource)
