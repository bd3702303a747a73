"""The feed data source against a plain reading of the recorded answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import table_root
from gridspread.jobs.fetch import feed_source
from gridspread.sources.feed_source import FIELDS, GROUP_PARTS, FeedReader, register_feed_source

RESPONSES = "response_id bigint, feed string, request_day date, url string, query string, recorded_at timestamp, http_status int, body string"


def test_every_record_as_written(spark):
    root, latest = table_root("sf0.001"), {}
    for r in spark.read.parquet(f"{root}/feed_responses.parquet").collect():
        key = r.feed, r.request_day, r.url, r.query
        latest[key] = max(latest.get(key, (dt.datetime.min, 0, "")), (r.recorded_at, r.response_id, r.body))
    want = [(feed, day, *[record.get(f) for f in FIELDS.values()]) for (feed, day, _, _), (_, _, body) in latest.items()
            for record in json.loads(body, parse_int=str, parse_float=str)["data"] or []]
    order = lambda rows: sorted(rows, key=str)
    got = feed_source(spark, root)
    assert order(map(tuple, got.collect())) == order(want)
    assert order(map(tuple, got.where("feed = 'system_prices'").collect())) == order(r for r in want if r[0] == "system_prices")


def test_options_limit_the_calls(spark, tmp_path):
    at, good = dt.datetime(2026, 4, 1), '{"data": [{"settlementPeriod": 7.0, "demand": "x", "other": 1}, {"demand": null}]}'
    day = lambda n: dt.date(2026, 4, n)
    rows = [(1, "indo", day(1), "u", "q", at, 503, "down"), (2, "indo", day(1), "u", "q", at, 200, good),
            (3, "indo", day(2), "u", "q", at, 200, '{"error": 1}'), (4, "indo", day(3), "u", "q", at, 200, '{"data": null}'),
            (5, "fuelinst", day(1), "u", "q", at, 429, good)]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{tmp_path}/r")
    register_feed_source(spark)
    read = lambda **some: spark.read.format("market_feed").options(requests=f"{tmp_path}/r", answers=f"{tmp_path}/r", **some).load()
    first = read(feeds="indo", date_to="2026-04-01")
    assert [(r.settlement_period, r.demand) for r in first.collect()] == [("7.0", "x"), (None, None)]
    last = read(feeds="indo, system_prices", date_from="2026-04-03")
    assert last.count() == 0 and first.union(last).union(first).count() == 4
    assert read(feeds="system_prices").count() == 0
    for bad in (read(), read(feeds="indo", date_from="2026-04-02"), read(feeds="fuelinst")):
        with pytest.raises(Exception, match="failed"):
            bad.collect()


def test_days_share_the_reading_of_recorded_answers(spark, tmp_path):
    at, first = dt.datetime(2026, 4, 1), dt.date(2026, 4, 1)
    rows = [(n, "indo", first + dt.timedelta(n // 2), "u", "q", at, 200, '{"data": [{"demand": %d}]}' % n) for n in range(80)]
    spark.createDataFrame(rows, RESPONSES).coalesce(1).write.parquet(f"{tmp_path}/r")
    reader = FeedReader({"requests": f"{tmp_path}/r", "answers": f"{tmp_path}/r"})
    parts = reader.partitions()
    assert len(parts) <= GROUP_PARTS
    assert sorted(int(d) for p in parts for b in reader.read(p) for d in b.column("demand").to_pylist()) == list(range(1, 80, 2))
