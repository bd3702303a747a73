"""Fetching, landing and staging with a made-up API."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from gridspread.plans.fetch import fetch_and_stage
from gridspread.sources.feeds import request_plan
from gridspread.sources.fetch import fetch_bodies
from gridspread.sources.staging import stage_system_prices
from gridspread.sources.tables import has_table, publish_table, read_current, run_dir

DAY = dt.date(2026, 4, 1)


def made_up_api(broken: str = "none"):
    """Answers with one price, two fuel readings and no demand a day."""
    def answer(request, timeout):
        assert timeout == 20.0
        if broken in request.url + request.query:
            return 200, '{"data": []} <html>'
        day, rows = request.request_day.isoformat(), None
        if request.feed == "system_prices":
            rows = [{"settlementDate": day, "settlementPeriod": 1, "systemBuyPrice": -12.5, "systemSellPrice": "n/a"}]
        elif request.feed == "fuelinst":
            rows = [{"settlementDate": day, "settlementPeriod": "2.0", "fuelType": "WIND", "generation": g,
                     "bmUnit": "U1", "publishTime": f"{day}T00:35:00Z", "startTime": f"{day}T00:30:00Z"}
                    for g in (5, None)]
        return 200, json.dumps({"data": rows})
    return answer


def rows(spark, folder, name):
    return sorted(map(tuple, read_current(spark, folder, name).collect()), key=str)


def test_two_days_from_api_to_staging(spark):
    folder = run_dir(spark, "api")
    plan = request_plan(spark, "2026-04-01", "2026-04-02")
    fetch_and_stage(spark, plan, made_up_api(), folder)
    days = [DAY, DAY + dt.timedelta(days=1)]
    prices = [(d, 1, -12.5, None) for d in days]
    assert rows(spark, folder, "stg_system_prices") == prices
    assert rows(spark, folder, "stg_fuel_mix") == sorted(
        [(d, 2, "WIND", g) for d in days for g in (5.0, None)], key=str)
    assert rows(spark, folder, "stg_demand_indo") == []

    calls = read_current(spark, folder, "feed_requests")
    assert calls.count() == calls.select("request_id").distinct().count() == 6
    assert {r.feed for r in calls.where("envelope is not null").collect()} == {"indo"}
    # the landed tables stage to the same rows
    again = stage_system_prices(read_current(spark, folder, "price_records"), calls)
    assert sorted(map(tuple, again.collect())) == prices

    with pytest.raises(RuntimeError, match="system-prices/2026-04-02"):
        fetch_and_stage(spark, plan, made_up_api("system-prices/2026-04-02"), folder)
    assert rows(spark, folder, "stg_system_prices") == prices
    with pytest.raises(FileExistsError):
        fetch_and_stage(spark, plan, made_up_api(), folder, mode="fail")
    fetch_and_stage(spark, plan, made_up_api(), folder, mode="append")
    assert rows(spark, folder, "stg_system_prices") == sorted(2 * prices, key=str)
    fuel = read_current(spark, folder, "fuel_records")
    assert fuel.count() == fuel.select("record_id").distinct().count() == 8


def test_write_modes(spark):
    folder = run_dir(spark, "modes")
    one = spark.range(1)
    publish_table(spark, one, folder, "t", mode="fail")
    publish_table(spark, one, folder, "t", mode="append")
    publish_table(spark, one, folder, "t", mode="append")
    assert read_current(spark, folder, "t").count() == 3
    publish_table(spark, one, folder, "t")
    assert read_current(spark, folder, "t").count() == 1
    with pytest.raises(ValueError, match="upsert"):
        publish_table(spark, one, folder, "u", mode="upsert")
    assert not has_table(spark, folder, "u")


def test_workers_hold_few_bodies_at_a_time(spark, monkeypatch):
    def memory_mb(request, timeout):
        import resource

        return 200, str(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1000)

    # another environment gets a worker that has done nothing else
    monkeypatch.setitem(spark.sparkContext.environment, "GRIDSPREAD_TEST_WORKER", "new")
    plan = spark.range(0, 100, 1, 1).selectExpr(
        "'indo' feed", "date'2026-04-01' request_day", "'u' url", "cast(id as string) query", "repeat(cast(id % 10 as string), 1000000) recorded_body")
    peaks = [int(r.body) for r in fetch_bodies(plan, memory_mb).select("body").collect()]
    assert len(peaks) == 100 and max(peaks) < 150


def test_long_answers_after_many_short_ones_take_little_memory(spark, monkeypatch):
    def worker_memory_mb(request, timeout):
        import resource

        return 200, f"{resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1000} {request.recorded_body}"

    # another environment gets a worker that has done nothing else
    monkeypatch.setitem(spark.sparkContext.environment, "GRIDSPREAD_TEST_WORKER", "short and long")
    plan = spark.range(0, 8500, 1, 1).selectExpr(
        "'indo' feed", "date'2026-04-01' request_day", "'u' url", "cast(id as string) query",
        "repeat('x', if(id < 8191, 1, 1000000)) recorded_body")
    found = fetch_bodies(plan, worker_memory_mb).selectExpr(
        "cast(split(body, ' ')[0] as int) mb", "length(split(body, ' ')[1]) size").groupBy("size").agg(
        {"*": "count", "mb": "max"}).collect()
    assert {r["size"]: r["count(1)"] for r in found} == {1: 8191, 1000000: 309}
    assert max(r["max(mb)"] for r in found) < 150
