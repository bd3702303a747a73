"""Malformed keys fail every job that counts their records, and no other."""

from __future__ import annotations

import datetime as dt

import pytest

from gridspread.operators import audits, reports, wind
from gridspread.sources import staging
from gridspread.sources.feeds import envelope_outcome, publish_window_filter

AT = dt.datetime(2024, 5, 1)
CALLS = "request_id bigint, feed string, request_day date, url string, query string, fetched_at timestamp, " \
        "http_status int, attempt int, envelope string"


def calls(spark, feed):
    """Call 1 is superseded by call 2."""
    return spark.createDataFrame(
        [(i, feed, AT.date(), "u", "q", AT + dt.timedelta(hours=i), 200, 1, None) for i in (1, 2)], CALLS)


def prices(spark, call, day, period):
    rows = [(2, "2024-05-01", "1", "10", "9", AT), (call, day, period, "11", "9", AT)]
    return spark.createDataFrame(rows, "request_id bigint, settlement_date string, settlement_period string, "
                                       "system_buy_price string, system_sell_price string, landed_at timestamp")


def readings(spark, call, day, period, fuel="CCGT"):
    rows = [(1, 2, "U1", AT, AT, "2024-05-01", "1", "WIND", "10"), (2, call, "U2", AT, AT, day, period, fuel, "30")]
    return spark.createDataFrame(rows, "record_id bigint, request_id bigint, bm_unit string, publish_time timestamp, "
                                       "start_time timestamp, settlement_date string, settlement_period string, "
                                       "fuel_type string, generation string")


PRICE_JOBS = {"duration": reports.price_duration, "counts": reports.daily_row_counts}
FUEL_JOBS = {"units": audits.approx_unit_count, "late": audits.late_fuel_readings, "share": wind.wind_share_landed,
             "daily": lambda r, c: wind.wind_share_daily(staging.stage_fuel_mix(r, c)),
             "stage": staging.stage_fuel_mix, "totals": wind.generation_totals_landed,
             "generation": audits.fuel_generation_daily, "coverage": audits.unit_reporting_coverage}
BAD = [("01/05/2024", "2"), ("2024-05-01", "2.5"), ("01/05/2024", "x")]


@pytest.mark.parametrize("day,period", BAD)
@pytest.mark.parametrize("job", PRICE_JOBS)
def test_price_reports_fail(spark, job, day, period):
    staged = lambda call: staging.stage_system_prices(prices(spark, call, day, period), calls(spark, "system_prices"))
    with pytest.raises(Exception, match="unparseable|fractional"):
        PRICE_JOBS[job](staged(2)).collect()
    assert len(PRICE_JOBS[job](staged(1)).collect()) == 1


@pytest.mark.parametrize("day,period,fuel", [*[(*bad, "CCGT") for bad in BAD], ("01/05/2024", "2", None), (None, "1.5", "CCGT"),
                                             (None, "1.5", None)])
@pytest.mark.parametrize("job", FUEL_JOBS)
def test_fuel_reports_fail(spark, job, day, period, fuel):
    with pytest.raises(Exception, match="unparseable|fractional"):
        FUEL_JOBS[job](readings(spark, 2, day, period, fuel), calls(spark, "fuelinst")).collect()
    assert len(FUEL_JOBS[job](readings(spark, 1, day, period, fuel), calls(spark, "fuelinst")).collect()) == 1


@pytest.mark.parametrize("job", FUEL_JOBS)
def test_readings_without_a_fuel_are_dropped(spark, job):
    found = [FUEL_JOBS[job](readings(spark, call, "2024-05-02", "2", None), calls(spark, "fuelinst")).collect() for call in (1, 2)]
    assert found[0] == found[1] and len(found[0]) == 1


def test_junk_keys_are_dropped(spark):
    staged = staging.stage_system_prices(prices(spark, 2, "2024-05-01", "x"), calls(spark, "system_prices"))
    assert staged.count() == 1


def test_text_after_an_envelope_is_an_error(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([('{"data": []}',), ('{"data": []}<html>',), ('{"data": null} {}',)], "e string")
    assert [r[0] for r in df.select(envelope_outcome(F.lit(200), F.col("e"))).collect()] == ["empty", "error", "error"]


def test_publish_window_reaches_the_scan(spark, tmp_path):
    rows = [(dt.datetime(2024, 5, 1, 23, 59, 59, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc),)]
    spark.createDataFrame(rows, "publish_time timestamp").write.parquet(f"{tmp_path}/d")
    kept = publish_window_filter(spark.read.parquet(f"{tmp_path}/d"), "2024-05-01", "2024-05-01")
    assert kept.count() == 1
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(publish_time" in plan and "LessThanOrEqual" in plan
