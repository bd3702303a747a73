"""Supply reports on small rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from conftest import  table_root
from gridspread.jobs.registry import JOBS
from gridspread.operators import supply
from gridspread.sources import feeds, staging

PRICES = "date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double"
DEMAND = "date date, settlement_period int, demand_mw double, publish_time timestamp"


def test_spells_cross_clock_changes(spark):
    spring, autumn = dt.date(2026, 3, 29), dt.date(2026, 10, 25)
    after = lambda d: d + dt.timedelta(days=1)
    rows = [(spring, 46, -1.0), (spring, 47, -9.0), (after(spring), 1, -3.0), (after(spring), 1, -5.0),
            (after(spring), 2, None), (after(spring), 3, -2.0),
            (autumn, 49, -1.0), (autumn, 50, -2.0), (after(autumn), 1, -3.0), (after(autumn), 2, 0.0)]
    got = supply.negative_price_spells(spark.createDataFrame([(*r, None) for r in rows], PRICES))
    assert sorted(map(tuple, got.collect())) == [
        (spring, 46, after(spring), 1, 2, -4.0, -2.5),
        (after(spring), 3, after(spring), 3, 1, -2.0, -2.0),
        (autumn, 49, after(autumn), 1, 3, -3.0, -2.0)]


def test_lead_hours_follow_local_time(spark):
    # period 3 of a summer day starts at 00:00 UTC; a forecast after the start has a negative lead
    day = dt.date(2026, 7, 1)
    at = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    rows = [(day, 3, 100.0, at("2026-06-30 22:00:00")), (day, 3, 90.0, at("2026-06-30 22:00:01")),
            (day, 3, None, at("2026-06-30 20:00:00")), (day, 3, 120.0, at("2026-07-01 00:00:01"))]
    got = supply.demand_forecast_drift(spark.createDataFrame(rows, DEMAND))
    assert sorted(map(tuple, got.collect())) == [(-1, 1, 0.0, 0.0), (1, 1, 30.0, 30.0), (2, 1, 20.0, 20.0)]


def _fact(spark, values):
    day = dt.date(2026, 4, 1)
    fact = [(day, i + 1, *map(float, v[:4])) for i, v in enumerate(values)]
    demand = [(day, i + 1, float(v[4]), dt.datetime(2026, 4, 1)) for i, v in enumerate(values)]
    return (spark.createDataFrame(fact, "date date, settlement_period int, sbp_gbp_mwh double, wind_pct double, "
                                        "gas_gbp_mwh double, carbon_gbp_mwh double"),
            spark.createDataFrame(demand, DEMAND))


def test_price_drivers_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    x = rng.normal([40, 30, 20, 30_000], [10, 3, 2, 4_000], (40, 4))
    y = 5 - x[:, 0] + 2 * x[:, 1] + 3 * x[:, 2] + x[:, 3] / 1000 + rng.normal(0, 2, 40)
    got = supply.price_drivers(*_fact(spark, np.column_stack([y, x]))).collect()
    full = np.column_stack([np.ones(40), x])
    want, rest = np.linalg.lstsq(full, y, rcond=None)[:2]
    assert [r.coefficient for r in got] == pytest.approx(want, rel=1e-7)
    assert {r.n for r in got} == {40}
    assert got[0].r_squared == pytest.approx(1 - rest[0] / ((y - y.mean()) ** 2).sum())


def test_price_drivers_without_a_unique_fit(spark):
    values = [(i, i * i, 30, i, 7 * i) for i in range(20)]  # a constant and two proportional columns
    for rows in (values, values[:1]):
        got = supply.price_drivers(*_fact(spark, rows)).collect()
        assert [(r.term, r.coefficient, r.n, r.r_squared) for r in got] == [
            (t, None, len(rows), None) for t in ["intercept", *supply.DRIVERS]]


def test_units_count_once_and_fuels_merge(spark):
    day = dt.date(2026, 4, 1)
    fuel = spark.createDataFrame(
        [(day, 1, "WIND", 10.0, "a"), (day, 1, " wind", 30.0, "a"), (day, 1, "CCGT", -10.0, "b"), (day, 1, "CCGT", None, "c")],
        "date date, settlement_period int, fuel_type string, generation_mw double, bm_unit string")
    shares = supply.fuel_mix_shares(fuel).orderBy("fuel").collect()
    assert [(r.fuel, r.generation_mw, round(r.share_pct, 6)) for r in shares] == [
        ("CCGT", -10.0, -33.333333), ("WIND", 40.0, 133.333333)]
    demand = spark.createDataFrame([(day, 1, 5.0, dt.datetime(2026, 4, 1)), (day, 2, 6.0, dt.datetime(2026, 4, 1))], DEMAND)
    prices = spark.createDataFrame([(day, 1, 3.0, None), (day, 1, 5.0, None)], PRICES)
    got = supply.demand_tightness(demand, fuel, prices).orderBy("settlement_period").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 5.0, 10.0, 5.0, 50.0, 4.0), (2, 6.0, None, None, None, None)]


def test_unit_means_from_landed_readings(spark):
    day, at = dt.date(2026, 4, 1), dt.datetime(2026, 4, 2)
    calls = spark.createDataFrame(
        [(1, "fuelinst", day, "q", at, 200, None, "u", 1), (2, "fuelinst", day, "q", at + dt.timedelta(1), 200, None, "u", 2),
         (3, "fuelinst", day, "r", at, 200, None, "u", 1)],
        "request_id bigint, feed string, request_day date, query string, fetched_at timestamp, http_status int, envelope string, url string, attempt int")
    # the first call was made again; one period is written in two ways
    readings = [(1, "1", "a", "WIND", "900"), (2, "1", "a", "WIND", "10"), (2, "1", "a", "WIND", "20"), (3, "1.0", "a", "WIND", "60"),
                (3, "1", "a", None, "500"), (3, "1", "b", "CCGT", "n/a"), (3, None, "b", "CCGT", "7"), (3, "2", "b", "CCGT", "-4")]
    fuel = spark.createDataFrame(
        [(n, r[0], "2026-04-01", *r[1:], at, at) for n, r in enumerate(readings)],
        "record_id bigint, request_id bigint, settlement_date string, settlement_period string, bm_unit string, fuel_type string, "
        "generation string, publish_time timestamp, start_time timestamp")
    want = [(day, 1, "a", 30.0), (day, 1, "b", None), (day, 2, "b", -4.0)]
    typed = staging.typed_fuel(feeds.records_of_counting_calls(fuel, calls, "fuelinst"))
    for got in (supply.unit_means_landed(fuel, calls), supply.unit_means(typed)):
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_gaps_list_absent_days_and_ignore_odd_periods(spark):
    day = dt.date(2026, 3, 29)
    prices = spark.createDataFrame([(day, p, None, None) for p in [*range(1, 45), 46, 46, 99]], PRICES)
    requests = spark.createDataFrame([(day, "u", "q"), (day + dt.timedelta(days=1), "u", "q")],
                                     "request_day date, url string, query string")
    got = supply.price_gaps(prices, requests).orderBy("date").collect()
    assert [(r.expected_periods, r.missing_periods) for r in got] == [(46, [45]), (48, list(range(1, 49)))]


def test_history_refuses_broken_legacy_rows(spark):
    with pytest.raises(RuntimeError, match="breaks constraints"):
        JOBS["history_fact"](spark, table_root("odd"))
