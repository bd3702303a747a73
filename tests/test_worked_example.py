"""A small hand-worked market: quotes, prices and fuel readings through the
dimension, the fact and the reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridspread.operators import commodities, fact, quality, reports


def d(day: int) -> dt.date:
    return dt.date(2026, 4, day)


@pytest.fixture(scope="module")
def example(spark):
    gas = spark.createDataFrame(
        [(d(1), 97.99), (d(2), 102.09), (d(7), 105.65)], "date date, price double")
    carbon = spark.createDataFrame(
        [(d(2), 70.0), (d(2), 72.0), (d(3), 74.0)], "date date, price double")
    dim = commodities.commodity_dimension(
        gas.groupBy("date").agg(F.avg("price").alias("gas_p_per_therm")),
        carbon.groupBy("date").agg(F.avg("price").alias("carbon_eur_per_tco2")),
    )
    prices = spark.createDataFrame([
        (d(1), 1, 100.0, 100.0), (d(1), 2, -20.5, -20.5), (d(2), 1, None, 80.0),
        (d(3), 1, 60.0, 55.0), (d(4), 1, 75.0, 75.0), (d(7), 1, 120.0, 120.0),
    ], "date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double")
    fuel = spark.createDataFrame([
        (d(1), 1, "WIND", 100.0), (d(1), 1, "wind", 200.0), (d(1), 1, "CCGT", 700.0),
        (d(1), 2, "CCGT", 500.0), (d(1), 2, "WIND", None),
        (d(2), 1, "WIND", 50.0), (d(2), 1, "INTFR", -50.0),
        (d(3), 1, "WIND", 120.0), (d(3), 1, "INTFR", -20.0),
        (d(7), 1, "WIND", None),
    ], "date date, settlement_period int, fuel_type string, generation_mw double")
    f = fact.market_fact(prices, fuel, dim)
    return dim, f


def test_dimension_fills(example):
    dim, _ = example
    got = {r.date: (r.gas_p_per_therm, r.carbon_eur_per_tco2, r.eur_gbp) for r in dim.collect()}
    assert got == {
        d(1): (97.99, 71.0, 0.86), d(2): (102.09, 71.0, 0.86),
        d(3): (102.09, 74.0, 0.86), d(7): (105.65, 74.0, 0.86),
    }


def test_fact_values(example):
    _, f = example
    rows = f.collect()
    assert [(r.date, r.settlement_period) for r in rows] == [
        (d(1), 1), (d(1), 2), (d(2), 1), (d(3), 1), (d(4), 1), (d(7), 1)]
    want = [
        (30.0, 33.435584, 21.9816, 36.472391, 14.490791),
        (0.0, 33.435584, 21.9816, -84.027609, -106.009209),
        (None, 34.834562, 21.9816, None, None),
        (120.0, 34.834562, 22.9104, -6.185668, -29.096068),
        (None, None, None, None, None),
        (None, 36.049285, 22.9104, 51.506359, 28.595959),
    ]
    for r, w in zip(rows, want):
        got = (r.wind_pct, r.gas_gbp_mwh, r.carbon_gbp_mwh, r.spark_spread_gbp_mwh, r.clean_spark_spread_gbp_mwh)
        for g, e in zip(got, w):
            assert (g is None and e is None) or abs(g - e) < 1e-6, (got, w)


def test_reports(example):
    _, f = example
    assert [tuple(r) for r in reports.price_duration(f).orderBy("rank_desc").collect()] == [
        (120.0, 1), (100.0, 2), (75.0, 3), (60.0, 4), (-20.5, 5)]
    assert [tuple(r) for r in reports.negative_price_events(f).collect()] == [
        (d(1), 2, -20.5, -106.01, 33.44, 21.98)]
    q = reports.carbon_quartiles(f).first()
    assert (q.min_value, q.max_value) == pytest.approx((21.9816, 22.9104))
    assert (q.q1, q.median, q.q3) == pytest.approx((21.9816, 21.9816, 21.9816))
    c = reports.clean_spread_range(f).first()
    assert (c.min_css, c.max_css, c.avg_css) == pytest.approx((-106.009209, 28.595959, -23.0), abs=1e-6)
    assert tuple(reports.monthly_summary(f).first()) == ("2026-04", 66.9, 50.0, -23.0)
    assert tuple(reports.null_profile(f).first()) == (0, 0, 1, 0)
    counts = {r.date: r.row_count for r in reports.daily_row_counts(f).collect()}
    assert counts == {d(1): 2, d(2): 1, d(3): 1, d(4): 1, d(7): 1}
    assert reports.short_days(f).count() == 5
    gate = quality.fact_gate(f).first()
    assert (gate.total_rows, gate.null_key_rows, gate.bad_period_rows, gate.short_days, gate.passed) == (
        6, 0, 0, 5, True)
