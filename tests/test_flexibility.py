"""Battery earnings, figures as known at a time, and breaks in units' readings."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from gridspread.operators import battery, hindsight, outages

PRICES = "date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double"
DAY = dt.date(2026, 3, 29)  # 46 periods


@pytest.mark.parametrize("step,capacity", [(0.5, 1.0), (0.5, 0.8), (0.5, 0.3), (0.4, 1.0), (0.5, 0.0)])
def test_schedules_earn_the_most(step, capacity):
    rng = np.random.default_rng(5)
    prices = rng.normal(10, 40, (12, 6)).round(1)
    prices[rng.random(prices.shape) < 0.2] = np.nan
    # every schedule on a grid that holds all levels
    unit, plans = 0.1, []
    moves = [round(k * unit, 1) for k in range(-round(step / unit), round(step / unit) + 1) if k % 1 == 0]
    best = {0: np.zeros(len(prices))}
    for period in range(prices.shape[1]):
        after = {}
        for (level, earned), move in itertools.product(best.items(), moves):
            to = level - round(move / unit)
            if 0 <= to <= round(capacity / unit) + 1e-9:
                gain = np.where(np.isnan(prices[:, period]), 0 if move == 0 else -np.inf, np.nan_to_num(prices[:, period]) * move)
                after[to] = np.maximum(after.get(to, -np.inf), earned + gain)
        best = after
    earnings, schedule = battery.best_schedules(prices, step, capacity)
    assert earnings == pytest.approx(best[0])
    held = -np.cumsum(schedule, axis=1)
    assert (held > -1e-9).all() and (held < capacity + 1e-9).all() and np.abs(held[:, -1]).max() < 1e-9
    assert (np.abs(schedule) <= step + 1e-9).all() and (schedule[np.isnan(prices)] == 0).all()
    assert np.nansum(prices * schedule, axis=1) == pytest.approx(earnings)


def test_battery_days(spark):
    rows = [(DAY, 1, 10.0), (DAY, 1, 30.0), (DAY, 2, None), (DAY, 4, 50.0), (DAY, 5, math.inf), (DAY, 47, 900.0),
            (dt.date(2026, 4, 1), 48, 5.0), (dt.date(2026, 4, 2), 1, None), (dt.date(2026, 10, 25), 1, -4.0), (dt.date(2026, 10, 25), 50, 1.0)]
    got = {r.date: r for r in battery.battery_dispatch(spark.createDataFrame([(*r, None) for r in rows], PRICES)).collect()}
    assert {d: (r.earnings_gbp, len(r.schedule_mwh)) for d, r in got.items()} == {
        DAY: (15.0, 46), dt.date(2026, 4, 1): (0.0, 48), dt.date(2026, 10, 25): (2.5, 50)}
    assert got[DAY].schedule_mwh[:5] == [-0.5, 0.0, 0.0, 0.5, 0.0]


def test_only_what_was_known_counts(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-{text}:00")
    day = lambda text: dt.date.fromisoformat(f"2026-{text}")
    demand = [(day("05-02"), 1, 100.0, at("04-30 12:00")), (day("05-02"), 1, 120.0, at("05-01 09:00")), (day("05-02"), 1, 110.0, at("05-01 09:00")),
              (day("05-02"), 1, None, at("05-01 10:00")), (day("05-02"), 1, 90.0, at("05-01 11:00")), (day("05-02"), 2, 80.0, at("05-01 11:00"))]
    prices = [(day("04-28"), 1, 1.0, 1, at("04-29 00:00")), (day("04-29"), 1, 2.0, 2, at("04-30 12:00")), (day("04-28"), 1, 3.0, 3, at("05-01 08:00")),
              (day("04-29"), 1, 4.0, 4, at("05-01 10:00")), (day("04-29"), 1, 5.0, 5, at("05-01 10:00")), (day("04-30"), 1, None, 6, at("05-01 10:00")),
              (day("04-30"), 1, 7.0, 7, at("06-01 00:00"))]
    got = hindsight.figures_as_known(
        spark.createDataFrame(demand * 2, "date date, settlement_period int, demand_mw double, publish_time timestamp"),
        spark.createDataFrame(prices * 2, "date date, settlement_period int, sbp_gbp_mwh double, request_id bigint, landed_at timestamp"))
    assert [tuple(r)[3:] for r in got.orderBy("settlement_period", "publish_time").collect()] == [
        (100.0, None, day("04-29"), 2.0), (120.0, 100.0, day("04-29"), 2.0), (None, 120.0, day("04-29"), 5.0),
        (90.0, 120.0, day("04-29"), 5.0), (80.0, None, None, None)]


def test_breaks_and_spells_share_time(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-{text}:00+00:00")
    times = [("a", t) for t in ("01-01 00:00", "01-01 00:30", "01-01 01:01", "01-01 23:55", "01-03 00:10")] + [("b", "01-01 05:00")]
    readings = spark.createDataFrame([(u, at(t)) for u, t in times * 2], "bm_unit string, start_time timestamp")
    hours = lambda r: (r.bm_unit, round((r.break_end - r.break_start).total_seconds() / 60))
    assert sorted(map(hours, outages.reading_breaks(readings).collect())) == [("a", 31), ("a", 1374), ("a", 1455)]
    day = lambda n: dt.date(2026, 1, n)
    spells = spark.createDataFrame([(day(1), 2, day(1), 3), (day(1), 47, day(3), 1), (day(3), 2, day(3), 3)],
                                   "first_date date, first_period int, last_date date, last_period int")
    got = outages.outage_overlap(readings, spells).orderBy("break_start", "first_date", "first_period").collect()
    assert [(r.first_date.day, r.first_period, r.overlap_minutes) for r in got] == [(1, 2, 31.0), (1, 2, 29.0), (1, 47, 55.0), (1, 47, 1455.0)]
