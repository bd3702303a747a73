"""Change points and the falling price curve against plain searches."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from conftest import duck, table_root
from gridspread import sql as statements
from gridspread.jobs import supply
from gridspread.operators import curves


def plain_cuts(prices, shortest):
    n = len(prices)
    cost = 3 * math.log(n) * np.mean(np.diff(prices) ** 2) / 2

    def splits(i):
        yield from ([n, *rest] for rest in [[]] if n - i >= shortest or i == 0)
        for end in range(i + shortest, n - shortest + 1):
            yield from ([end, *rest] for rest in splits(end))

    def key(ends):
        bounds = [0, *ends]
        total = sum(((prices[a:b] - prices[a:b].mean()) ** 2).sum() + cost for a, b in zip(bounds, ends))
        return round(total, 6), len(ends), [-e for e in ends]
    return [0, *min(splits(0), key=key)[:-1]]


@pytest.mark.parametrize("seed", range(8))
def test_cuts_like_all_splits(seed):
    rng = np.random.default_rng(seed)
    prices = np.repeat(rng.normal(50, 30, 5), 5)[: rng.integers(8, 25)]
    prices = prices + rng.normal(0, [0, 3, 9][seed % 3], len(prices))
    assert curves.best_cuts(prices, 4) == plain_cuts(prices, 4)
    assert curves.best_cuts(np.full(40, 0.1)) == [0] and curves.best_cuts(prices[:0]) == []


def test_regimes_of_staged_prices(spark):
    day = lambda i: dt.date(2026, 1, 1) + dt.timedelta(days=2 * i)
    rows = [(day(i), 1, 10.0 + i % 2 + 50 * (i >= 12), None) for i in range(20)] + [(day(3), 2, math.inf, None), (day(30), 1, None, None)]
    schema = "date date, settlement_period int, sbp_gbp_mwh double, ssp_gbp_mwh double"
    got = curves.price_regimes(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [(day(0), day(11), 12, 10.5, None), (day(12), day(19), 8, 60.5, 50.0)]
    assert curves.price_regimes(spark.createDataFrame([], schema)).count() == 0


def test_curve_is_the_best_falling_one(spark):
    """Each level's price is the greatest mean of spans that start at or below it and end at or above it, taken the least."""
    got = supply.wind_price_curve(spark, table_root("sf0.01")).collect()
    points = duck(table_root("sf0.01")).execute(
        f"SELECT wind_pct, sum(sbp_gbp_mwh), count(*) FROM ({statements.statement('market_fact')}) "
        "WHERE isfinite(wind_pct) AND isfinite(sbp_gbp_mwh) GROUP BY 1 ORDER BY 1").fetchall()
    wind, totals, n = (np.array(c, float) for c in zip(*points))
    sums, counts = (np.concatenate([[0], np.cumsum(v)]) for v in (totals, n))
    means = (sums[None, 1:] - sums[:-1, None]) / np.where(counts[None, 1:] > counts[:-1, None], counts[None, 1:] - counts[:-1, None], np.nan)
    want = [np.nanmin(np.nanmax(means[: i + 1, i:], axis=1)) for i in range(len(wind))]
    level = np.searchsorted([r.wind_to_pct for r in got], wind)
    assert [got[i].sbp_gbp_mwh for i in level] == pytest.approx(want)
    assert sum(r.periods for r in got) == n.sum() and [r.level for r in got] == list(range(1, len(got) + 1))
    assert all(a.sbp_gbp_mwh > b.sbp_gbp_mwh for a, b in zip(got, got[1:]))
