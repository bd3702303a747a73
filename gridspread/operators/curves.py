"""Price levels over time and over wind: change points and a falling curve."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals that differ by less, as a share of the prices' spread, are equal.
TIE = 1e-9


def best_cuts(prices: np.ndarray, shortest: int = 7) -> list[int]:
    """Where each regime of the daily prices starts, for the least total of
    squared differences and of 3 * ln(n) * v per regime; v is half the mean
    squared step from day to day.  Ties go to fewer regimes, then to longer
    first ones."""
    n = len(prices)
    if n < 2 * shortest:
        return [0] if n else []
    x = prices - prices.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost = 3 * math.log(n) * np.mean(np.diff(x) ** 2) / 2
    # the best total and number of regimes from each date on, and the first one's end
    total, regimes, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[n] = 0
    for i in range(n - shortest, -1, -1):
        to = np.arange(i + shortest, n + 1)
        at = squares[to] - squares[i] - (sums[to] - sums[i]) ** 2 / (to - i) + cost + total[to]
        to = to[at <= at.min() + TIE * (squares[n] + cost)]
        to = to[regimes[to] == regimes[to].min()]
        end[i] = to[-1]
        total[i] = squares[end[i]] - squares[i] - (sums[end[i]] - sums[i]) ** 2 / (end[i] - i) + cost + total[end[i]]
        regimes[i] = 1 + regimes[end[i]]
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def price_regimes(stg_prices: DataFrame) -> DataFrame:
    """Spans of dates between which the level of daily buy prices changed.

    A date's price is the mean of its finite ones, repeats counted.  Prices are
    reduced to one row per date on the cluster; only these rows, at most 366 a
    year, are searched for cuts in one place.
    """
    days = stg_prices.where(F.abs("sbp_gbp_mwh") < float("inf")).groupBy("date").agg(F.avg("sbp_gbp_mwh").alias("price"))
    rows = days.orderBy("date").collect()
    prices = np.array([r.price for r in rows], float)
    starts, out, before = best_cuts(prices), [], None
    for first, end in zip(starts, [*starts[1:], len(rows)]):
        mean = float(prices[first:end].mean())
        out.append((rows[first].date, rows[end - 1].date, end - first, mean, None if before is None else mean - before))
        before = mean
    return stg_prices.sparkSession.createDataFrame(
        out, "first_date date, last_date date, days bigint, mean_sbp_gbp_mwh double, change_gbp_mwh double")


def falling_levels(levels) -> list[list[float]]:
    """Levels of (from, to, sum, number) in order, with neighbours merged until
    their means fall from each to the next."""
    out: list[list[float]] = []
    for level in levels:
        out.append(list(level))
        while len(out) > 1 and out[-1][2] * out[-2][3] >= out[-2][2] * out[-1][3]:
            _, to, total, n = out.pop()
            out[-1][1:] = [to, out[-1][2] + total, out[-1][3] + n]
    return out


def wind_price_curve(fact: DataFrame) -> DataFrame:
    """The best-fitting buy price for each wind share that never rises with it.

    Neighbouring wind shares are merged while the price between them doesn't
    fall.  Tasks merge within ranges of wind shares, as merges never depend on
    their order; what is left, far fewer levels than rows, is merged at last.
    """
    finite = lambda c: F.abs(c) < float("inf")
    points = fact.where(finite("wind_pct") & finite("sbp_gbp_mwh")).groupBy((F.col("wind_pct") + 0.0).alias("wind")).agg(
        F.sum("sbp_gbp_mwh").alias("total"), F.count("*").alias("n"))
    schema = "low double, high double, total double, n bigint"

    def merge(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        found = falling_levels((wind, wind, total, n) for wind, total, n in rows)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["low", "high", "total", "n"])

    parts = points.repartitionByRange("wind").sortWithinPartitions("wind").mapInArrow(merge, schema).collect()
    levels = falling_levels(sorted(map(tuple, parts)))
    return fact.sparkSession.createDataFrame(
        [(i, low, high, n, total / n) for i, (low, high, total, n) in enumerate(levels, 1)],
        "level bigint, wind_from_pct double, wind_to_pct double, periods bigint, sbp_gbp_mwh double")
