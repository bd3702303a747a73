"""What a battery could have earned on each day's half-hour prices.

Dynamic programming over charge levels: for every level, the most that the rest
of the day can still earn.  Between two times at which the battery is full or
empty, at most one period moves less than full power, so levels a whole number
of full moves above empty or below full are enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.periods import expected_periods
from gridspread.operators.supply import period_prices

RESULT = "date date, earnings_gbp double, schedule_mwh array<double>"


def charge_levels(step: float, capacity: float) -> np.ndarray:
    """Charge levels that a best schedule needs, empty first."""
    if step <= 0 or capacity <= 0:
        return np.zeros(1)
    up = np.arange(int(capacity / step + 1e-9) + 1) * step
    levels = np.sort(np.concatenate([up, capacity - up]))
    return levels[np.concatenate([[True], np.diff(levels) > 1e-9 * capacity])]


def best_schedules(prices: np.ndarray, step: float, capacity: float) -> tuple[np.ndarray, np.ndarray]:
    """Earnings and sold energy per period of days with one price per column;
    nan where there is none.  Every day starts and ends empty."""
    levels = charge_levels(step, capacity)
    sold = levels[:, None] - levels  # from the line's level to the column's
    allowed = np.abs(sold) <= step * (1 + 1e-9)
    idle = np.eye(len(levels), dtype=bool)
    rest = np.where(levels > 0, -np.inf, 0.0) + np.zeros((len(prices), 1))
    choices = np.zeros((*prices.shape, len(levels)), np.int64)
    for period in reversed(range(prices.shape[1])):
        price = prices[:, period, None, None]
        known = ~np.isnan(price)
        gain = np.where(np.where(known, allowed, idle), np.where(known, price, 0) * sold + rest[:, None, :], -np.inf)
        choices[:, period] = gain.argmax(axis=2)
        rest = gain.max(axis=2)
    at, schedule = np.zeros(len(prices), np.int64), np.zeros(prices.shape)
    for period in range(prices.shape[1]):
        to = choices[np.arange(len(prices)), period, at]
        schedule[:, period], at = sold[at, to], to
    return np.maximum(rest[:, 0], 0.0), schedule + 0.0


def battery_dispatch(stg_prices: DataFrame, power_mw: float = 1.0, capacity_mwh: float = 2.0) -> DataFrame:
    """Per date with a price: the most that sales minus purchases can come to,
    and the energy sold in each of its periods, negative where bought.

    The battery moves up to half an hour of ``power_mw`` per period without
    losses, holds up to ``capacity_mwh``, and is empty before and after every
    date.  It idles where a period has no finite price.  Repeated price rows of
    a period count by their mean.
    """
    prices = period_prices(stg_prices).where(
        F.col("settlement_period").between(1, expected_periods(F.col("date"))) & (F.abs("sbp_gbp_mwh") < float("inf")))
    days = prices.groupBy("date").agg(F.map_from_entries(F.collect_list(F.struct("settlement_period", "sbp_gbp_mwh"))).alias("known"))
    # one value per period of the date, null where there is no price
    days = days.select("date", F.transform(F.sequence(F.lit(1), expected_periods(F.col("date"))),
                                           lambda p: F.try_element_at("known", p)).alias("prices"))

    def solve(batches):
        for batch in batches:
            rows = batch.column(1).to_pylist()
            table = np.full((len(rows), max(map(len, rows), default=0)), np.nan)
            for line, row in zip(table, rows):
                line[: len(row)] = np.array(row, float)
            earnings, schedules = best_schedules(table, power_mw / 2, capacity_mwh)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(earnings), pa.array([s[: len(r)].tolist() for s, r in zip(schedules, rows)], pa.list_(pa.float64()))],
                names=["date", "earnings_gbp", "schedule_mwh"])

    return days.mapInArrow(solve, RESULT)
