"""Settlement periods in UK local time: half hours of a day, fewer or more when clocks change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _clock_change(date: Column, month: int) -> Column:
    """Last Sunday of the month in the date's year."""
    return F.next_day(F.make_date(F.year(date), F.lit(month), F.lit(24)), "Sun")


def expected_periods(date: Column) -> Column:
    """Periods of a date: 46 when clocks go forward, 50 when they go back, else 48."""
    return (F.when(date == _clock_change(date, 3), 46).when(date == _clock_change(date, 10), 50).otherwise(48))


def period_number(date: Column, period: Column) -> Column:
    """Number of the period on a scale without gaps: a date's last period and
    the next date's first one are neighbours."""
    summer = (date > _clock_change(date, 3)) & (date <= _clock_change(date, 10))
    return F.unix_date(date).cast("long") * 48 + period - F.when(summer, 2).otherwise(0)


def period_start(date: Column, period: Column) -> Column:
    """The instant at which a period starts, whatever the session's time zone."""
    midnight = F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(date).cast("long") * 86_400), "Europe/London")
    return F.timestamp_micros(F.unix_micros(midnight) + (period.cast("long") - 1) * 1_800_000_000)
