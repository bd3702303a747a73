"""Presentation helpers for report queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column, scale: int = 2) -> Column:
    """Half-away-from-zero rounding; a value that rounds to zero is ``0.0``,
    never ``-0.0``."""
    r = F.round(c, scale)
    return F.when(r == F.lit(0.0), F.lit(0.0)).otherwise(r)


def month_label(date: Column) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(date, "yyyy-MM")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a long (0 on no rows)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where_or_null(cond: Column) -> Column:
    """Rows where ``cond`` is true; null over an empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")
