"""Data-quality gates of the published fact.

A gate returns a small DataFrame of violation counts computed by one chain
of aggregations; a separate step turns a failed gate into an exception.
Counting first and raising afterwards keeps the checks lazy and lets one
job report every count at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.params import DEFAULTS, MarketConstants


def fact_gate(fact: DataFrame, k: MarketConstants = DEFAULTS) -> DataFrame:
    """One row: ``total_rows, null_key_rows, bad_period_rows, short_days, passed``.

    Rows are reduced to (date, period) groups first, then to dates, then to
    one row, so distinct periods per day are counted without per-day sets.
    """
    d, p = F.col("date"), F.col("settlement_period")
    pairs = fact.groupBy("date", "settlement_period").agg(F.count(F.lit(1)).alias("_rows"))
    null_key = d.isNull() | p.isNull()
    bad_period = ~F.coalesce(p.between(1, k.max_period), F.lit(False))
    per_day = pairs.groupBy("date").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(null_key, F.col("_rows")).otherwise(0)).alias("_null_key"),
        F.sum(F.when(bad_period, F.col("_rows")).otherwise(0)).alias("_bad"),
        F.count(p).alias("_periods"),
    )
    g = per_day.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_null_key"), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("bad_period_rows"),
        F.count(F.when(d.isNotNull() & (F.col("_periods") < k.min_day_periods), 1)).alias("short_days"),
    )
    return g.withColumn(
        "passed", (F.col("total_rows") > 0) & (F.col("null_key_rows") == 0) & (F.col("bad_period_rows") == 0)
    )


def enforce_fact_gate(gate_row) -> None:
    """Raises on a failed fact gate; warns on short days."""
    import warnings
    if gate_row.total_rows == 0:
        raise RuntimeError("fact table is empty")
    if gate_row.null_key_rows:
        raise RuntimeError(f"fact table has {gate_row.null_key_rows} rows with a null date or settlement_period")
    if gate_row.bad_period_rows:
        raise RuntimeError(f"fact table has {gate_row.bad_period_rows} rows with a settlement_period outside 1-50")
    if gate_row.short_days:
        warnings.warn(f"{gate_row.short_days} days have fewer than 46 settlement periods")
