"""The daily commodity dimension: gas and carbon prices, gap-filled.

Gas and carbon daily means are full-outer-joined on date, then each price
is carried forward in date order with no age limit, and leading gaps are
filled backward from the first known price.  Days quoted in neither file
stay absent (no calendar is invented), so a fact row on such a day gets no
commodity prices.

The dimension has one row per quoted day (a few hundred a year), so the
fill windows run over one ordered partition; that is the whole dimension,
not the fact, and its size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.params import DEFAULTS, MarketConstants


def _upto():
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _all():
    return Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def forward_fill(c: str) -> Column:
    """Last non-null value at or before each row, in date order."""
    return F.last(c, ignorenulls=True).over(_upto())


def backward_fill(c: str) -> Column:
    """After a forward fill: the first non-null value of the whole column."""
    return F.coalesce(forward_fill(c), F.first(c, ignorenulls=True).over(_all()))


def joined_quotes(gas_daily: DataFrame, carbon_daily: DataFrame) -> DataFrame:
    """Dates from either side with their daily means (nulls where unquoted)."""
    return gas_daily.join(carbon_daily, "date", "full")


def commodity_dimension(gas_daily: DataFrame, carbon_daily: DataFrame,
                        k: MarketConstants = DEFAULTS) -> DataFrame:
    """``dim_commodity_prices`` rows, filled, with the fixed exchange rate."""
    return filled_dimension(joined_quotes(gas_daily, carbon_daily), k)


def filled_dimension(joined: DataFrame, k: MarketConstants = DEFAULTS) -> DataFrame:
    """:func:`commodity_dimension` from the :func:`joined_quotes`."""
    return joined.select(
        "date",
        backward_fill("gas_p_per_therm").alias("gas_p_per_therm"),
        backward_fill("carbon_eur_per_tco2").alias("carbon_eur_per_tco2"),
        F.lit(k.eur_gbp).alias("eur_gbp"),
    )


def dimension_counts(dim: DataFrame) -> DataFrame:
    """Rows and remaining nulls of a filled dimension, with the verdict."""
    return dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("gas_p_per_therm").isNull(), 1)).alias("null_gas"),
        F.count(F.when(F.col("carbon_eur_per_tco2").isNull(), 1)).alias("null_carbon"),
    ).withColumn(
        "passed", (F.col("rows") > 0) & (F.col("null_gas") == 0) & (F.col("null_carbon") == 0)
    )


def check_dimension(dim: DataFrame) -> None:
    """Fails on null gas, then null carbon, then no rows."""
    r = dimension_counts(dim).first()
    if r.null_gas:
        raise RuntimeError(f"commodity dimension has {r.null_gas} days without a gas price")
    if r.null_carbon:
        raise RuntimeError(f"commodity dimension has {r.null_carbon} days without a carbon price")
    if r.rows == 0:
        raise RuntimeError("commodity dimension is empty")


def _source(c: str) -> tuple[Column, Column]:
    prev = F.last(F.when(F.col(c).isNotNull(), F.col("date")), ignorenulls=True).over(_upto())
    nxt = F.first(F.when(F.col(c).isNotNull(), F.col("date")), ignorenulls=True).over(_all())
    src_date = F.coalesce(prev, nxt)
    kind = (
        F.when(F.col(c).isNotNull(), F.lit("quoted"))
        .when(prev.isNotNull(), F.lit("forward"))
        .when(nxt.isNotNull(), F.lit("backward"))
        .otherwise(F.lit("none"))
    )
    return kind, F.datediff("date", src_date).cast("int")


def commodity_fill_audit(gas_daily: DataFrame, carbon_daily: DataFrame) -> DataFrame:
    """Per dimension date: where each price came from and how old it is."""
    j = joined_quotes(gas_daily, carbon_daily)
    gk, ga = _source("gas_p_per_therm")
    ck, ca = _source("carbon_eur_per_tco2")
    return j.select(
        "date", gk.alias("gas_source"), ck.alias("carbon_source"),
        ga.alias("gas_age_days"), ca.alias("carbon_age_days"),
    )
