"""Market figures as they were known at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspread.schemas import KEY


def figures_as_known(typed_demand: DataFrame, typed_prices: DataFrame) -> DataFrame:
    """One row per published forecast with what was known at its publication.

    Adds the forecast before it and, for the same settlement period, the latest
    date with a landed buy price and that price as last landed until then.
    Figures published or landed later never change a row, and repeated records
    change nothing.

    Landed prices and forecasts are put in one order of time, and the best price
    so far is carried along it, so that no forecast is joined with all earlier
    prices.  Both are first reduced to one row per period and instant.  The
    carry works on months; what a month starts with comes from a table with a
    row per period and month.
    """
    forecasts = typed_demand.groupBy(*KEY, F.col("publish_time").alias("at")).agg(F.max("demand_mw").alias("demand_mw"))
    earlier = Window.partitionBy(*KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    forecasts = forecasts.withColumn("previous_demand_mw", F.last("demand_mw", ignorenulls=True).over(earlier))

    # the largest of these is the latest date's price as last landed
    price = F.struct("date", "landed_at", "request_id", "sbp_gbp_mwh")
    landed = typed_prices.where(F.col("sbp_gbp_mwh").isNotNull()).groupBy(
        "settlement_period", F.col("landed_at").alias("at")).agg(F.max(price).alias("price"))

    month = F.trunc(F.col("at"), "month")
    events = forecasts.withColumn("forecast", F.lit(True)).unionByName(
        landed.withColumn("forecast", F.lit(False)), allowMissingColumns=True).withColumn("month", month)
    months = events.groupBy("settlement_period", "month").agg(F.max("price").alias("price"))
    before = Window.partitionBy("settlement_period").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("settlement_period", "month", F.max("price").over(before).alias("carried"))
    # a price landed at the very instant of a forecast was known
    so_far = Window.partitionBy("settlement_period", "month").orderBy("at", "forecast").rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("known", F.max("price").over(so_far)).where("forecast").join(months, ["settlement_period", "month"])
    best = F.greatest("known", "carried")
    return known.select(*KEY, F.col("at").alias("publish_time"), "demand_mw", "previous_demand_mw",
                        best["date"].alias("price_date"), best["sbp_gbp_mwh"].alias("sbp_gbp_mwh"))
