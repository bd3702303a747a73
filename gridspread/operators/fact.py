"""The half-hourly market fact and its declarative twin.

``market_fact`` is one lazy plan: staged prices left-joined to per-period
wind share (a partial/final aggregate of the fuel readings) and to the
daily commodity dimension, then the cost and spread columns.  The fuel side
is aggregated before the join, so only one row per period crosses the
shuffle.  The dimension has at most one row per calendar day (it is keyed
by date), so it is broadcast; the price side never moves for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.functions import economics as ec
from gridspread.operators.wind import wind_share
from gridspread.params import DEFAULTS, MarketConstants
from gridspread.schemas import FACT_COLUMNS, KEY


def fact_columns(joined: DataFrame, k: MarketConstants = DEFAULTS) -> DataFrame:
    """Derives the cost and spread columns from prices, wind share and the
    day's commodity prices."""
    gas = ec.gas_cost(F.col("gas_p_per_therm"), k)
    carbon = ec.carbon_cost(F.col("carbon_eur_per_tco2"), ec.default_fx(F.col("eur_gbp"), k), k)
    spread = ec.spark_spread(F.col("sbp_gbp_mwh"), gas, k)
    return joined.select(
        "date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh", "wind_pct",
        gas.alias("gas_gbp_mwh"),
        carbon.alias("carbon_gbp_mwh"),
        spread.alias("spark_spread_gbp_mwh"),
        ec.clean_spark_spread(spread, carbon).alias("clean_spark_spread_gbp_mwh"),
    )


def market_fact_unsorted(stg_prices: DataFrame, stg_fuel: DataFrame | None, dim: DataFrame,
                         k: MarketConstants = DEFAULTS, wind: DataFrame | None = None) -> DataFrame:
    """The fact rows without the final ordering (for consumers that
    aggregate or re-sort anyway, so no range shuffle is paid).

    ``wind`` may carry a precomputed per-period wind share (for example
    from :func:`gridspread.operators.wind.wind_share_landed`); otherwise it
    is aggregated from ``stg_fuel``.
    """
    wind = wind_share(stg_fuel) if wind is None else wind
    joined = (
        stg_prices.where(F.col("date").isNotNull() & F.col("settlement_period").isNotNull())
        .join(wind, KEY, "left")
        .join(F.broadcast(dim.select("date", "gas_p_per_therm", "carbon_eur_per_tco2", "eur_gbp")),
              "date", "left")
    )
    return fact_columns(joined, k)


def fact_costs(stg_prices: DataFrame, dim: DataFrame, k: MarketConstants = DEFAULTS) -> DataFrame:
    """The fact's rows and columns except ``wind_pct``.

    Only the wind share needs the fuel readings, by far the largest input;
    prices, costs and spreads need the staged prices and the dimension.
    Reports that never read the wind share use this and skip the fuel scan.
    The rows are the fact's: one per staged price row.
    """
    joined = (
        stg_prices.where(F.col("date").isNotNull() & F.col("settlement_period").isNotNull())
        .withColumn("wind_pct", F.lit(None).cast("double"))
        .join(F.broadcast(dim.select("date", "gas_p_per_therm", "carbon_eur_per_tco2", "eur_gbp")),
              "date", "left")
    )
    return fact_columns(joined, k).drop("wind_pct")


def market_fact(stg_prices: DataFrame, stg_fuel: DataFrame | None, dim: DataFrame,
                k: MarketConstants = DEFAULTS, wind: DataFrame | None = None) -> DataFrame:
    """``fact_power_market`` rows ordered by date and settlement period.

    One row per staged price row, repeated rows included.
    """
    return market_fact_unsorted(stg_prices, stg_fuel, dim, k, wind).orderBy(*KEY)


MARKET_FACT_SQL = """
WITH day_costs AS (
    SELECT date,
           gas_p_per_therm / 100 / {mwh_per_therm}D AS gas_gbp_mwh,
           carbon_eur_per_tco2 * coalesce(eur_gbp, {eur_gbp}D) * {emissions}D AS carbon_gbp_mwh
    FROM {dim}
),
period_wind AS (
    SELECT date, settlement_period,
           100 * coalesce(sum(generation_mw) FILTER (WHERE upper(fuel_type) = 'WIND'), 0)
               / nullif(sum(generation_mw), 0) AS wind_pct
    FROM {fuel}
    GROUP BY ALL
)
SELECT date, settlement_period, sbp_gbp_mwh, ssp_gbp_mwh, wind_pct, gas_gbp_mwh, carbon_gbp_mwh,
       sbp_gbp_mwh - {heat_rate}D * gas_gbp_mwh AS spark_spread_gbp_mwh,
       spark_spread_gbp_mwh - carbon_gbp_mwh AS clean_spark_spread_gbp_mwh
FROM {prices}
LEFT JOIN period_wind USING (date, settlement_period)
LEFT JOIN day_costs USING (date)
"""


def market_fact_sql(spark: SparkSession, stg_prices: DataFrame, stg_fuel: DataFrame, dim: DataFrame,
                    k: MarketConstants = DEFAULTS) -> DataFrame:
    """The same fact as one Spark SQL statement; keeps null keys, no order."""
    text = MARKET_FACT_SQL.replace("{eur_gbp}", repr(k.eur_gbp)).replace(
        "{mwh_per_therm}", repr(k.mwh_per_therm)).replace(
        "{emissions}", repr(k.emissions_t_per_mwh)).replace("{heat_rate}", repr(k.heat_rate))
    return spark.sql(text, prices=stg_prices, fuel=stg_fuel, dim=dim)


def fact_routes_disagreement(a: DataFrame, b: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Rows whose multiplicity differs between two fact builds.

    Each side is first reduced to (distinct row, count); the two are then
    full-outer-joined on the null-safe key and on every measure being equal
    or within ``rel_tol``.  Output: ``side`` (``only_fact`` / ``only_sql``),
    ``surplus`` and the fact columns.
    """
    measures = FACT_COLUMNS[2:]
    ca = a.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    cb = b.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    x, y = ca.alias("x"), cb.alias("y")
    cond = F.col("x.date").eqNullSafe(F.col("y.date")) & F.col("x.settlement_period").eqNullSafe(
        F.col("y.settlement_period"))
    for m in measures:
        xm, ym = F.col(f"x.{m}"), F.col(f"y.{m}")
        close = F.abs(xm - ym) <= F.lit(rel_tol) * F.greatest(F.abs(xm), F.abs(ym))
        cond = cond & (xm.eqNullSafe(ym) | F.coalesce(close, F.lit(False)))
    j = x.join(y, cond, "full")
    diff = F.coalesce(F.col("x._n"), F.lit(0)) - F.coalesce(F.col("y._n"), F.lit(0))
    return j.where(diff != 0).select(
        F.when(diff > 0, F.lit("only_fact")).otherwise(F.lit("only_sql")).alias("side"),
        F.abs(diff).cast("long").alias("surplus"),
        *[F.when(F.col("x._n").isNotNull(), F.col(f"x.{c}")).otherwise(F.col(f"y.{c}")).alias(c)
          for c in FACT_COLUMNS],
    )
