"""Reports on supply, demand and gaps over the staged readings.

Prices, demand and wind meet per settlement period, so every join is between
sides that have been reduced to one row per period.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspread.functions.economics import safe_percent
from gridspread.functions.periods import expected_periods, period_number, period_start
from gridspread.functions.text import number
from gridspread.operators.audits import demand_by_period
from gridspread.operators.rank import global_row_number
from gridspread.operators.wind import typed_sums
from gridspread.params import FEED_FUEL
from gridspread.schemas import KEY
from gridspread.sources.feeds import counting_calls

DRIVERS = ["wind_pct", "gas_gbp_mwh", "carbon_gbp_mwh", "demand_mw"]
#: Least eigenvalue of the drivers' correlations at which a fit counts as determined.
LEAST_EIGENVALUE = 1e-11


def fuel_mix_shares(stg_fuel: DataFrame) -> DataFrame:
    """Each fuel's generation and share of its period; labels that differ in
    case or padding are one fuel."""
    fuels = stg_fuel.groupBy(*KEY, F.upper(F.trim("fuel_type")).alias("fuel")).agg(
        F.sum("generation_mw").alias("generation_mw"))
    total = F.sum("generation_mw").over(Window.partitionBy(*KEY))
    return fuels.withColumn("share_pct", safe_percent(F.col("generation_mw"), total))


def spread_duration(fact: DataFrame) -> DataFrame:
    """Every non-null clean spark spread with its rank from the highest."""
    spreads = fact.select(F.col("clean_spark_spread_gbp_mwh").alias("spread")).where("spread is not null")
    return global_row_number(spreads, [F.col("spread").desc()], "rank_desc")


def price_gaps(stg_prices: DataFrame, requests: DataFrame) -> DataFrame:
    """Dates that lack settlement periods, with the call that fetches them.

    ``requests`` has one price request per date to cover.  Period numbers that
    no date has are ignored, which bounds the set kept per date.
    """
    present = stg_prices.where(F.col("settlement_period").between(1, 50)).groupBy(
        F.col("date").alias("request_day")).agg(F.collect_set("settlement_period").alias("present"))
    expected = expected_periods(F.col("request_day"))
    missing = F.array_except(F.sequence(F.lit(1), expected), F.coalesce("present", F.array().cast("array<int>")))
    return requests.join(present, "request_day", "left").select(
        F.col("request_day").alias("date"), expected.alias("expected_periods"), missing.alias("missing_periods"),
        "url", "query").where(F.size("missing_periods") > 0)


def period_prices(stg_prices: DataFrame) -> DataFrame:
    """Mean buy price of each period with staged rows."""
    return stg_prices.groupBy(*KEY).agg(F.avg("sbp_gbp_mwh").alias("sbp_gbp_mwh"))


def negative_price_spells(stg_prices: DataFrame) -> DataFrame:
    """Unbroken runs of periods with a mean buy price below zero.

    The one ordering over all dates sees a row per negative half hour, at most
    17,520 a year however many price rows there are.
    """
    number = period_number(F.col("date"), F.col("settlement_period"))
    negative = period_prices(stg_prices).where(
        (F.col("sbp_gbp_mwh") < 0) & F.col("settlement_period").between(1, expected_periods(F.col("date")))
    ).withColumn("number", number)
    spell = F.col("number") - F.row_number().over(Window.orderBy("number"))
    at = lambda pick, field: pick(F.struct("number", *KEY))[field]
    return negative.withColumn("spell", spell).groupBy("spell").agg(
        at(F.min, "date").alias("first_date"), at(F.min, "settlement_period").alias("first_period"),
        at(F.max, "date").alias("last_date"), at(F.max, "settlement_period").alias("last_period"),
        F.count("*").alias("periods"), F.min("sbp_gbp_mwh").alias("min_sbp"), F.avg("sbp_gbp_mwh").alias("avg_sbp"),
    ).drop("spell")


def unit_means(typed_fuel: DataFrame) -> DataFrame:
    """Each unit's mean power per period."""
    return typed_fuel.groupBy(*KEY, "bm_unit").agg(F.avg("generation_mw").alias("mean_mw"))


def unit_means_landed(fuel_records: DataFrame, calls: DataFrame) -> DataFrame:
    """:func:`unit_means` computed straight from the readings of counting calls.

    Readings are summed by call, unit and *raw* key texts first, so keys are
    typed, and calls that don't count dropped, once for all of a unit's readings
    of a period.
    """
    sums = fuel_records.select(
        "request_id", "settlement_date", "settlement_period", "bm_unit", F.col("fuel_type").isNotNull().alias("has_fuel"),
        number("generation").alias("_g"),
    ).groupBy("request_id", "settlement_date", "settlement_period", "bm_unit", "has_fuel").agg(
        F.sum("_g").alias("total_mw"), F.count("_g").alias("readings"))
    ids = counting_calls(calls.where(F.col("feed") == FEED_FUEL)).select("request_id")
    # an inner join, as a semi join would be pushed down to the raw readings
    typed = typed_sums(sums.join(ids, "request_id"), "bm_unit", "total_mw", "readings")
    return typed.groupBy(*KEY, "bm_unit").agg(F.try_divide(F.sum("total_mw"), F.sum("readings")).alias("mean_mw"))


def demand_tightness(typed_demand: DataFrame, typed_fuel: DataFrame | None, stg_prices: DataFrame,
                     units: DataFrame | None = None) -> DataFrame:
    """Demand forecast against generation and buy price per period.

    A unit sends several readings of its power, so its mean counts, once.
    ``units`` may give the means instead of ``typed_fuel``.
    """
    units = unit_means(typed_fuel) if units is None else units
    generation = units.groupBy(*KEY).agg(F.sum("mean_mw").alias("generation_mw"))
    joined = demand_by_period(typed_demand).join(generation, KEY, "left").join(period_prices(stg_prices), KEY, "left")
    return joined.select(
        *KEY, "demand_mw", "generation_mw", (F.col("generation_mw") - F.col("demand_mw")).alias("margin_mw"),
        safe_percent(F.col("demand_mw"), F.col("generation_mw")).alias("demand_pct"), "sbp_gbp_mwh")


def demand_forecast_drift(typed_demand: DataFrame) -> DataFrame:
    """Change from each forecast to the period's final one, by whole hours from
    publication to the period's start."""
    final = demand_by_period(typed_demand).select(*KEY, F.col("demand_mw").alias("final_mw"))
    change = F.col("final_mw") - F.col("demand_mw")
    lead = F.unix_micros(period_start(F.col("date"), F.col("settlement_period"))) - F.unix_micros("publish_time")
    return typed_demand.join(final, KEY).where(change.isNotNull()).groupBy(
        F.floor(lead / 3_600_000_000).alias("lead_hours")).agg(
        F.count("*").alias("forecasts"), F.avg(change).alias("mean_change_mw"),
        F.avg(F.abs(change)).alias("mean_abs_change_mw"))


def price_drivers(fact: DataFrame, typed_demand: DataFrame) -> DataFrame:
    """Least-squares fit of the buy price on wind share, gas cost, carbon cost
    and demand: one row per term with its coefficient, n and r_squared.

    One aggregation gives the means and covariances; only those reach the
    driver.  Coefficients are null where the rows don't determine them.
    """
    price, names = "sbp_gbp_mwh", ["sbp_gbp_mwh", *DRIVERS]
    rows = fact.join(demand_by_period(typed_demand).select(*KEY, "demand_mw"), KEY).select(*names)
    for c in names:
        rows = rows.where(F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    got = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in names],
                   *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs]).first()
    coefficients, r_squared = [None] * 5, None
    if got.n > len(DRIVERS):
        cov = np.array([[got[f"{a}*{b}" if (a, b) in pairs else f"{b}*{a}"] for b in names] for a in names])
        scale = np.sqrt(np.diag(cov)[1:])
        if scale.all() and np.linalg.eigvalsh(cov[1:, 1:] / np.outer(scale, scale))[0] > LEAST_EIGENVALUE:
            slopes = np.linalg.solve(cov[1:, 1:] / np.outer(scale, scale), cov[1:, 0] / scale) / scale
            coefficients = [got[price] - float(slopes @ [got[c] for c in DRIVERS]), *map(float, slopes)]
            r_squared = float(slopes @ cov[1:, 0] / cov[0, 0]) if cov[0, 0] > 0 else None
    return fact.sparkSession.createDataFrame(
        [(t, c, got.n, r_squared) for t, c in zip(["intercept", *DRIVERS], coefficients)],
        "term string, coefficient double, n bigint, r_squared double")
