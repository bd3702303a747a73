"""Report jobs over the market fact and the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import reports as r


def price_duration(spark: SparkSession, root: str) -> DataFrame:
    return r.price_duration(MarketInputs(spark, root).fact_keys)


def rank_with_total(spark: SparkSession, root: str) -> DataFrame:
    return r.rank_with_total(MarketInputs(spark, root).fact_costs)


def carbon_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return r.carbon_quartiles(MarketInputs(spark, root).fact_costs)


def negative_price_events(spark: SparkSession, root: str) -> DataFrame:
    return r.negative_price_events(MarketInputs(spark, root).fact_costs)


def clean_spread_range(spark: SparkSession, root: str) -> DataFrame:
    return r.clean_spread_range(MarketInputs(spark, root).fact_costs)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return r.null_profile(MarketInputs(spark, root).fact_keys)


def daily_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return r.daily_row_counts(MarketInputs(spark, root).fact_keys)


def short_days(spark: SparkSession, root: str) -> DataFrame:
    return r.short_days(MarketInputs(spark, root).fact_keys)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.monthly_summary(MarketInputs(spark, root).fact_rows)


def commodity_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return r.commodity_coverage(m.stg_prices, m.dimension)


def latest_spreads(spark: SparkSession, root: str) -> DataFrame:
    return r.latest_spreads(MarketInputs(spark, root).fact_costs)


def staged_preview(spark: SparkSession, root: str) -> DataFrame:
    return r.staged_preview(MarketInputs(spark, root).stg_prices)


def duplicate_price_keys(spark: SparkSession, root: str) -> DataFrame:
    return r.duplicate_price_keys(MarketInputs(spark, root).stg_prices)


def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return r.daily_market_summary(MarketInputs(spark, root).fact_rows)


def intraday_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return r.intraday_price_profile(MarketInputs(spark, root).fact_rows)


def spread_by_wind_band(spark: SparkSession, root: str) -> DataFrame:
    return r.spread_by_wind_band(MarketInputs(spark, root).fact_rows)


def wind_price_slope(spark: SparkSession, root: str) -> DataFrame:
    return r.wind_price_slope(MarketInputs(spark, root).fact_rows)


def gas_plant_earnings(spark: SparkSession, root: str) -> DataFrame:
    return r.gas_plant_earnings(MarketInputs(spark, root).fact_costs)


def top_price_periods(spark: SparkSession, root: str) -> DataFrame:
    return r.top_price_periods(MarketInputs(spark, root).fact_rows)


def negative_price_months(spark: SparkSession, root: str) -> DataFrame:
    return r.negative_price_months(MarketInputs(spark, root).fact_keys)


def approx_price_duration(spark: SparkSession, root: str) -> DataFrame:
    return r.approx_price_duration(MarketInputs(spark, root).fact_keys)
