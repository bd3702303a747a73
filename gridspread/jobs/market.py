"""Staging, dimension and fact jobs over landed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import commodities, wind
from gridspread.operators.fact import fact_routes_disagreement, market_fact_sql as _fact_sql
from gridspread.schemas import KEY
from gridspread.sources import feeds, quotes
from gridspread.sources.tables import publish_table, read_current, run_dir


def market_fact(spark: SparkSession, root: str) -> DataFrame:
    """The half-hourly fact of prices, wind share, costs and spreads."""
    return MarketInputs(spark, root).fact


def market_fact_sql(spark: SparkSession, root: str) -> DataFrame:
    """The fact built by one SQL statement, written keyed by date and period."""
    m = MarketInputs(spark, root)
    fact = _fact_sql(spark, m.stg_prices, m.stg_fuel, m.dimension)
    wh = run_dir(spark, "fact-sql")
    publish_table(spark, fact, wh, "fact_power_market", sort_keys=KEY)
    return read_current(spark, wh, "fact_power_market")


def fact_routes_agree(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return fact_routes_disagreement(m.fact_rows, _fact_sql(spark, m.stg_prices, m.stg_fuel, m.dimension))


def _published(spark: SparkSession, staged: DataFrame, name: str) -> DataFrame:
    folder = run_dir(spark, "staging")
    publish_table(spark, staged, folder, name)
    return read_current(spark, folder, name)


def stage_system_prices(spark: SparkSession, root: str) -> DataFrame:
    """Publishes ``stg_system_prices`` and reads it back."""
    return _published(spark, MarketInputs(spark, root).stg_prices, "stg_system_prices")


def stage_fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Publishes ``stg_fuel_mix`` and reads it back."""
    return _published(spark, MarketInputs(spark, root).stg_fuel, "stg_fuel_mix")


def stage_demand(spark: SparkSession, root: str) -> DataFrame:
    """Publishes ``stg_demand_indo`` and reads it back."""
    return _published(spark, MarketInputs(spark, root).stg_demand, "stg_demand_indo")


def generation_totals(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return wind.generation_totals_landed(m.table("fuel_records"), m.calls)


def wind_share(spark: SparkSession, root: str) -> DataFrame:
    return MarketInputs(spark, root).wind


def wind_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return wind.wind_share_daily(MarketInputs(spark, root).stg_fuel)


def load_gas_csv(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean gas price; fails when no usable price was loaded."""
    daily = MarketInputs(spark, root).gas_daily
    quotes.check_price_column(daily, "gas_p_per_therm", "gas")
    return daily


def load_carbon_csv(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean carbon price; fails on a file without a price column or
    when no usable price was loaded, and warns on per-MWh columns."""
    m = MarketInputs(spark, root)
    resolved = quotes.resolve_price_column(m.table("carbon_lines"))
    quotes.fail_on_unresolved_headers(resolved)
    quotes.warn_per_mwh(resolved)
    daily = m.carbon_daily
    quotes.check_price_column(daily, "carbon_eur_per_tco2", "carbon")
    return daily


def resolve_price_column(spark: SparkSession, root: str) -> DataFrame:
    resolved = quotes.resolve_price_column(MarketInputs(spark, root).table("carbon_lines"))
    quotes.fail_on_unresolved_headers(resolved)
    return resolved


def price_column_gate(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    gas = quotes.price_column_counts(m.gas_daily, "gas_p_per_therm").select(F.lit("gas").alias("commodity"), "*")
    carbon = quotes.price_column_counts(m.carbon_daily, "carbon_eur_per_tco2").select(
        F.lit("carbon").alias("commodity"), "*")
    return gas.unionByName(carbon).withColumn("passed", F.col("priced_days") > 0)


def dimension_gate(spark: SparkSession, root: str) -> DataFrame:
    return commodities.dimension_counts(MarketInputs(spark, root).dimension)


def commodity_fill_audit(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return commodities.commodity_fill_audit(m.gas_daily, m.carbon_daily)


def envelope_check(spark: SparkSession, root: str) -> DataFrame:
    return feeds.envelope_check(MarketInputs(spark, root).calls)


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests for the whole range of the call log, default parameters."""
    calls = MarketInputs(spark, root).calls
    lo, hi = feeds.call_range(calls)
    if lo is None:
        return feeds.request_plan(spark, "2000-01-02", "2000-01-01")
    return feeds.request_plan(spark, lo, hi)


def publish_window_filter(spark: SparkSession, root: str) -> DataFrame:
    """Demand records published in the first ten UTC days of the log."""
    recs = MarketInputs(spark, root).table("demand_records")
    lo = recs.agg(F.min(F.unix_micros("publish_time")).alias("m")).first().m
    if lo is None:
        return recs.where(F.lit(False))
    import datetime as dt
    day0 = dt.date(1970, 1, 1) + dt.timedelta(days=lo // 86_400_000_000)
    return feeds.publish_window_filter(recs, day0, day0 + dt.timedelta(days=9))
