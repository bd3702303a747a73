"""Jobs on supply, demand and gaps over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import battery, curves, hindsight, outages, supply
from gridspread.operators.fact import market_fact_unsorted
from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES
from gridspread.plans.migrate import migrate_tables
from gridspread.sources import feeds, staging
from gridspread.sources.tables import publish_table, read_current, run_dir


def _typed_demand(m: MarketInputs) -> DataFrame:
    return staging.typed_demand(feeds.records_of_counting_calls(m.table("demand_records"), m.calls, FEED_DEMAND))


def fuel_mix_shares(spark: SparkSession, root: str) -> DataFrame:
    return supply.fuel_mix_shares(MarketInputs(spark, root).stg_fuel)


def spread_duration(spark: SparkSession, root: str) -> DataFrame:
    return supply.spread_duration(MarketInputs(spark, root).fact_costs)


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing settlement periods from the first to the last day of the price calls."""
    m = MarketInputs(spark, root)
    first, last = feeds.call_range(m.calls.where(F.col("feed") == FEED_PRICES))
    requests = feeds.request_plan(spark, first or "2000-01-02", last or "2000-01-01")
    return supply.price_gaps(m.stg_prices, requests.where(F.col("feed") == FEED_PRICES))


def negative_price_spells(spark: SparkSession, root: str) -> DataFrame:
    return supply.negative_price_spells(MarketInputs(spark, root).stg_prices)


def battery_dispatch(spark: SparkSession, root: str) -> DataFrame:
    return battery.battery_dispatch(MarketInputs(spark, root).stg_prices)


def fact_as_known(spark: SparkSession, root: str) -> DataFrame:
    """What was known at each forecast's publication, from all landed records:
    calls superseded since had been read by then."""
    m = MarketInputs(spark, root)
    return hindsight.figures_as_known(staging.typed_demand(m.table("demand_records")), staging.typed_prices(m.table("price_records")))


def outage_overlap(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    readings = staging.typed_fuel(feeds.records_of_counting_calls(m.table("fuel_records"), m.calls, FEED_FUEL))
    return outages.outage_overlap(readings, supply.negative_price_spells(m.stg_prices))


def price_regimes(spark: SparkSession, root: str) -> DataFrame:
    return curves.price_regimes(MarketInputs(spark, root).stg_prices)


def wind_price_curve(spark: SparkSession, root: str) -> DataFrame:
    return curves.wind_price_curve(MarketInputs(spark, root).fact_rows)


def demand_tightness(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    units = supply.unit_means_landed(m.table("fuel_records"), m.calls)
    return supply.demand_tightness(_typed_demand(m), None, m.stg_prices, units)


def demand_forecast_drift(spark: SparkSession, root: str) -> DataFrame:
    return supply.demand_forecast_drift(_typed_demand(MarketInputs(spark, root)))


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return supply.price_drivers(m.fact_rows, _typed_demand(m))


def history_fact(spark: SparkSession, root: str) -> DataFrame:
    """The market fact over the migrated legacy tables with the landed feeds
    added to them.  A date's commodity prices come from the quote files, or
    from the legacy table where the files have none."""
    m = MarketInputs(spark, root)
    warehouse = run_dir(spark, "history")
    dimension = m.dimension
    legacy = {name: m.table(name) for name in ("system_prices", "fuel_mix", "demand_indo", "commodity_prices")}
    migrate_tables(spark, legacy, warehouse, ["stg_system_prices", "stg_fuel_mix", "dim_commodity_prices"])
    publish_table(spark, m.stg_prices, warehouse, "stg_system_prices", mode="append")
    publish_table(spark, m.stg_fuel, warehouse, "stg_fuel_mix", mode="append")
    older = read_current(spark, warehouse, "dim_commodity_prices").join(dimension.select("date"), "date", "left_anti")
    return market_fact_unsorted(
        read_current(spark, warehouse, "stg_system_prices"), read_current(spark, warehouse, "stg_fuel_mix"),
        dimension.unionByName(older))
