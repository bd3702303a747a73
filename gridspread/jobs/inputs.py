"""Landed inputs and the frames derived from them, built lazily per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridspread.operators.fact import fact_costs, market_fact, market_fact_unsorted
from gridspread.operators.wind import wind_share_landed
from gridspread.plans.publish import build_commodity_dimension
from gridspread.sources import quotes, staging
from gridspread.sources.tables import read_table


class MarketInputs:
    """The landed tables under ``root`` and the staged frames built from them.

    Nothing is computed until a frame is used; each property is one lazy
    plan, so a job that needs only the staged prices never scans the fuel
    readings.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def calls(self) -> DataFrame:
        return self.table("feed_requests")

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stage_system_prices(self.table("price_records"), self.calls)

    @cached_property
    def stg_fuel(self) -> DataFrame:
        return staging.stage_fuel_mix(self.table("fuel_records"), self.calls)

    @cached_property
    def stg_demand(self) -> DataFrame:
        return staging.stage_demand(self.table("demand_records"), self.calls)

    @cached_property
    def gas_daily(self) -> DataFrame:
        return quotes.load_gas_csv(self.table("gas_lines"))

    @cached_property
    def carbon_daily(self) -> DataFrame:
        return quotes.load_carbon_csv(self.table("carbon_lines"))

    @cached_property
    def dimension(self) -> DataFrame:
        """The filled dimension; fails if a quote file can't be used."""
        return build_commodity_dimension(self.table("gas_lines"), self.table("carbon_lines"))

    @cached_property
    def wind(self) -> DataFrame:
        """Per-period wind share, aggregated from the landed readings."""
        return wind_share_landed(self.table("fuel_records"), self.calls)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact in key order."""
        return market_fact(self.stg_prices, None, self.dimension, wind=self.wind)

    @cached_property
    def fact_keys(self) -> DataFrame:
        """The fact's key and price columns.

        The fact has exactly one row per staged price row, carrying its
        date, period and both prices unchanged (the joins that add wind and
        costs are left joins on sides unique per key), so reports that use
        only these columns read the staged prices and skip the fuel scan.
        """
        return self.stg_prices.select("date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh")

    @cached_property
    def fact_costs(self) -> DataFrame:
        """The fact without ``wind_pct``, built without reading fuel readings."""
        return fact_costs(self.stg_prices, self.dimension)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact rows without ordering, for aggregating reports."""
        return market_fact_unsorted(self.stg_prices, None, self.dimension, wind=self.wind)
