"""Audit jobs over the landed feeds and staged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.jobs.inputs import MarketInputs
from gridspread.operators import audits
from gridspread.params import FEED_DEMAND
from gridspread.sources import staging
from gridspread.sources.feeds import records_of_counting_calls


def _typed_demand(m: MarketInputs) -> DataFrame:
    return staging.typed_demand(records_of_counting_calls(m.table("demand_records"), m.calls, FEED_DEMAND))


def feed_value_audit(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return audits.feed_value_audit(m.calls, m.table("price_records"), m.table("fuel_records"),
                                   m.table("demand_records"))


def feed_landing_audit(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return audits.feed_landing_audit(m.calls, m.table("price_records"), m.table("fuel_records"),
                                     m.table("demand_records"))


def _landed_fuel(spark: SparkSession, root: str):
    m = MarketInputs(spark, root)
    return m.table("fuel_records"), m.calls


def fuel_generation_daily(spark: SparkSession, root: str) -> DataFrame:
    return audits.fuel_generation_daily(*_landed_fuel(spark, root))


def unit_reporting_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audits.unit_reporting_coverage(*_landed_fuel(spark, root))


def approx_unit_count(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_unit_count(*_landed_fuel(spark, root))


def late_fuel_readings(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_fuel_readings(*_landed_fuel(spark, root))


def demand_by_period(spark: SparkSession, root: str) -> DataFrame:
    return audits.demand_by_period(_typed_demand(MarketInputs(spark, root)))
