"""Typing landed feed records into the staging tables.

Each stage keeps the records of counting calls only, types every text
field with :mod:`gridspread.functions.text`, drops records without a usable
key and keeps everything else, repeats included.  Keys are checked before
any are dropped: a malformed date or a fractional period fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions import text as tx
from gridspread.params import FEED_DEMAND, FEED_FUEL, FEED_PRICES
from gridspread.sources.feeds import records_of_counting_calls


def _parsed_keys(records: DataFrame, *carry: str) -> DataFrame:
    """Records with the period number parsed once (``_pn``) and rows without
    a date or period dropped; malformed keys fail."""
    return records.select(
        "settlement_date", "settlement_period", tx.number("settlement_period").alias("_pn"), *carry
    ).where(tx.all_present(*_keys()))


def _keys():
    return [
        tx.feed_date("settlement_date").alias("date"),
        tx.period_of_number(F.col("_pn"), F.col("settlement_period")).alias("settlement_period"),
    ]


def typed_prices(records: DataFrame) -> DataFrame:
    """Typed price records, null keys dropped; extra columns carried."""
    r = _parsed_keys(records, "system_buy_price", "system_sell_price", "request_id", "landed_at")
    return r.select(
        *_keys(),
        tx.number("system_buy_price").alias("sbp_gbp_mwh"),
        tx.number("system_sell_price").alias("ssp_gbp_mwh"),
        "request_id", "landed_at",
    )


def stage_system_prices(price_records: DataFrame, calls: DataFrame,
                        date_from=None, date_to=None) -> DataFrame:
    """``stg_system_prices`` rows from landed price records."""
    recs = records_of_counting_calls(price_records, calls, FEED_PRICES, date_from, date_to)
    return typed_prices(recs).select("date", "settlement_period", "sbp_gbp_mwh", "ssp_gbp_mwh")


def typed_fuel(records: DataFrame, fuel_types: Sequence[str] | None = None) -> DataFrame:
    """Typed fuel readings, unusable rows dropped; extra columns carried."""
    r = records.where(F.col("fuel_type").isin(list(fuel_types))) if fuel_types else records
    r = _parsed_keys(r, "fuel_type", "generation", "record_id", "request_id", "bm_unit", "publish_time",
                     "start_time").where(F.col("fuel_type").isNotNull())
    return r.select(
        *_keys(),
        "fuel_type",
        tx.number("generation").alias("generation_mw"),
        "record_id", "request_id", "bm_unit", "publish_time", "start_time",
    )


def stage_fuel_mix(fuel_records: DataFrame, calls: DataFrame, fuel_types: Sequence[str] | None = None,
                   date_from=None, date_to=None) -> DataFrame:
    """``stg_fuel_mix`` rows: every reading of counting calls, optionally
    limited to fuels listed exactly as delivered."""
    recs = records_of_counting_calls(fuel_records, calls, FEED_FUEL, date_from, date_to)
    return typed_fuel(recs, fuel_types).select("date", "settlement_period", "fuel_type", "generation_mw")


def demand_value(demand: str = "demand", national: str = "national_demand"):
    """``demand`` when present, else ``national_demand``, as a number."""
    return F.when(F.col(demand).isNotNull(), tx.number(demand)).otherwise(tx.number(national))


def typed_demand(records: DataFrame) -> DataFrame:
    r = _parsed_keys(records, "demand", "national_demand", "request_id", "publish_time")
    return r.select(*_keys(), demand_value().alias("demand_mw"), "request_id", "publish_time")


def stage_demand(demand_records: DataFrame, calls: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """``stg_demand_indo`` rows; the settlement date is not filtered."""
    recs = records_of_counting_calls(demand_records, calls, FEED_DEMAND, date_from, date_to)
    return typed_demand(recs).select("date", "settlement_period", "demand_mw")
