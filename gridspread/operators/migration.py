"""Migration of the four legacy text tables into the typed model.

The legacy store typed values leniently (see
:mod:`gridspread.functions.legacy`).  Migration applies the same casts,
renames to the unit-bearing names, and checks the target constraints
(not-null columns, the dimension's date key) before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions.legacy import legacy_date, legacy_double, legacy_int
from gridspread.params import DEFAULTS, MarketConstants


def migrate_system_prices(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        legacy_date(F.col("settlement_date")).alias("date"),
        legacy_int(F.col("settlement_period")).alias("settlement_period"),
        legacy_double(F.col("system_buy_price")).alias("sbp_gbp_mwh"),
        legacy_double(F.col("system_sell_price")).alias("ssp_gbp_mwh"),
    )


def migrate_fuel_mix(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        legacy_date(F.col("settlement_date")).alias("date"),
        legacy_int(F.col("settlement_period")).alias("settlement_period"),
        F.col("fuel_type"),
        legacy_double(F.col("generation")).alias("generation_mw"),
    )


def migrate_demand(legacy: DataFrame) -> DataFrame:
    return legacy.select(
        legacy_date(F.col("settlement_date")).alias("date"),
        legacy_int(F.col("settlement_period")).alias("settlement_period"),
        legacy_double(F.col("demand")).alias("demand_mw"),
    )


def migrate_commodity_prices(legacy: DataFrame, k: MarketConstants = DEFAULTS) -> DataFrame:
    """Renames into the dimension; per-MWh carbon values are kept as they are."""
    return legacy.select(
        legacy_date(F.col("price_date")).alias("date"),
        legacy_double(F.col("gas_p_therm")).alias("gas_p_per_therm"),
        legacy_double(F.col("carbon_eur_mwh")).alias("carbon_eur_per_tco2"),
        F.lit(k.eur_gbp).alias("eur_gbp"),
    )


NOT_NULL = {
    "stg_system_prices": ["date", "settlement_period"],
    "stg_fuel_mix": ["date", "settlement_period", "fuel_type"],
    "stg_demand_indo": ["date", "settlement_period"],
    "dim_commodity_prices": ["date", "gas_p_per_therm", "carbon_eur_per_tco2"],
}
KEYED = {"dim_commodity_prices": "date"}


def constraint_counts(name: str, migrated: DataFrame) -> DataFrame:
    """One row: ``table_name, rows, null_violations, key_violations, passed``.

    Key violations are distinct non-null keys seen more than once, counted
    from a per-key aggregate (one row per key, never a per-key list).
    """
    any_null = F.lit(False)
    for c in NOT_NULL[name]:
        any_null = any_null | F.col(c).isNull()
    if name in KEYED:
        key = KEYED[name]
        per_key = migrated.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), F.count(F.when(any_null, 1)).alias("_nulls"))
        row = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("null_violations"),
            F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), 1)).alias("key_violations"),
        )
    else:
        row = migrated.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(any_null, 1)).alias("null_violations"),
        ).withColumn("key_violations", F.lit(0).cast("long"))
    return row.select(
        F.lit(name).alias("table_name"), "rows", "null_violations", "key_violations",
        ((F.col("null_violations") == 0) & (F.col("key_violations") == 0)).alias("passed"),
    )


def migrate_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Target name to migrated rows, for the four legacy tables."""
    return {
        "stg_system_prices": migrate_system_prices(tables["system_prices"]),
        "stg_fuel_mix": migrate_fuel_mix(tables["fuel_mix"]),
        "stg_demand_indo": migrate_demand(tables["demand_indo"]),
        "dim_commodity_prices": migrate_commodity_prices(tables["commodity_prices"]),
    }


def migration_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in migrate_all(tables).items():
        part = constraint_counts(name, df)
        out = part if out is None else out.unionByName(part)
    return out
