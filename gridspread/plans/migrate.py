"""Migrating the legacy tables into the staging tables and the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.operators import migration
from gridspread.sources.tables import publish_tables, row_count

SOURCES = {
    "stg_system_prices": "system_prices",
    "stg_fuel_mix": "fuel_mix",
    "stg_demand_indo": "demand_indo",
    "dim_commodity_prices": "commodity_prices",
}


def check_constraints(counts: DataFrame) -> None:
    """Raises naming the first target whose constraints fail."""
    bad = counts.where("NOT passed").orderBy("table_name").take(1)
    if bad:
        b = bad[0]
        raise RuntimeError(
            f"migration into {b.table_name} breaks constraints: {b.null_violations} rows with nulls in "
            f"not-null columns, {b.key_violations} repeated keys; nothing written"
        )


def migrate_tables(spark: SparkSession, legacy: dict[str, DataFrame], warehouse: str,
                   targets: list[str] | None = None) -> DataFrame:
    """Migrates the chosen targets (default all four) as one all-or-nothing run.

    Every target's constraints are checked before any is written; the
    written tables are committed together.
    """
    targets = targets or list(SOURCES)
    migrated = {t: df for t, df in migration.migrate_all(legacy).items() if t in targets}
    counts = None
    for t, df in migrated.items():
        part = migration.constraint_counts(t, df)
        counts = part if counts is None else counts.unionByName(part)
    check_constraints(counts)
    paths = publish_tables(spark, migrated, warehouse)
    return spark.createDataFrame(
        [(t, row_count(spark, p)) for t, p in paths.items()], "table_name string, row_count bigint")
