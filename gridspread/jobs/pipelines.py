"""Jobs that publish tables: ingest, dimension, fact, views, migrations.

Each job writes into a fresh run folder under the session's warehouse, so
jobs never overwrite each other's tables.  Applications that keep one
long-lived warehouse call the functions in :mod:`gridspread.plans` with
their own folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.jobs.inputs import MarketInputs
from gridspread.operators.fact import market_fact_unsorted
from gridspread.operators import audits, migration, quality
from gridspread.plans import ingest, migrate, publish
from gridspread.sources.tables import read_current, run_dir


def _landed(m: MarketInputs):
    return (m.calls, m.table("price_records"), m.table("fuel_records"), m.table("demand_records"))


def ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stages all three feeds over the whole call log, replacing each table."""
    m = MarketInputs(spark, root)
    return ingest.ingest_feeds(spark, *_landed(m), run_dir(spark, "ingest"))


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Restartable ingest over the whole call log."""
    m = MarketInputs(spark, root)
    return ingest.resume_ingest(spark, *_landed(m), run_dir(spark, "resume"))


def commodity_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Builds, checks and stores the dimension; returns the stored rows."""
    m = MarketInputs(spark, root)
    wh = run_dir(spark, "dimension")
    publish.store_commodity_dimension(spark, m.table("gas_lines"), m.table("carbon_lines"), wh)
    return read_current(spark, wh, publish.DIM_TABLE)


def publish_fact(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return publish.publish_fact(spark, m.fact_rows, run_dir(spark, "fact"))


def upsert_fact_days(spark: SparkSession, root: str) -> DataFrame:
    """Merges the fact for the whole staged range into a fresh warehouse."""
    m = MarketInputs(spark, root)
    return publish.upsert_fact_days(spark, m.fact_rows, run_dir(spark, "upsert"))


def publish_analysis_views(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    wh = run_dir(spark, "views")
    publish.publish_fact(spark, m.fact_rows, wh)
    return publish.publish_analysis_views(spark, wh)


def refresh_all(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The whole chain: stage feeds, build the dimension, publish the fact,
    replace the views.  A failing step stops the run; later tables stay."""
    m = MarketInputs(spark, root)
    wh = warehouse or run_dir(spark, "refresh")
    steps = []
    counts = ingest.ingest_feeds(spark, *_landed(m), wh)
    steps.append((1, "ingest_feeds", sum(r.row_count for r in counts.collect())))
    publish.store_commodity_dimension(spark, m.table("gas_lines"), m.table("carbon_lines"), wh)
    dim = read_current(spark, wh, publish.DIM_TABLE)
    steps.append((2, "commodity_dimension", dim.count()))
    fact = market_fact_unsorted(
        read_current(spark, wh, "stg_system_prices"), read_current(spark, wh, "stg_fuel_mix"), dim)
    written = publish.publish_fact(spark, fact, wh).first()
    steps.append((3, "publish_fact", written.rows_written))
    views = publish.publish_analysis_views(spark, wh)
    steps.append((4, "publish_analysis_views", sum(r.row_count for r in views.collect())))
    return spark.createDataFrame(steps, "step_no int, step string, row_count bigint")


def _legacy(m: MarketInputs) -> dict[str, DataFrame]:
    return {t: m.table(t) for t in ("system_prices", "fuel_mix", "demand_indo", "commodity_prices")}


def migrate_legacy(spark: SparkSession, root: str) -> DataFrame:
    m = MarketInputs(spark, root)
    return migrate.migrate_tables(spark, _legacy(m), run_dir(spark, "migrate"))


def _migrate_one(spark: SparkSession, root: str, target: str) -> DataFrame:
    m = MarketInputs(spark, root)
    wh = run_dir(spark, "migrate")
    migrate.migrate_tables(spark, _legacy(m), wh, [target])
    return read_current(spark, wh, target)


def migrate_system_prices(spark: SparkSession, root: str) -> DataFrame:
    return _migrate_one(spark, root, "stg_system_prices")


def migrate_fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    return _migrate_one(spark, root, "stg_fuel_mix")


def migrate_demand(spark: SparkSession, root: str) -> DataFrame:
    return _migrate_one(spark, root, "stg_demand_indo")


def migrate_commodity_prices(spark: SparkSession, root: str) -> DataFrame:
    return _migrate_one(spark, root, "dim_commodity_prices")


def migration_constraints(spark: SparkSession, root: str) -> DataFrame:
    return migration.migration_constraints(_legacy(MarketInputs(spark, root)))


def legacy_cast_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.legacy_cast_audit(_legacy(MarketInputs(spark, root)))


def fact_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_gate(MarketInputs(spark, root).fact_keys)
