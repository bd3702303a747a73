"""Building, validating and publishing the dimension, the fact and its views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.operators import commodities, quality, reports
from gridspread.schemas import FACT_COLUMNS, KEY
from gridspread.sources import quotes
from gridspread.sources.tables import ensure_checkpoint_dir, has_table, publish_table, read_current, row_count

FACT_TABLE = "fact_power_market"
DIM_TABLE = "dim_commodity_prices"


def build_commodity_dimension(gas_lines: DataFrame, carbon_lines: DataFrame) -> DataFrame:
    """Loads both quote sets, checks them, and returns the filled dimension.

    The quotes are read once, into a checkpoint with a row per quoted day that
    the checks and all users of the dimension share.  Fails when a carbon file has no price column, when either price column
    is entirely null, or when the filled dimension has nulls or no rows.
    """
    resolved = quotes.resolve_price_column(carbon_lines)
    quotes.fail_on_unresolved_headers(resolved)
    quotes.warn_per_mwh(resolved)
    ensure_checkpoint_dir(gas_lines.sparkSession)
    joined = commodities.joined_quotes(quotes.load_gas_csv(gas_lines), quotes.load_carbon_csv(carbon_lines)).checkpoint()
    quotes.check_price_column(joined, "gas_p_per_therm", "gas")
    quotes.check_price_column(joined, "carbon_eur_per_tco2", "carbon")
    dim = commodities.filled_dimension(joined)
    commodities.check_dimension(dim)
    return dim


def store_commodity_dimension(spark: SparkSession, gas_lines: DataFrame, carbon_lines: DataFrame,
                              warehouse: str) -> str:
    """Builds and checks the dimension, then replaces the stored one."""
    dim = build_commodity_dimension(gas_lines, carbon_lines)
    return publish_table(spark, dim, warehouse, DIM_TABLE, sort_keys=["date"])


def validate_fact(fact: DataFrame):
    """Runs the fact gate and raises on failure; returns the gate row."""
    gate = quality.fact_gate(fact).first()
    quality.enforce_fact_gate(gate)
    return gate


def publish_fact(spark: SparkSession, fact: DataFrame, warehouse: str) -> DataFrame:
    """Validates the fact, then replaces the published fact.

    The fact is checkpointed first, so the checks and the write see the
    same rows and the plan is computed once.  On a failed check nothing is
    written.  The table is laid out by (date, settlement_period).
    """
    ensure_checkpoint_dir(spark)
    frozen = fact.checkpoint(eager=True)
    gate = validate_fact(frozen)
    path = publish_table(spark, frozen, warehouse, FACT_TABLE, sort_keys=KEY)
    return spark.createDataFrame(
        [(row_count(spark, path), int(gate.short_days))], "rows_written bigint, short_days bigint")


def upsert_fact_days(spark: SparkSession, fact: DataFrame, warehouse: str,
                     date_from=None, date_to=None) -> DataFrame:
    """Replaces the published fact's rows for dates in range by ``fact``'s.

    Dates outside the range keep their earlier rows; dates inside it get
    exactly the new rows (none if the new fact has none).  The merged table
    is validated before it is committed; on failure nothing changes.
    """
    ensure_checkpoint_dir(spark)
    new = fact
    if date_from is None or date_to is None:
        r = fact.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        date_from = r.lo if date_from is None else date_from
        date_to = r.hi if date_to is None else date_to
    if isinstance(date_from, str):
        date_from = dt.date.fromisoformat(date_from)
    if isinstance(date_to, str):
        date_to = dt.date.fromisoformat(date_to)
    if date_from is not None and date_to is not None:
        in_range = F.col("date").between(F.lit(date_from), F.lit(date_to))
        new = fact.where(in_range)
    else:
        in_range = F.lit(False)
    if has_table(spark, warehouse, FACT_TABLE):
        old = read_current(spark, warehouse, FACT_TABLE)
        merged = old.where(~F.coalesce(in_range, F.lit(False))).select(*FACT_COLUMNS).unionByName(
            new.select(*FACT_COLUMNS))
    else:
        merged = new.select(*FACT_COLUMNS)
    frozen = merged.checkpoint(eager=True)
    validate_fact(frozen)
    publish_table(spark, frozen, warehouse, FACT_TABLE, sort_keys=KEY)
    return read_current(spark, warehouse, FACT_TABLE).orderBy(*KEY)


VIEWS = ("price_duration", "negative_price_events", "carbon_quartiles")


def publish_analysis_views(spark: SparkSession, warehouse: str) -> DataFrame:
    """Creates or replaces the three report views over the published fact.

    The views are session views named ``price_duration``,
    ``negative_price_events`` and ``carbon_quartiles``; each is defined by
    the report of the same name over the current fact version.
    """
    fact = read_current(spark, warehouse, FACT_TABLE)
    frames = {
        "price_duration": reports.price_duration(fact),
        "negative_price_events": reports.negative_price_events(fact),
        "carbon_quartiles": reports.carbon_quartiles(fact),
    }
    counts = []
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
        counts.append((name, spark.table(name).count()))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")
