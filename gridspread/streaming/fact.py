"""The published fact kept current as price and fuel records stream in.

Each micro-batch of either stream names the settlement dates it touched.  The
fact rows of exactly those dates are rebuilt from the staged prices, the wind
sums and the dimension, and swapped into the published fact.  Late fuel
readings therefore revise their period's row.  A swap writes the fact anew: it
has one row per half hour, some 17,500 a year, whatever the readings' number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspread.operators.fact import market_fact_unsorted
from gridspread.plans.publish import FACT_TABLE
from gridspread.schemas import FACT_COLUMNS, KEY
from gridspread.sources.tables import ensure_checkpoint_dir, has_table, publish_table, read_current
from gridspread.streaming import staging as st


def replace_dates(spark: SparkSession, warehouse: str, rows: DataFrame, dates: DataFrame) -> None:
    """Publishes the fact with ``rows`` in place of what it had for ``dates``."""
    rows = rows.select(*FACT_COLUMNS)
    if has_table(spark, warehouse, FACT_TABLE):
        kept = read_current(spark, warehouse, FACT_TABLE).join(dates, "date", "left_anti")
        rows = kept.select(*FACT_COLUMNS).unionByName(rows)
    publish_table(spark, rows, warehouse, FACT_TABLE, sort_keys=KEY)


def stream_fact_refresh(spark: SparkSession, price_source: str, price_schema: StructType, fuel_source: str,
                        fuel_schema: StructType, calls_reader: Callable[[], DataFrame], dim: DataFrame,
                        warehouse: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Brings the published fact up to date with everything landed, and returns it."""
    ensure_checkpoint_dir(spark)

    def refresh(touched: DataFrame) -> None:
        if not all(has_table(spark, warehouse, name) for name in (st.PRICES, st.WIND)):
            return
        dates = touched.select("date").distinct().checkpoint(eager=True)
        calls = calls_reader()
        prices = st.counting_rows(spark, warehouse, st.PRICES, calls).join(dates, "date", "left_semi")
        wind = st.wind_share(spark, warehouse, calls).join(dates, "date", "left_semi")
        replace_dates(spark, warehouse, market_fact_unsorted(prices, None, dim, wind=wind), dates)

    for source, schema, name in ((fuel_source, fuel_schema, st.WIND), (price_source, price_schema, st.PRICES)):
        st.stream_table(spark, source, schema, calls_reader, warehouse, name, max_files_per_trigger, refresh)
    if not has_table(spark, warehouse, FACT_TABLE):
        refresh(spark.createDataFrame([], "date date"))
    return read_current(spark, warehouse, FACT_TABLE)
