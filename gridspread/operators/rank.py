"""Exact global row numbers without a single-partition window.

``row_number() OVER (ORDER BY x)`` with no partitioning sends every row to
one task.  Instead the rows are range-partitioned on the sort key (plus a
unique tie-breaker, so a value that holds a third of all rows is still
spread over many partitions), sorted within partitions, and tagged with
their partition and position.  After a reliable checkpoint the per-partition
counts (one row per partition) are prefix-summed and broadcast back, and
``offset + position`` is the exact global row number.  The range bounds
only affect balance, never the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.sources.tables import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn",
                      total: str | None = None) -> DataFrame:
    """Adds ``name`` = 1..n in ``order`` (ties in arbitrary but fixed
    order) and, when ``total`` is given, a column with n on every row."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    tagged = df.withColumn("_tb", F.monotonically_increasing_id())
    keys = list(order) + [F.col("_tb")]
    ranged = (
        tagged.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_p",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o"),
        F.sum("_c").over(everything).alias("_n"),
    )
    pos = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    out = ranged.join(F.broadcast(offsets), "_p").withColumn(name, F.col("_o") + pos + F.lit(1))
    extra = [name] + ([total] if total else [])
    if total:
        out = out.withColumn(total, F.col("_n"))
    return out.select(*cols, *extra)
