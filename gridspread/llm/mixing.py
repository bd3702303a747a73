"""Mixing sources to target weights.

Every document gets a hash-random key.  Within its source the keys are cut
into ranges, whose sums of sizes give the running total at each range without
sorting the source as a whole; only the range in which a budget ends is sorted.
A source whose target exceeds its size is repeated: whole epochs first, the
last one up to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.llm.frames import WORD, free_name, settled_small

#: Leading bits of a key that name its range: 65,536 ranges for each source, so
#: that the one to be sorted stays small in the largest sources.
RANGE_BITS = 16


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Adds ``target`` to rows of source, source_size and weight.

    The targets share the total size of all sources by weight.  None exceeds
    ``max_repeats`` times its source's size; what is cut off there is shared
    again among the others.  With a limit of at least 1 all of it finds a place.
    """
    # A share level L gives each source min(limit, weight * L).  In order of
    # limit / weight the limited sources come first, and L is the first level
    # that the next source can take.
    order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (
        sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_level", level)
        .withColumn("_level", F.first(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level")),
                                      ignorenulls=True).over(everything))
        .withColumn("target", F.coalesce(F.least("_limit", F.col("weight") * F.col("_level")), F.col("_limit")))
        .drop("_limit", "_level")
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Adds ``weight`` to one row per source: ``weights`` over and over, by the
    source's code points with null last."""
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, (n - 1) % len(weights) + 1))


def mix(df: DataFrame, key: str, source: str, size: str, name: str = "mix", max_repeats: float = 3.0,
        weigh=cycled_weights, seed: int = 17) -> DataFrame:
    """Adds a struct ``name`` of source_size, target and taken to every row.

    ``weigh`` adds a positive ``weight`` to a frame of one row per source.
    ``taken`` is how much of the row's size the mix takes, repeats included.
    Its sum over a source is the source's target, rounded: the document at the
    cut counts in part.  A null source is a source of its own, null sizes count
    as 0, repeated rows count each, and an empty table stays empty.  The same
    input, seed and weights give the same mix in every run.
    """
    rank = F.xxhash64(F.col(f"`{key}`"), F.lit(seed))
    columns = [F.col(f"`{c}`") for c in df.columns]
    tagged = df.select(*columns, F.struct(
        F.col(f"`{source}`").alias("source"), F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("long").alias("size"),
        rank.alias("rank"), F.shiftrightunsigned(rank, 64 - RANGE_BITS).alias("range")).alias(row := free_name(df, "_row")))

    ranges = settled_small(tagged.groupBy(f"{row}.source", f"{row}.range").agg(F.sum(f"{row}.size").alias("sum")))
    sources = target_sizes(weigh(ranges.groupBy("source").agg(F.sum("sum").alias("source_size"))), max_repeats)
    total = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(total / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("epochs", whole).withColumn("rest", total - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranges.withColumn("before", F.coalesce(F.sum("sum").over(running), F.lit(0)))
        .withColumnRenamed("source", "_s").join(sources, F.col("_s").eqNullSafe(F.col("source")))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("sum")))
        .select(F.struct("source", F.col("range").alias("cut"), "before").alias("at"))
    )
    plan = settled_small(
        sources.join(cuts, F.col("at.source").eqNullSafe(F.col("source")), "left")
        .select(F.struct("source", "source_size", "target", "epochs", "rest", "at.cut", "at.before").alias("_plan")))
    if (plan_name := free_name(df, "_plan")) != "_plan":
        plan = plan.withColumnRenamed("_plan", plan_name)

    planned = tagged.join(plan, F.col(f"{row}.source").eqNullSafe(F.col(f"{plan_name}.source")))
    at = lambda field: F.col(f"{plan_name}.{field}")
    bare, value = F.col(f"{row}.range"), F.col(f"{row}.size")
    result = lambda last: F.struct(at("source_size").alias("source_size"), at("target").alias("target"),
                                   (at("epochs") * value + last).alias("taken")).alias(name)
    # a source without a cut has size 0
    cut = F.coalesce(at("cut"), F.lit(-1))
    clear = planned.where(bare != cut).select(*columns, result(F.when(bare < cut, value).otherwise(0)))
    inner = Window.partitionBy(f"{row}.source").orderBy(f"{row}.rank", f"`{key}`", f"{row}.size").rowsBetween(
        Window.unboundedPreceding, -1)
    left = at("rest") - at("before") - F.coalesce(F.sum(value).over(inner), F.lit(0))
    split = planned.where(bare == cut).select(*columns, result(F.greatest(F.lit(0), F.least(value, left))))
    return clear.unionByName(split)


def repeat_documents(mixed: DataFrame, size: str, name: str = "mix") -> DataFrame:
    """Rows of a mix as often as it takes them; the document at a source's cut
    is kept whole if at least half of it is taken.  Rows of size 0 go."""
    copies = F.coalesce(F.round(F.col(f"{name}.taken") / F.nullif(F.col(f"`{size}`"), F.lit(0))), F.lit(0)).cast("int")
    columns = [F.col(f"`{c}`") for c in mixed.columns if c not in (name, size)]
    copy = free_name(mixed, "_copy")
    return (mixed.where(copies > 0).select(*columns, F.explode(F.array_repeat(F.lit(1), copies)).alias(copy))
            .drop(copy))


def mixed_documents(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``df`` as often as a mix of their sources by words takes them."""
    size, name = free_name(df, "_size"), free_name(df, "_mix")
    return repeat_documents(mix(df.withColumn(size, word_count(F.col(f"`{text}`"))), key, source, size, name), size, name)
