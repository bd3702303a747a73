"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.frames import settled, settled_small


def _forest(links: DataFrame) -> DataFrame:
    """Links of every node to the least one that the links of its task lead to;
    they connect what ``links`` does, in fewer steps."""
    def run(batches):
        up: dict[int, int] = {}

        def root(x):
            while up.setdefault(x, x) != x:
                up[x] = up[up[x]]
                x = up[x]
            return x

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                a, b = root(a), root(b)
                up[max(a, b)] = min(a, b)
        joined = [(x, root(x)) for x in list(up)]
        for at in range(0, len(joined), 10_000):
            rows = [r for r in joined[at: at + 10_000] if r[0] != r[1]]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["a", "b"])

    # few links come to one task, which then joins them all
    return links.select("a", "b").repartition("b").mapInArrow(run, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it reaches, for the links a-b
    between whole numbers.

    Every round each node moves to the least neighbour of its least neighbour,
    and links between nodes that met disappear.  A link's ends stay connected
    until they meet, so the last round leaves one node of each component.
    """
    edges = settled(_forest(links))
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("component"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = settled_small(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("up")))
        moved = settled_small(up.join(up.select(F.col("a").alias("up"), F.col("up").alias("top")), "up").select("a", "top"))
        labels = settled(labels.join(moved.withColumnRenamed("a", "component"), "component", "left").select(
            "node", F.coalesce("top", "component").alias("component")))
        edges = settled(
            edges.join(moved, "a").select(F.col("top").alias("x"), F.col("b").alias("a")).join(moved, "a")
            .where("x <> top").select(F.greatest("x", "top").alias("a"), F.least("x", "top").alias("b")).distinct())
    least = settled_small(labels.groupBy("component").agg(F.min("node").alias("least")))
    return labels.join(least, "component").select("node", F.col("least").alias("component"))
