"""Hard negatives for training embeddings: close vectors of another label.

1. Anchors are broadcast in groups of bounded size and scored against all rows
   in blocks.  Of each block only what can be among an anchor's results goes on.
2. The pair scores are dealt out by anchor and sorted by descending score and
   id, so that a task reads each anchor's rows as a stream.  A positive opens a
   window of scores below its own; a negative counts for every open window.
   No anchor's rows are ever held together.

Vectors are scored in whole numbers, so that results don't depend on the order
of sums.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.llm.frames import settled

#: Bytes of anchor vectors that are broadcast at once.
GROUP_BYTES = 32 << 20
#: Pairs that are scored at once.
BLOCK_PAIRS = 4 << 20
#: Scaled components stay below this, so that scores fit into 64 bits.
COMPONENT_LIMIT = 1 << 25


def _vectors(batch) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a batch by the vectors' length, ids ascending."""
    ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
    lists = batch.column(2)
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    starts, out = np.cumsum(sizes) - sizes, {}
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        rows = rows[np.argsort(ids[rows])]
        out[size] = ids[rows], labels[rows], flat[starts[rows][:, None] + np.arange(size)].astype(np.int64)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    largest = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if largest < 2**53:  # exact in floating point, which is much faster
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_rows(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each line of ``scores`` its ``k`` highest allowed places; among equal
    scores the first ones.  Lines and places."""
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    bound = np.partition(masked, -k, axis=1)[:, -k] if masked.shape[1] > k else np.full(len(masked), least)
    line, place = np.nonzero(allowed & (masked >= bound[:, None]))
    order = np.lexsort((place, -masked[line, place], line))
    line, place = line[order], place[order]
    keep = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[keep], place[keep]


def _blocks(batch, anchors: dict) -> Iterator[tuple]:
    """The scores of anchors and rows with vectors of one length, in blocks."""
    for size, (ids, labels, vectors) in _vectors(batch).items():
        if size in anchors:
            step = max(1, BLOCK_PAIRS // len(ids))
            for at in range(0, len(anchors[size][0]), step):
                some = [x[at: at + step] for x in anchors[size]]
                yield some[0], some[1][:, None] == labels, inner_products(some[2], vectors), ids


def _pairs(rows: DataFrame, choose) -> DataFrame:
    """Scores of the pairs that ``choose`` picks from each block."""
    def run(batches):
        for batch in batches:
            for anchor, same, scores, ids in _blocks(batch, choose.anchors.value):
                line, place = choose(anchor, same, scores, ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor[line], scores[line, place], ids[place])], names=["anchor", "score", "id"])

    return rows.mapInArrow(run, "anchor bigint, score bigint, id bigint")


class _Positives:
    def __init__(self, anchors, k):
        self.anchors, self.k = anchors, k

    def __call__(self, anchor, same, scores, ids):
        return first_rows(scores, same & (anchor[:, None] != ids), self.k)


class _Negatives:
    """Picks the first rows in the window of each positive."""

    def __init__(self, anchors, windows, k):
        self.anchors, self.windows, self.k = anchors, windows, k

    def __call__(self, anchor, same, scores, ids):
        known, low, high = self.windows.value
        # the last line has no window
        at = np.where(np.isin(anchor, known), np.searchsorted(known, anchor), len(known))
        found = [first_rows(scores, ~same & (scores >= low[at, w, None]) & (scores <= high[at, w, None]), self.k)
                 for w in range(low.shape[1])]
        places = np.unique(np.concatenate([line * len(ids) + place for line, place in found]))
        return places // len(ids), places % len(ids)


def _windows(positives: list, count: int, share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with positives, and the least and highest negative scores for each of these."""
    known = np.array(sorted({r.anchor for r in positives}), np.int64)
    low, high = np.ones((len(known) + 1, count), np.int64), np.zeros((len(known) + 1, count), np.int64)
    for r in positives:
        at = np.searchsorted(known, r.anchor), r.place - 1
        low[at], high[at] = -(-share[0] * r.score // 100), share[1] * r.score // 100
    return known, low, high


def open_windows(rows: Iterator[tuple], share: tuple[int, int], k: int) -> Iterator[tuple]:
    """Anchor, positive, rank, negative and both scores, from rows of anchor,
    score, whether negative, and id in the order of the shuffle."""
    anchor, windows = None, []
    for at, score, negative, row in rows:
        if at != anchor:
            anchor, windows = at, []
        if not negative:
            windows.append([row, score, 0])
            continue
        for window in windows:
            if window[2] < k and share[0] * window[1] <= 100 * score <= share[1] * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score


RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
          "negative_score bigint")


def mine_negatives(df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each, the first ``negatives`` rows of other labels are
    returned whose score is between ``share`` percent of the positive's; equal
    scores go by key.  A score is the inner product of the vectors, with every
    component multiplied by ``scale`` and rounded down.

    Rows without a label or with a vector that is null or has a null, infinite
    or too large component take no part.  Of rows with one key, the least by
    label and vector counts.  Vectors of different lengths have no score.
    """
    values = F.col(f"`{vector}`")
    number = lambda x: F.lit(float(scale)) * x.cast("double")
    usable = F.forall(values, lambda x: F.coalesce(F.abs(number(x)) < COMPONENT_LIMIT, F.lit(False)))
    rows = df.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & values.isNotNull() & usable)
    row = F.struct(F.col(f"`{label}`").cast("bigint").alias("label"),
                   F.transform(values, lambda x: F.floor(number(x)).cast("int")).alias("vector"), is_anchor.alias("anchor"))
    rows = settled(rows.select(F.col(f"`{key}`").cast("bigint").alias("id"), row.alias("r")).groupBy("id").agg(
        F.min("r").alias("r")).select("id", "r.*"))
    chosen, points = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    spark = df.sparkSession
    size = chosen.agg(F.sum(8 * F.size("vector") + 16)).first()[0] or 0
    groups, out = math.ceil(2 * size / GROUP_BYTES), []
    for group in range(groups):
        mine = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow().combine_chunks()
        if not mine.num_rows:
            continue
        anchors = spark.sparkContext.broadcast(_vectors(mine.to_batches()[0]))
        order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        first = settled(_pairs(points, _Positives(anchors, positives)).withColumn("place", F.row_number().over(order))
                        .where(F.col("place") <= positives))
        windows = spark.sparkContext.broadcast(_windows(first.collect(), positives, share))  # a few rows per anchor
        scored = first.select("anchor", "score", F.lit(False).alias("negative"), "id").unionByName(
            _pairs(points, _Negatives(anchors, windows, negatives)).withColumn("negative", F.lit(True)))
        out.append(settled(_streamed(scored, share, negatives)))
        anchors.destroy()
        windows.destroy()
    return reduce(DataFrame.unionByName, out) if out else spark.createDataFrame([], RESULT)


def _streamed(scored: DataFrame, share: tuple[int, int], k: int) -> DataFrame:
    def run(batches):
        names = [part.split()[0] for part in RESULT.split(", ")]
        kinds = [pa.int32() if n == "rank" else pa.int64() for n in names]
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("anchor", "score", "negative", "id"))))
        found = open_windows(rows, share, k)
        while some := list(itertools.islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*some), kinds)], names=names)

    # positives come before negatives of their score
    order = ["anchor", F.desc("score"), "negative", "id"]
    return scored.repartition("anchor").sortWithinPartitions(*order).mapInArrow(run, RESULT)
