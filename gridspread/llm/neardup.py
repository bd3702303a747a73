"""Near-duplicate documents by SetSketch.

1. Every text becomes a set of word shingles and its sketch; texts of equal
   sets form one class.
2. Classes that agree in a band of registers meet in a bucket.
3. In each bucket all members are compared with one leader.  Links found there
   join most near copies.  Members outside the bucket's largest component are
   then compared with a leader of that component, and what is left with the
   whole bucket, in blocks.  So no bucket is expanded into all its pairs, and
   no pair of a bucket whose link could still join two components is left out.
4. A comparison first estimates the similarity from both sketches by maximum
   likelihood and confirms it on the full sets.

A pair at the threshold of 0.8 misses all ``BANDS`` bands with a chance of one
in a million.
"""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm import setsketch
from gridspread.llm.components import connected_components
from gridspread.llm.frames import derive, free_name, settled, settled_small

BAND_SIZE = 5
BANDS = setsketch.REGISTERS // BAND_SIZE
#: Members that are compared with one another at once.
BLOCK = 256
#: A pair is compared in full unless its estimate is so far below the threshold.
MARGIN = 0.2


def _digest(elements: np.ndarray) -> bytes | None:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(elements.tobytes()) if len(elements) else None


def linked(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``a`` and ``b`` have a Jaccard similarity of ``percent``
    or more, counted exactly."""
    ends = [np.concatenate(s) for s in (a, b)]
    shared = np.intersect1d(np.unique(ends[0]), np.unique(ends[1]), assume_unique=True)
    common = np.zeros((len(a), len(b)))
    for at in range(0, len(shared), 4096):  # bounds the memory for very long texts
        some = shared[at: at + 4096]
        marks = []
        for sets in (a, b):
            flat = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            place = np.minimum(np.searchsorted(some, flat), len(some) - 1)
            hit = some[place] == flat
            marks.append(np.zeros((len(sets), len(some)), np.float32))
            marks[-1][owner[hit], place[hit]] = 1
        common += marks[0] @ marks[1].T
    union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :] - common
    return 100 * common >= percent * union


def _links(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between components, for the queries and the other rows of one
    group, no more than it takes to join them."""
    queries, others = ([r for r in rows if r[0] == q] for q in (True, False))
    if not queries or not others:
        return []
    sets = {r[1]: np.frombuffer(r[3], np.uint64) for r in rows}
    if len(queries) * len(others) < 64:
        sketches = {r[1]: np.frombuffer(r[4], np.uint8) for r in rows}
        close = lambda a, b: (setsketch.similarity(sketches[a], sketches[b], len(sets[a]), len(sets[b]))
                              >= percent / 100 - MARGIN)
        pairs = [(q, o) for q, o in itertools.product(queries, others) if q[2] != o[2] and close(q[1], o[1])
                 and linked([sets[q[1]]], [sets[o[1]]], percent)[0, 0]]
    else:
        found = linked([sets[q[1]] for q in queries], [sets[o[1]] for o in others], percent)
        pairs = [(queries[i], others[j]) for i, j in np.argwhere(found).tolist()]
    top: dict[int, int] = {}

    def root(x):
        while top.get(x, x) != x:
            x = top[x]
        return x

    out = []
    for q, o in pairs:
        a, b = root(q[2]), root(o[2])
        if a != b:
            top[max(a, b)] = min(a, b)
            out.append((q[2], o[2]))
    return out


def _compared(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of groups; ``rows`` has group, query
    (boolean), cls, component."""
    filled = rows.join(sets, "cls").select("group", "query", "cls", "component", "elements", "sketch")

    def run(batches):
        group, held = None, []
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        flat = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for group, held in itertools.groupby(flat, key=lambda r: r[0]):
            links = _links([r[1:] for r in held], percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], schema=schema)

    return filled.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a bigint, b bigint")


def _led(members: DataFrame, leaders: DataFrame, salt: int) -> DataFrame:
    """Groups of a leader and at most about ``BLOCK`` followers each; members
    has cls, component and leader, leaders the component of each."""
    pairs = members.where("cls <> leader").select("leader", "cls", "component").distinct()
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    sizes = settled_small(pairs.groupBy("leader").agg(blocks.alias("blocks")))
    group = lambda block: F.xxhash64("leader", block, F.lit(salt)).alias("group")
    followers = pairs.join(sizes, "leader").select(
        group(F.pmod(F.xxhash64("cls"), "blocks").cast("int")), F.lit(False).alias("query"), "cls", "component")
    leading = sizes.join(leaders, "leader").select(
        "leader", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select(
        group(F.col("block")), F.lit(True).alias("query"), F.col("leader").alias("cls"), "component")
    return followers.unionByName(leading)


def _merged(rows: DataFrame, merge: DataFrame) -> DataFrame:
    """``rows`` with the components that theirs became."""
    merge = merge.select(F.col("node").alias("component"), F.col("component").alias("_to"))
    return rows.join(merge, "component", "left").withColumn("component", F.coalesce("_to", "component")).drop("_to")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``df``: the key, n_shingles, component_id and kept.

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  ``component_id`` is the
    least key that links lead to, and ``kept`` marks the row that has it.  Null
    and empty texts are linked with nothing and kept.  Rows that repeat a key
    share its fate.
    """
    def prepare():
        def sketched(texts):
            sets = [setsketch.shingles(t, words) for t in texts]
            return [(_digest(s), len(s), setsketch.sketch(s).tobytes()) for s in sets]
        return sketched

    docs = settled(derive(df, [text], "s", "digest binary, n bigint, sketch binary", prepare, [key]).select(
        F.col(f"`{key}`").alias("id"), "s.*"))
    classes = settled(docs.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("sketch").alias("sketch")).withColumn("cls", F.monotonically_increasing_id()))

    band = lambda i: F.xxhash64(F.substring("sketch", i * BAND_SIZE + 1, BAND_SIZE), F.lit(i))
    banded = classes.select("cls", F.explode(F.array(*map(band, range(BANDS)))).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("cls").alias("leader")).where("size > 1")
    members = settled(banded.join(buckets, "bucket"))

    # the full sets of all classes that meet another, from the text of one document each
    meeting = settled_small(members.select("cls").distinct().join(classes.select("cls", "id", "digest"), "cls"))

    def prepare_sets():
        def made(texts):
            sets = [setsketch.shingles(t, words) for t in texts]
            return [(_digest(s), s.tobytes(), setsketch.sketch(s).tobytes()) for s in sets]
        return made

    chosen = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).join(
        meeting.select("id"), "id", "left_semi")
    sets = derive(chosen, ["text"], "s", "digest binary, elements binary, sketch binary", prepare_sets, ["id"])
    sets = settled(sets.select("s.*").join(meeting.select("cls", "digest"), "digest").select(
        "cls", "elements", "sketch").dropDuplicates(["cls"]))

    alone = members.withColumn("component", F.col("cls"))
    links = settled(_compared(
        _led(alone, alone.select(F.col("cls").alias("leader"), "component").distinct(), 0), sets, percent))
    merges = [settled_small(connected_components(links))]
    placed = settled(_merged(alone.drop("leader").where("size > 2"), merges[0]))
    for step in ("leader", "blocks"):
        parts = placed.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.max_by("cls", F.xxhash64("cls")).alias("leader"))
        main = parts.groupBy("bucket").agg(
            F.max_by(F.struct("component", "leader"), F.struct("n", "component")).alias("main"),
            F.count("*").alias("parts")).where("parts > 1")
        open_ = placed.join(settled_small(main), "bucket")
        outside = open_.where("component <> main.component")
        if step == "leader":
            rest = outside.select("cls", "component", F.col("main.leader").alias("leader"))
            leaders = main.select("main.leader", "main.component").distinct()
            groups = _led(rest, leaders, 1)
        else:
            groups = _blocks(open_)
        links = settled(_compared(groups, sets, percent))
        if not links.isEmpty():
            merges.append(settled_small(connected_components(links)))
            placed = _merged(placed, merges[-1])

    labels = reduce(_merged, merges, classes.select("digest", F.col("cls").alias("component")))
    labelled = docs.join(labels, "digest", "left")
    labelled = settled(labelled.select("id", "n", "component"))
    first = labelled.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    out = labelled.join(first, "component", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _blocks(open_: DataFrame) -> DataFrame:
    """Groups that bring every member outside its bucket's largest component
    together with every member of the bucket, ``BLOCK`` of each at a time.
    Buckets with the same largest component have much the same members and
    are taken as one."""
    members = settled(open_.select(F.col("main.component").alias("main"), "cls", "component").distinct())
    outside = F.col("component") != F.col("main")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = settled_small(members.groupBy("main").agg(
        blocks(F.count("*")).alias("across"), blocks(F.count_if(outside)).alias("down")))
    members = members.join(sizes, "main")
    place = lambda n: F.pmod(F.xxhash64("cls", F.lit(7)), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    queries = members.where(outside).select("main", "cls", "component", place("down").alias("row"), every("across").alias("column"))
    others = members.select("main", "cls", "component", every("down").alias("row"), place("across").alias("column"))
    group = F.xxhash64("main", "row", "column").alias("group")
    return queries.select(group, F.lit(True).alias("query"), "cls", "component").unionByName(
        others.select(group, F.lit(False).alias("query"), "cls", "component"))


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row of ``df`` for each group of ``near_duplicates``, unchanged.

    Rows are told apart by key and text, so different texts of one key are
    judged on their own.  All rows without words stay.
    """
    row = free_name(df, "_row")
    rows = df.withColumn(row, F.struct(F.col(f"`{key}`").alias("key"), F.md5(F.col(f"`{text}`")).alias("digest")))
    judged = near_duplicates(rows, row, text, words, percent).select(row, "kept", "n_shingles")
    judged = settled(judged.groupBy(row).agg(
        F.first("kept").alias("kept"), (F.first("n_shingles") > 0).alias("worded"), F.count("*").alias("n")))
    dropped = settled_small(judged.where("not kept").select(row))
    repeated = settled_small(judged.where("kept and worded and n > 1").select(row))
    left = rows.join(dropped, row, "left_anti")
    # only repeated rows are brought together
    return left.join(repeated, row, "left_anti").unionByName(
        left.join(repeated, row, "left_semi").dropDuplicates([row])).select([F.col(f"`{c}`") for c in df.columns])
