"""Phrases whose words stand together more often than apart.

1. Words are counted by language.
2. Pairs of frequent words are counted, then threes of frequent pairs, and so
   on, as no phrase is more frequent than its parts.  Bitmaps of fixed size tell
   tasks what is frequent; a wrong hit costs only a counter.
3. Tasks count in quotient filters, whose shards are merged.
4. Joins find the counts of each phrase's parts and of the phrases around it.
"""

from __future__ import annotations

import itertools
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridspread.llm.frames import settled, settled_small, slices
from gridspread.llm.quotient import Marks, combined, permute, read_filter, shard_filters
from gridspread.llm.setsketch import mixed, word_hashes
from gridspread.operators.rank import global_row_number

#: Language of texts that have none.
UNKNOWN = "und"
#: Words of the longest phrases.
LONGEST = 4
#: N-grams that a task gathers before it merges or hands on their counts.
HELD = 2_000_000
#: Words of the texts for each shard of a filter.
SHARD_WORDS = 1_000_000
#: Characters that end a piece; words are parted by spaces and tabs.
_TABLE = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
_END = word_hashes([b"\n"])[0]


def pieces(texts: list[str | None], langs: list[str | None]) -> dict[str, list[bytes]]:
    """The words of all texts by language, ASCII letters in lower case; a line
    break stands between pieces."""
    by: dict[str, list[bytes]] = {}
    for text, lang in zip(texts, langs):
        by.setdefault(UNKNOWN if lang is None else lang, []).append((text or "").encode())
    return {lang: list(filter(None, b"\n".join(some).lower().translate(_TABLE).replace(b"\n", b" \n ").split(b" ")))
            for lang, some in by.items()}


def _ids(words: list[bytes], lang: str) -> np.ndarray:
    """Ids of a language's words; those of line breaks are 0.  Words are mixed
    before the language is, as "es" in the language "en" isn't "en" in "es"."""
    hashes = word_hashes(words)
    return np.where(hashes == _END, np.uint64(0), mixed(mixed(hashes) ^ np.uint64(xxh3_64_intdigest(lang))) | np.uint64(1))


def _count_words(batches):
    for batch in batches:
        for part in slices(batch):
            for lang, words in pieces(part.column(0).to_pylist(), part.column(1).to_pylist()).items():
                counts = Counter(words)
                counts.pop(b"\n", None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array([w.decode() for w in counts], pa.string()),
                     pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def _with_ids(batches):
    for batch in batches:
        langs, words = (batch.column(c).to_pylist() for c in (0, 1))
        ids = [int(_ids([w.encode()], lang)[0]) for lang, w in zip(langs, words)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i.to_bytes(8, "big") for i in ids], pa.binary()), pa.array(np.array(ids, np.uint64).view(np.int64)),
             *batch.columns], names=["gram", "id", "lang", "word", "n"])


def _grams(ids: np.ndarray, marks: list[Marks]) -> np.ndarray:
    """Permuted n-grams of one word more than the last of ``marks`` is for, if
    all their shorter parts are frequent."""
    frequent = (ids != 0) & marks[0].has(ids)
    for size, longer in enumerate([*marks[1:], None], 2):
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        keys = permute(np.stack([ids[at + k] for k in range(size)]))
        if longer:
            frequent = np.zeros(len(ids), bool)
            frequent[at[longer.has(keys[0])]] = True
    return keys


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return combined(*(np.concatenate(x, axis=-1) for x in zip(*parts)))


def _count_grams(df: DataFrame, marks: list[Marks], shards: int, least: int) -> DataFrame:
    """``gram``, eight bytes for each word's id, and its count ``n`` for the
    n-grams of ``_grams`` that occur ``least`` times or more."""
    shared, size = df.sparkSession.sparkContext.broadcast(marks), len(marks) + 1
    names = ["shard", "sizes", "short", "rest", "small", "large"]

    def count(batches):
        def hand_on():
            for shard, *filter_ in shard_filters(*held.pop(), shards):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), *(pa.array([f], pa.binary()) for f in filter_)], names=names)

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch):
                for lang, found in pieces(part.column(0).to_pylist(), part.column(1).to_pylist()).items():
                    keys = _grams(_ids(found, lang), shared.value)
                    if keys.shape[1]:
                        held.append(combined(keys, np.ones(keys.shape[1], np.int64)))
                if sum(len(n) for _, n in held) > HELD:
                    held = [_joined(held)]
                    if len(held[0][1]) > HELD / 2:
                        yield from hand_on()
        if held:
            held = [_joined(held)]
            yield from hand_on()

    def merge(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for shard, group in itertools.groupby(rows, key=lambda r: r[0]):
            merged, waiting = [], 0
            for row in group:
                merged.append(read_filter(shard, shards, *row[1:]))
                waiting += len(merged[-1][1])
                if waiting > HELD:
                    merged, waiting = [_joined(merged)], 0
            keys, n = _joined(merged)
            keys, n = permute(keys[:, n >= least]), n[n >= least]
            ids = np.ascontiguousarray(keys.T).astype(">u8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i: i + 8 * size] for i in range(0, len(ids), 8 * size)], pa.binary()), pa.array(n, pa.int64())],
                names=["gram", "n"])

    filters = df.mapInArrow(count, "shard int, sizes binary, short binary, rest binary, small binary, large binary")
    counted = settled(filters.repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, "gram binary, n bigint"))
    shared.destroy()
    return counted


def _part(gram, first, words):
    """``words`` words of a gram from number ``first`` on, counted from 0."""
    return F.substr(gram, 8 * first + 1, 8 * words)


def mine_phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, inside: int = 80,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: lang, rank,
    phrase, a, l, r, n and score.

    A phrase occurs ``a`` >= ``least`` times within pieces of text, which end at
    punctuation and line breaks; ``n`` counts all words of the language.  Each
    cut of a phrase gives the counts ``l`` and ``r`` of its parts and the score
    floor(2000000 * a / (l + r)); the cut with the lowest score counts, the
    first of equal ones.  Phrases are left out where a longer phrase around them
    has ``inside`` percent of their occurrences.  Equal scores go by ``a``, then
    by phrase.  Null texts are empty, and null languages are one of their own.
    Repeated rows count each time.
    """
    texts = df.select(F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang"))
    words = settled(texts.mapInArrow(_count_words, "lang string, word string, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("n")))
    totals = settled(words.groupBy("lang").agg(F.sum("n").alias("all")))
    everything = totals.agg(F.sum("all")).first()[0] or 0
    words = settled(words.where(F.col("n") >= least).mapInArrow(
        _with_ids, "gram binary, id bigint, lang string, word string, n bigint"))
    shards = max(16, -(-everything // SHARD_WORDS))

    marks = [Marks(words.select("id"), words.count())]
    counted = []
    for _ in range(LONGEST - 1):
        if counted:
            marks.append(Marks(counted[-1].mapInArrow(_heads, "head bigint"), counted[-1].count()))
        counted.append(_count_grams(texts, marks, shards, least))
    longer = reduce(DataFrame.unionByName, counted[1:])

    size = lambda gram: (F.octet_length(gram) / 8).cast("int")
    phrases = counted[0].unionByName(longer).withColumnRenamed("n", "a")
    around = longer.select("n", size("gram").alias("size"), "gram").select("n", F.explode(F.array(
        _part(F.col("gram"), F.lit(0), F.col("size") - 1), _part(F.col("gram"), F.lit(1), F.col("size") - 1))).alias("gram"))
    # a phrase two words longer has no more occurrences than the one between
    around = around.groupBy("gram").agg(F.max("n").alias("around"))
    kept = phrases.join(around, "gram", "left").where(F.expr(f"around is null or 100bd * around < {inside}bd * a")).drop("around")

    counts = reduce(DataFrame.unionByName, counted[:-1], words.select("gram", "n"))
    cuts = kept.select("gram", "a", size("gram").alias("size")).select(
        "gram", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("gram", "a", "cut", _part(F.col("gram"), F.lit(0), F.col("cut")).alias("left"),
                       _part(F.col("gram"), F.col("cut"), F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.select(F.col("gram").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("gram").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)").cast("bigint")
    scored = cuts.groupBy("gram", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    spelled = scored.select("gram", "a", "best", F.posexplode(F.transform(
        F.sequence(F.lit(0), size("gram") - 1), lambda k: _part(F.col("gram"), k, F.lit(1)))).alias("at", "id"))
    spelled = spelled.join(words.select(F.col("gram").alias("id"), "lang", "word"), "id").groupBy("gram", "a", "best", "lang").agg(
        F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    found = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")

    numbered = settled(global_row_number(found, [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")], "rank"))
    before = settled_small(numbered.groupBy("lang").agg((F.min("rank") - 1).alias("before")).join(totals, "lang"))
    return numbered.join(before, "lang").withColumn("rank", F.col("rank") - F.col("before")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score")


def _heads(batches):
    """First parts of the permuted n-grams."""
    for batch in batches:
        if batch.num_rows:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), ">u8").astype(np.uint64).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(permute(np.ascontiguousarray(ids.T))[0].view(np.int64))], names=["head"])
