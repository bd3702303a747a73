"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are quantised to levels on a logarithmic scale.
An n-gram at level q is in the filter once for each level up to q, so repeated
membership probes recover its level without storing the n-gram.

The filter is cut into sections by ranges of the n-grams' hashes.  Tasks count
the n-grams of their texts and send each section one block of them, and the
section's part of the filter is built where its counts meet.  For scoring the
sections are broadcast.

The filter holds all n-grams and grows with them.  Sections are broadcast and
probed in groups of ``GROUP_BYTES``; all but the last group add the levels that
they know to the texts, so the scores don't depend on the grouping.  Exact word
counts, which the base score needs, never leave the cluster, but for the
``COMMON_WORDS`` most frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.frames import derive, free_name, settled, slices
from gridspread.llm.setsketch import mixed, word_hashes

#: Ratio of one level's counts to the next.
STEP = 1.5
BITS_PER_ENTRY = 10
PROBES = 3
#: Text whose n-grams make up a section of the filter.
SECTION_TEXT = 16 << 20
#: Size of the sections that are in memory at once.
GROUP_BYTES = 128 << 20
COMMON_WORDS = 1 << 17
#: Characters of text that are looked up at once, as each token takes some 200 bytes meanwhile.
RUN_TEXT = 1 << 20
#: Weight of the pair model; the word model has the rest.
PAIR_WEIGHT = 0.2
#: Stands for the end of a text; no word has white space.
END = word_hashes([b"\n"])[0]
_ONE = np.uint64(1)
_HALF = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text followed by ``END``, and the
    number of tokens of each text.  ASCII letters are taken in lower case."""
    parts = []
    for text in texts:
        parts += [word_hashes((text or "").encode().lower().split()), [END]]
    sizes = np.array([len(p) + 1 for p in parts[::2]], np.int64)
    return np.concatenate(parts).astype(np.uint64) if parts else np.empty(0, np.uint64), sizes


def runs(texts: list[str | None]) -> Iterator[slice]:
    """Cuts a list of texts into runs of about ``RUN_TEXT``; a text stays whole."""
    start = length = 0
    for end, text in enumerate(texts, 1):
        length += len(text or "")
        if length >= RUN_TEXT or end == len(texts):
            yield slice(start, end)
            start, length = end, 0


def grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words, which are even, and of each with the token before it,
    which are odd.  A text's first word follows an end."""
    before = np.concatenate([[END], words[:-1]]) if len(words) else words
    return words & ~_ONE, mixed(mixed(before) + words) | _ONE


def _section(keys: np.ndarray, sections: int) -> np.ndarray:
    """Section of each key; it never falls as the keys rise."""
    return ((keys >> _HALF) * np.uint64(sections) >> _HALF).astype(np.int64)


def count_grams(df: DataFrame, text: str, sections: int) -> DataFrame:
    """Blocks of the texts' words and pairs: ``section``, ``grams`` and their counts ``n``."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                words, _ = tokens(part.column(0).to_pylist())
                keys, n = np.unique(np.concatenate(grams(words)), return_counts=True)
                section, starts = np.unique(_section(keys, sections), return_index=True)
                cut = lambda values: pa.array([v.tobytes() for v in np.split(values, starts[1:])][:len(section)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(section), cut(keys), cut(n.astype(np.uint32))], names=["section", "grams", "n"])

    return df.select(F.col(f"`{text}`")).mapInArrow(run, "section bigint, grams binary, n binary")


def _spread(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys + np.uint64(0x632BE59BD9B4E019) * np.uint64(level))


def _bit(spread: np.ndarray, probe: int, size: np.ndarray | int) -> np.ndarray:
    """Place of one probe's bit among the ``size`` bits of a section."""
    return (((spread & _LOW) + np.uint64(probe) * (spread >> _HALF) & _LOW) * np.uint64(size) >> _HALF).astype(np.int64)


def _build_section(blocks: pa.Table) -> pa.Table:
    """The filter over one section's blocks, its exact word counts, and the
    number and sum of the counts at each level of words (0) and pairs (1)."""
    # many workers build sections side by side, so large arrays go as soon as they are used
    read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in blocks[name]])
    keys = read("grams", np.uint64)
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], read("n", np.uint32)[order]
    del order
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, n = keys[first], np.add.reduceat(n, first, dtype=np.int64)
    del first
    level = np.log(n)
    level /= math.log(STEP)
    level += 1e-9
    level = level.astype(np.uint8) + np.uint8(1)

    size = int(level.sum(dtype=np.int64)) * BITS_PER_ENTRY
    pair = (keys & _ONE).astype(np.uint8)
    kind = 2 * level + pair
    many, sums = np.bincount(kind), np.bincount(kind, n).astype(np.int64)
    kinds = np.flatnonzero(many)
    del kind
    held = np.zeros(size, bool)
    for q in range(1, int(level.max()) + 1):
        there = keys[level >= q]
        for at in range(0, len(there), RUN_TEXT):
            spread = _spread(there[at: at + RUN_TEXT], q)
            for probe in range(PROBES):
                held[_bit(spread, probe, size)] = True
    row = {
        "section": blocks["section"][0].as_py(), "size": size, "bits": np.packbits(held, bitorder="little").tobytes(),
        "levels": [{"pair": k % 2, "level": k // 2, "grams": g, "n": s}
                   for k, g, s in zip(kinds.tolist(), many[kinds].tolist(), sums[kinds].tolist())],
        "words": keys[pair == 0].view(np.int64), "counts": n[pair == 0]}
    return pa.table({name: pa.array([value], _SECTION_TYPES[name]) for name, value in row.items()})


_SECTION_TYPES = {
    "section": pa.int64(), "size": pa.int64(), "bits": pa.binary(),
    "levels": pa.list_(pa.struct({name: pa.int64() for name in ("pair", "level", "grams", "n")})),
    "words": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
SECTION = """section bigint, size bigint, bits binary,
    levels array<struct<pair: bigint, level: bigint, grams: bigint, n: bigint>>, words array<bigint>, counts array<bigint>"""


def build_sections(train: DataFrame, text: str) -> tuple[DataFrame, int]:
    """The stored sections of the filter over all texts, and their number."""
    length = train.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    sections = max(1, math.ceil(length / SECTION_TEXT))
    blocks = count_grams(train, text, sections)
    return settled(blocks.groupBy("section").applyInArrow(_build_section, SECTION)), sections


@dataclass
class GramFilter:
    """Levels of the n-grams in some of the filter's sections: those from
    ``first`` on, of ``total``.  Each has ``sizes`` bits from the byte
    ``starts`` on.  ``means`` has the mean count by parity and level."""

    bits: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    first: int
    total: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of the keys; 0 if unseen or in another section."""
        level = np.zeros(len(keys), np.uint8)
        section = _section(keys, self.total) - self.first
        open_ = np.flatnonzero((section >= 0) & (section < len(self.sizes)))
        open_ = open_[self.sizes[section[open_]] > 0]
        for q in range(1, self.means.shape[1]):
            spread = _spread(keys[open_], q)
            for probe in range(PROBES):
                at = section[open_]
                bit = _bit(spread, probe, self.sizes[at])
                there = np.flatnonzero(self.bits[self.starts[at] + (bit >> 3)] >> (bit & 7).astype(np.uint8) & 1)
                open_, spread = open_[there], spread[there]
            if not len(open_):
                break
            level[open_] = q
        return level

    def text_levels(self, words: np.ndarray, known: list[bytes] | None) -> np.ndarray:
        """Levels of all words and of all pairs, with those ``known`` from other sections."""
        single, pair = grams(words)
        kind, which = np.unique(single, return_inverse=True)
        found = np.stack([self.levels(kind)[which], self.levels(pair)])
        if known:
            found |= np.concatenate([np.frombuffer(k, np.uint8).reshape(2, -1) for k in known], axis=1)
        return found


def level_means(levels: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Mean count by parity and level, from the number and sum of the counts at each."""
    means = np.zeros((2, max((r[1] for r in levels), default=0) + 1))
    for parity, level, grams_, n in levels:
        means[parity, level] = n / grams_
    # a level that no gram of a kind has can only be reached by chance
    for row in means:
        for q in range(1, len(row)):
            row[q] = row[q] or row[q - 1]
    return means


def read_filters(stored: DataFrame, sections: int, means: np.ndarray) -> Iterator[GramFilter]:
    """The filter of stored sections, one group of them after another."""
    sizes = np.zeros(sections, np.int64)
    for row in stored.select("section", "size").collect():  # two numbers for each SECTION_TEXT
        sizes[row.section] = row.size
    ends = np.cumsum(sizes + 7 >> 3)
    first = 0
    while first < sections:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
        starts = np.concatenate([[0], ends[first:last] - before])
        bits = np.zeros(starts[-1], np.uint8)
        for row in stored.where(F.col("section").between(first, last - 1)).select("section", "bits").toLocalIterator():
            at = starts[row.section - first]
            bits[at: at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
        yield GramFilter(bits, starts[:-1], sizes[first:last].astype(np.uint64), means, first, sections)
        first = last


def _with_levels(df: DataFrame, text: str, model: GramFilter, known: str | None) -> tuple[DataFrame, str]:
    """Adds what a group of sections knows of each text to the column ``known``; the new column's name."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def prepare():
        def look_up(texts, known_=None):
            out = []
            for run in runs(texts):
                words, sizes = tokens(texts[run])
                found = shared.value.text_levels(words, known_ and [k["levels"] for k in known_[run]])
                out += [(part.tobytes(),) for part in np.split(found, np.cumsum(sizes)[:-1], axis=1)]
            return out
        return look_up

    name = free_name(df, "_levels")
    out = settled(derive(df, [text, *([known] if known else [])], name, "levels binary", prepare,
                         [c for c in df.columns if c != known]))
    shared.destroy()
    return out, name


def _scores(texts: list[str | None], known: list[dict] | None, model: GramFilter,
            common: np.ndarray, common_n: np.ndarray, total: int) -> list[tuple]:
    """Of each text the number of tokens, how many are among the ``common`` ones,
    the logarithms of their counts, the model's score and all other words."""
    tokens_, sizes = tokens(texts)
    single, _ = grams(tokens_)
    kind, which = np.unique(single, return_inverse=True)
    at = np.minimum(np.searchsorted(common, kind), max(len(common) - 1, 0))
    is_common = common[at] == kind if len(common) else np.zeros(len(kind), bool)
    exact = np.where(is_common, common_n[at], 0) if len(common) else np.zeros(len(kind))

    by_kind = model.text_levels(tokens_, known and [k["levels"] for k in known])
    seen, pairs = model.means[0, by_kind[0]], model.means[1, by_kind[1]]
    before = np.concatenate([seen[sizes[0] - 1: sizes[0]], seen[:-1]])  # every text has an end
    by_word = (seen + 1) / total
    by_pair = np.minimum(1, pairs / np.maximum(before, 1))
    # nothing is known of what follows an unseen word
    chance = np.log10(np.where(before > 0, (1 - PAIR_WEIGHT) * by_word + PAIR_WEIGHT * by_pair, by_word))

    starts = np.cumsum(sizes) - sizes
    sums = lambda values: np.add.reduceat(values, starts).tolist()
    rare = np.split(np.where(is_common[which], 0, single).view(np.int64), starts[1:])
    return list(zip(sizes.tolist(), sums(is_common[which].astype(np.int64)),
                    sums(np.log10(exact + 1)[which]), sums(chance), (r[r != 0] for r in rare)))


def score_texts(df: DataFrame, train: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Scores every text of ``df`` by a model of the texts of ``train``.

    Adds n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under smoothed exact word
    counts) and score (that of the filter's model of words and pairs).  Null
    texts count as empty and have only their end.  Without training texts every
    token is unseen.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    stored, sections = build_sections(train, text)
    levels = [tuple(r) for r in stored.select(F.explode("levels").alias("l")).groupBy("l.pair", "l.level").agg(
        F.sum("l.grams"), F.sum("l.n")).collect()]  # a few dozen
    kinds, total = (sum(r[i] for r in levels if not r[0]) for i in (2, 3))
    words = stored.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        F.col("w.words").alias("gram"), F.col("w.counts").alias("n"))
    common = words.orderBy(F.desc("n"), "gram").limit(COMMON_WORDS).orderBy("gram").toPandas()
    key = common["gram"].to_numpy().view(np.uint64)
    order = np.argsort(key)
    known, model = None, None
    for group in read_filters(stored, sections, level_means(levels)):
        if model:
            df, known = _with_levels(df, text, model, known)
        model = group
    shared = df.sparkSession.sparkContext.broadcast(
        (model, key[order], common["n"].to_numpy(np.float64)[order], total + kinds + 1))
    size = math.log10(total + kinds + 1)

    def prepare():
        def score(texts, known=None):
            return [row for run in runs(texts) for row in _scores(texts[run], known and known[run], *shared.value)]
        return score

    made, row = free_name(df, "_scores"), free_name(df, "_row")
    scored = derive(df, [text, *([known] if known else [])], made,
                    "n_tokens bigint, known bigint, logs double, score double, rare array<bigint>", prepare, keep)
    scored = settled(scored.withColumn(row, F.monotonically_increasing_id()))
    # the exact counts of all other words come by a join
    rare = scored.select(row, F.explode(f"{made}.rare").alias("gram")).join(words, "gram").groupBy(row).agg(
        F.struct(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")).alias(f"{made}_rare"))
    full = scored.join(rare, row, "left")
    value = lambda field: F.col(f"{made}.{field}")
    add = lambda field: value(field) + F.coalesce(F.col(f"{made}_rare.{field}"), F.lit(0))
    return full.select(
        *[F.col(f"`{c}`") for c in keep], value("n_tokens").alias("n_tokens"), add("known").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (add("logs") - value("n_tokens") * size).alias("base_score"), value("score").alias("score"))
