"""Counting quotient filters: compact counters of n-grams that lose nothing.

An n-gram is one 64-bit word id for each word.  ``permute`` mixes the other ids
into the first, which the same step undoes.  The first bits of the result are
the quotient; a filter keeps them only as the number of n-grams that have each
quotient.  The remainder is kept in full, so different n-grams never share a
counter.  Filters are sorted, cut into shards by quotient, and merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.setsketch import mixed

#: Bits that a bitmap of n-grams has at most; 16 MB.
MARK_BITS = 27


def permute(grams: np.ndarray) -> np.ndarray:
    """N-grams, one in each column, with the first id mixed with the others or
    restored."""
    out = grams.copy()
    rest = np.full(grams.shape[1], 0x9E3779B97F4A7C15, np.uint64)
    for ids in grams[1:]:
        rest = mixed(rest + ids)
    out[0] ^= rest
    return out


def combined(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different permuted n-grams in order, and the sums of their counts."""
    order = np.argsort(keys[0])
    sorted_ = keys[:, order]
    first = sorted_[0, 1:] != sorted_[0, :-1]
    new = (sorted_[:, 1:] != sorted_[:, :-1]).any(axis=0)
    if (new & ~first).any():  # two n-grams have the same first part
        order = np.lexsort(keys[::-1])
        sorted_ = keys[:, order]
        new = (sorted_[:, 1:] != sorted_[:, :-1]).any(axis=0)
    starts = np.flatnonzero(np.concatenate([[True], new]))[: keys.shape[1]]
    return sorted_[:, starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def quotient_bits(shards: int) -> int:
    """Whole bytes, so that remainders are whole bytes too."""
    return 16 if shards <= 1 << 12 else 24


def _bounds(shards: int) -> np.ndarray:
    return -(-np.arange(shards + 1, dtype=np.int64) * (1 << quotient_bits(shards)) // shards)


def shard_filters(keys: np.ndarray, counts: np.ndarray, shards: int):
    """The filter of ``combined`` n-grams in shards: the shard's number, how many
    n-grams each of its quotients has, the remainders, and the counts, where
    those of 255 or more stand apart."""
    bits, bounds = quotient_bits(shards), _bounds(shards)
    quotients = (keys[0] >> np.uint64(64 - bits)).astype(np.int64)
    ends = np.searchsorted(quotients, bounds)
    for shard in np.flatnonzero(np.diff(ends)).tolist():
        part = slice(ends[shard], ends[shard + 1])
        sizes = np.bincount(quotients[part] - bounds[shard], minlength=bounds[shard + 1] - bounds[shard])
        short = np.ascontiguousarray(keys[0, part]).view(np.uint8).reshape(-1, 8)[:, : 8 - bits // 8]
        n = counts[part]
        yield (shard, sizes.astype(np.uint32).tobytes(), short.tobytes(), keys[1:, part].tobytes(),
               np.minimum(n, 255).astype(np.uint8).tobytes(), n[n >= 255].astype(np.int64).tobytes())


def read_filter(shard: int, shards: int, sizes: bytes, short: bytes, rest: bytes, small: bytes, large: bytes):
    """Permuted n-grams and counts of one of ``shard_filters``."""
    bits, first = quotient_bits(shards), _bounds(shards)[shard]
    per = np.frombuffer(sizes, np.uint32)
    quotients = np.repeat(np.arange(first, first + len(per), dtype=np.uint64), per)
    low = np.zeros((len(quotients), 8), np.uint8)
    low[:, : 8 - bits // 8] = np.frombuffer(short, np.uint8).reshape(len(quotients), -1)
    head = low.view(np.uint64)[:, 0] | quotients << np.uint64(64 - bits)
    counts = np.frombuffer(small, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    return np.concatenate([head[None], np.frombuffer(rest, np.uint64).reshape(-1, len(head))]), counts


class Marks:
    """A bitmap of the quotients that occur; of fixed size, so that it may be
    broadcast whatever the input.  Fuller bitmaps rule out fewer n-grams."""

    def __init__(self, heads: DataFrame, count: int):
        """``heads`` has the first parts of ``count`` permuted n-grams as its only column."""
        self.bits = min(MARK_BITS, max(16, count.bit_length() + 6))
        self.map = np.zeros(1 << self.bits - 3, np.uint8)
        at = F.shiftrightunsigned(F.col(heads.columns[0]), 64 - self.bits)
        # 4096 bytes for each of at most a few thousand parts of the bitmap
        parts = heads.groupBy(F.shiftrightunsigned(at, 15).alias("part")).agg(
            F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
        for row in parts.toLocalIterator():
            some = np.frombuffer(row.bits, np.uint8)[: len(self.map)]
            self.map[row.part * 4096: row.part * 4096 + len(some)] = some

    def has(self, heads: np.ndarray) -> np.ndarray:
        at = (heads >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.map[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
