"""SetSketch: mergeable, locality-sensitive summaries of sets.

Each register holds the least hash value of the set under its own hash
function, on a scale of powers of ``BASE`` and cut off to one byte.  The
element-wise maximum of two sketches is the sketch of the union.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

REGISTERS = 160
BASE = 1.1
_random = np.random.Generator(np.random.PCG64(20240229))
_FACTORS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_CHUNK = 2048


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``size`` words, ASCII letters in
    lower case.  A text of fewer words is one run; one without words has none."""
    words = word_hashes((text or "").encode().lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mixed(runs + _MIX[0] + words[k: k + len(runs)])
    return np.unique(runs)


def sketch(elements: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes; all 0 for the empty set."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    if not len(elements):
        return np.zeros(REGISTERS, np.uint8)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _CHUNK):
        values = np.multiply.outer(_FACTORS, short[at: at + _CHUNK])
        values += _OFFSETS[:, None]
        values ^= values >> np.uint32(16)
        values *= np.uint32(0x45D9F3B)
        np.minimum(least, values.min(axis=1), out=least)
    level = 1 - np.log((least + 1.0) / 2.0**32) / np.log(BASE)
    return np.clip(level, 0, 255).astype(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> float:
    """Most likely Jaccard similarity of two non-empty sets of known sizes."""
    above, below = int((a > b).sum()), int((a < b).sum())
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    j = np.linspace(0, min(u / v, v / u), 101)
    # chance that one register is above the other, for exponentials of these rates
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = p(u - v * j), p(v - u * j)
    small = 1e-12
    likely = (above * np.log(up + small) + below * np.log(down + small)
              + (len(a) - above - below) * np.log(np.maximum(1 - up - down, small)))
    return float(j[np.argmax(likely)])
