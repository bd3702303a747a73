"""Static range asymmetric numeral system over arrays of token ids.

A segment holds one frequency table and blocks that share it.  Each block
interleaves many lanes, so that numpy codes a row of ids at a time, and can be
decoded without the others: the segment's index says where it starts, and a
checksum of its ids says whether it came back whole.

Layout, little endian: magic, number of blocks, length of the packed table;
per block its ids, words and crc32; the table; per block the final lane states
(64 bits each) and the stream of 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RANS\x01\0\0\0"
PRECISION = 20
LOW = np.uint64(1 << 31)
BLOCK = 1 << 20
MAX_LANES = 4096


def _lanes(n: int) -> int:
    return max(1, min(MAX_LANES, n // 64))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that sum to 2**PRECISION, at
    least 1 for every id that occurs."""
    if np.count_nonzero(counts) > 1 << PRECISION:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    freq = np.where(counts > 0, np.maximum(1, (counts * float(1 << PRECISION) / counts.sum()).astype(np.int64)), 0)
    while excess := int(freq.sum()) - (1 << PRECISION):
        if excess < 0:
            freq[np.argmax(freq)] -= excess
        else:
            largest = np.argsort(-freq, kind="stable")[: min(excess, int((freq > 1).sum()))]
            freq[largest] -= 1
    return freq


def _encode_block(ids: np.ndarray, freq: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lanes = _lanes(len(ids))
    state, words = np.full(lanes, LOW), []
    shift, up = np.uint64(PRECISION), np.uint64(63 - PRECISION)
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        row = ids[at: at + lanes]
        f, x = freq[row], state[: len(row)]
        full = x >= f << up
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(row)] = (whole << shift) + (x - whole * f) + start[row]
    return state, np.concatenate(words[::-1])


def _decode_block(n: int, state: np.ndarray, words: np.ndarray, slots: np.ndarray, freq: np.ndarray,
                  start: np.ndarray) -> np.ndarray:
    lanes, out, read = _lanes(n), np.empty(n, np.uint32), 0
    state, mask, shift = state.copy(), np.uint64((1 << PRECISION) - 1), np.uint64(PRECISION)
    for at in range(0, n, lanes):
        x = state[: min(lanes, n - at)]
        slot = x & mask
        row = slots[slot]
        out[at: at + len(x)] = row
        x = freq[row] * (x >> shift) + slot - start[row]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << np.uint64(32) | words[read: read + len(short)]
        state[: len(x)], read = x, read + len(short)
    return out


def encode(ids: np.ndarray) -> bytes:
    """One segment of the ids, which are unsigned 32-bit."""
    if not len(ids):
        return MAGIC + struct.pack("<II", 0, 0)
    freq = scaled(np.bincount(ids)).astype(np.uint64)
    start = np.cumsum(freq) - freq
    table = zlib.compress(freq.astype("<u4").tobytes(), 6)
    index, body = [], []
    for at in range(0, len(ids), BLOCK):
        block = ids[at: at + BLOCK]
        state, words = _encode_block(block, freq, start)
        index.append(struct.pack("<III", len(block), len(words), zlib.crc32(block.astype("<u4").tobytes())))
        body += [state.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
    return b"".join([MAGIC, struct.pack("<II", len(index), len(table)), *index, table, *body])


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its blocks ``first`` to before ``last``."""
    if data[:8] != MAGIC:
        raise ValueError("not a token segment")
    blocks, packed = struct.unpack_from("<II", data, 8)
    if not blocks:
        return np.empty(0, np.uint32)
    index = [struct.unpack_from("<III", data, 16 + 12 * k) for k in range(blocks)]
    at = 16 + 12 * blocks
    freq = np.frombuffer(zlib.decompress(data[at: at + packed]), "<u4").astype(np.uint64)
    start = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    at, out = at + packed, []
    for k, (n, count, checksum) in enumerate(index):
        lanes = _lanes(n)
        if k >= first and (last is None or k < last):
            ids = _decode_block(n, np.frombuffer(data, "<u8", lanes, at).astype(np.uint64),
                                np.frombuffer(data, "<u4", count, at + 8 * lanes), slots, freq, start)
            if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
                raise ValueError(f"block {k} of a token segment is damaged")
            out.append(ids)
        at += 8 * lanes + 4 * count
    return np.concatenate(out) if out else np.empty(0, np.uint32)
