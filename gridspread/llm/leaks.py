"""Benchmark decontamination by pigeonhole edit matching.

A test item that occurs in a text with at most k edits, cut into k + 1 pieces,
leaves one piece untouched.  One pass with an automaton finds all pieces of all
items in a text; each hit is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.llm.frames import derive, free_name

#: Edits allowed per character of an item.
ERROR_RATE = 0.06
#: Items of fewer characters are like parts of clean texts, so they must occur exactly and as whole words.
MIN_CHARS = 40
#: Short items of fewer words must be whole lines.
MIN_WORDS = 4
#: Characters of items searched for in one pass; more items take more passes.
PASS_CHARS = 2_000_000
_PLAIN = bytes(32 if c in b"\t\n\v\f\r" else c for c in range(256))


def plain(text: str | None) -> str:
    """ASCII letters in lower case and white space as spaces; all offsets stay."""
    return (text or "").encode().lower().translate(_PLAIN).decode()


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text`` and the end of
    the first such part."""
    bits: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        bits[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = bits.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | (full & ~(across | up)), up & across
        distance += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~((equal | down) | plus)), plus & (equal | down)
        if distance < best[0]:
            best = (distance, end)
    return best


def _stands_alone(text: str, start: int, end: int, line: bool) -> bool:
    """Whether a part of the text is made of whole words, or is a whole line."""
    if not line:
        return not (text[max(0, start - 1): start].isalnum() or text[end: end + 1].isalnum())
    while start and text[start - 1] in " \t":
        start -= 1
    while end < len(text) and text[end] in " \t":
        end += 1
    return (not start or text[start - 1] in "\r\n") and (end == len(text) or text[end] in "\r\n")


class ItemSearch:
    """Finds the items ``(id, text)`` in texts; texts must come from ``plain``."""

    def __init__(self, items: list[tuple], rate: float = ERROR_RATE):
        import ahocorasick

        self.items = [(key, text, math.floor(len(text) * rate) if len(text) >= MIN_CHARS else 0)
                      for key, text in ((k, t if len(t) >= MIN_CHARS else t.strip()) for k, t in items) if text]
        pieces = defaultdict(list)
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str, raw: str | None = None) -> list[tuple]:
        """Id, distance and end of the closest occurrence of every item found;
        ``raw`` is the text with its line breaks."""
        raw = text if raw is None else raw
        starts = defaultdict(set)
        for last, places in self.automaton.iter(text):
            for n, b in places:
                starts[n].add(last + 1 - b)
        found = []
        for n, begins in starts.items():
            key, item, edits = self.items[n]
            if len(item) < MIN_CHARS:
                ends = (b + len(item) for b in sorted(begins) if _stands_alone(raw, b, b + len(item), len(item.split()) < MIN_WORDS))
                if end := next(ends, None):
                    found.append((key, 0, end))
                continue
            best, tried = None, None
            for begin in sorted(begins):
                if tried is not None and begin <= tried + edits:
                    continue  # the last window had room for this shift
                tried, low = begin, max(0, begin - edits)
                distance, end = best_match(item, text[low: begin + len(item) + 2 * edits])
                if distance <= edits and (best is None or distance < best[0]):
                    best = (distance, low + end)
            if best:
                found.append((key, *best))
        return found


def find_leaks(df: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
               name: str = "leaks", keep: list[str] | None = None) -> DataFrame:
    """Adds an array ``name`` of the items that occur in each text: item,
    distance and end (code points) of the closest occurrence.

    Letter case and the kind of white space don't matter.  Null and empty texts
    and items match nothing, items of the same text are all reported, and
    without items every array is empty.
    """
    spark = df.sparkSession
    keep = df.columns if keep is None else keep
    length = F.length(F.col(f"`{item_text}`"))
    usable = items.where(length > 0).select(
        F.col(f"`{item}`").cast("bigint").alias("item"), F.col(f"`{item_text}`").alias("text"))
    chars = usable.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, math.ceil(chars / PASS_CHARS))
    schema = "found array<struct<item: bigint, distance: int, end: bigint>>"
    out, columns = df, []
    for n in range(passes):
        part = usable.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect()
        shared = spark.sparkContext.broadcast([(r.item, plain(r.text)) for r in part])

        def prepare(shared=shared):
            search = ItemSearch(shared.value) if shared.value else None
            return lambda texts: [(search.find(plain(t), t or "") if search else [],) for t in texts]

        columns.append(free_name(df, f"_leaks{n}"))
        kept = [c for c in dict.fromkeys([*keep, *([text] if n + 1 < passes else []), *columns[:-1]])]
        out = derive(out, [text], columns[-1], schema, prepare, kept)
    return out.select(*[F.col(f"`{c}`") for c in keep], F.concat(*[f"{c}.found" for c in columns]).alias(name))


def drop_leaks(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text holds none of the items, unchanged."""
    name = free_name(df, "_leaks")
    return find_leaks(df, items, text, name=name).where(F.size(name) == 0).drop(name)
