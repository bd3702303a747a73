"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridspread.llm import phrases, quotient


def plain_phrases(rows, least, top):
    words, grams = defaultdict(int), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                grams[lang].update(tuple(found[i: i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in grams.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            contains = lambda q: any(q[i: i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * n >= 80 * a and contains(q) for q, n in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [phrases.HELD, 50])
def test_phrases_like_a_plain_count(spark, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD", held)
    rng = random.Random(3)
    fixed = ["new york city hall", "Ad hoc", "of the", "é à", "x\x1cy z", "a b a b a"]
    piece = lambda: " ".join(rng.choice([*fixed, *"abcdefgh", "rare%d" % rng.randrange(900)]) for _ in range(rng.randrange(1, 9)))
    rows = [(rng.choice(".,;:!?\n\r\t ").join(piece() for _ in range(9)), rng.choice(["en", "en", "en", None, "und", ""]))
            for _ in range(300)]
    rows += [(None, "en"), ("", None), (" \t\n", "en"), ("one", "xx"), *[rows[0]] * 5, (" ".join("abcd" * 5000), "en")]
    df = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, n int, gram string").repartition(4)
    want = plain_phrases(rows, 8, 40)
    assert sorted(map(tuple, phrases.mine_phrases(df, least=8, top=40).collect())) == want and len(want) > 60
    assert phrases.mine_phrases(df.limit(0)).count() == 0


def test_words_that_are_also_languages(spark):
    rows = [("es de x. en de", "en"), ("en de, es y", "es"), ("en es de", "de"), ("de und", "und")] * 9
    df = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, phrases.mine_phrases(df, least=8).collect())) == plain_phrases(rows, 8, 2000)


@pytest.mark.parametrize("shards", [16, 5000])
def test_filters_lose_nothing(shards):
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 2**64, (3, 4000), dtype=np.uint64)
    grams = np.concatenate([grams, grams[:, :100]], axis=1)
    assert (quotient.permute(quotient.permute(grams)) == grams).all()
    keys, n = quotient.combined(quotient.permute(grams), np.arange(4100))
    back = [quotient.read_filter(s[0], shards, *s[1:]) for s in quotient.shard_filters(keys, n, shards)]
    assert (np.concatenate([k for k, _ in back], axis=1) == keys).all()
    assert (np.concatenate([c for _, c in back]) == n).all() and keys.shape[1] == 4000


def test_equal_first_parts_stay_apart():
    keys = np.array([[5, 5, 5, 1], [1, 2, 1, 1]], np.uint64)
    merged, n = quotient.combined(keys, np.array([1, 2, 4, 8]))
    assert merged.tolist() == [[1, 5, 5], [1, 1, 2]] and n.tolist() == [8, 5, 2]
