"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspread.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, anchor string"


def plain_negatives(rows):
    usable = {}
    for key, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = min(usable.get(key, (label, [9e9])), (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), k, l) for k, (l, v) in usable.items()
                        if k != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            found = [(k, -s) for s, k, l in scores if l != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, i, k, -score, s) for i, (k, s) in enumerate(found[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(negatives.BLOCK_PAIRS, negatives.GROUP_BYTES), (300, 500)])
def test_negatives_like_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(negatives, "BLOCK_PAIRS", sizes[0])
    monkeypatch.setattr(negatives, "GROUP_BYTES", sizes[1])
    rng = random.Random(7)
    vector = lambda: [rng.choice([-0.5, 0.0, 0.25, 1.0]) + rng.random() / 50 for _ in range(4)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector(), rng.randrange(3), "x") for i in range(200)]
    rows += [(200, [0.0] * 4, 1, "x"), (201, None, 1, "x"), (202, [1.0, None, 1.0, 1.0], 1, "x"), (203, [math.nan] * 4, 1, "x"),
             (204, [math.inf] * 4, 1, "x"), (205, vector(), None, "x"), (210, [1.0, 2.0], 1, "x"), (211, [1.0, 1.0], 1, "x"),
             (212, [1.0, 0.3], 2, "x"), (220, [], 1, "x"), (230, vector(), 77, "x"), rows[10], rows[11]]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = negatives.mine_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert negatives.mine_negatives(df.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_negatives(df, F.lit(False)).columns == got.columns


def test_large_components_are_summed_exactly():
    a = np.array([[2**24 + 1, 3] * 40, [2**24 - 1] * 80])
    assert (negatives.inner_products(a, a) == [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in a] for r in a]).all()
