"""Quality rules: robust multivariate outliers per language and source.

Four statistics of every text are put on comparable scales.  For each group of
language and source, concentration steps towards the minimum covariance
determinant find the centre and spread of its most regular three quarters.
Documents far from the centre, in Mahalanobis distance, are rejected.  Groups
of fewer than ``MIN_ROWS`` documents take the estimate of their language, and
languages as small as that the estimate of the whole table.

A step needs one aggregation over all rows: distances are counted in narrow
bins together with the sums that mean and covariance need, so that no group is
ever sorted or collected.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.llm.frames import derive, free_name, settled, settled_small

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
              "n_repeat_words bigint")
WINDOW = 5
MIN_ROWS = 50
STEPS = 3
#: Share of each group that counts as regular.
CORE = 0.75
#: Largest accepted distance; a normal vector of four parts exceeds it once in two million.
MAX_DISTANCE = 6.0
#: Least standard deviation of each part of the vector, in the order of ``vector``.
LEAST_SPREAD = (0.05, 0.05, 0.15, 0.10)
PARTS = len(LEAST_SPREAD)


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers = defaultdict(itertools.count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    windows, base = ids[:n], len(numbers)
    for k in range(1, size):
        if windows[:].max(initial=0) >= (1 << 62) // base:  # number the windows so far anew, so that nothing overflows
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * base + ids[k: k + n]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[size:] -= twice
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The fields of ``STATISTICS`` for a text; all 0 for null."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    space = len(raw) - len(raw.translate(None, SPACE))
    return (len(words), len(text or "") - space, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def with_statistics(df: DataFrame, text: str = "text", name: str = "stats", keep: list[str] | None = None) -> DataFrame:
    """Adds a struct ``name`` with the text statistics of every row."""
    return derive(df, [text], name, STATISTICS, lambda: lambda texts: list(map(text_statistics, texts)), keep)


def vector(stats: str) -> Column:
    """The transformed statistics; short texts are drawn towards a plain one,
    since a few words say little."""
    s = lambda field: F.col(f"`{stats}`.{field}")
    return F.array(
        F.log((s("word_chars") + 300) / (s("n_words") + 50)),
        F.sqrt(s("n_symbols") / (s("n_words") + 50)),
        F.sqrt(s("n_dup_lines") / (s("n_lines") + 5)),
        F.sqrt(s("n_repeat_words") / (s("n_words") + 50)),
    )


def _distance(x: Column, centre: Column, whiten: Column) -> Column:
    """Squared Mahalanobis distance; ``whiten`` holds the rows of a lower triangle."""
    total = F.lit(0.0)
    for i in range(PARTS):
        row = sum((whiten[i * PARTS + j] * (x[j] - centre[j]) for j in range(i + 1)), F.lit(0.0))
        total = total + row * row
    return total


def _whitened(parts):
    """Turns each row's moments into its centre and whitening matrix."""
    for frame in parts:
        rows = []
        for key, n, sums, products in zip(frame["key"], frame["n"], frame["sums"], frame["products"]):
            mean = np.asarray(sums) / n
            cov = np.asarray(products).reshape(PARTS, PARTS) / n - np.outer(mean, mean)
            # the core of a normal sample is narrower than the whole
            cov = cov * 1.9 + np.diag(np.square(LEAST_SPREAD))
            rows.append((key, mean.tolist(), np.linalg.inv(np.linalg.cholesky(cov)).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["key", "centre", "whiten"])


def fit_groups(df: DataFrame, lang: str = "lang", source: str = "source", stats: str = "stats") -> DataFrame:
    """Estimates of every language and source: lang, source, centre, whiten.

    Both estimates are null where the whole table has fewer than ``MIN_ROWS``
    rows.  ``df`` is read ``STEPS`` + 1 times and should be stored.
    """
    group = lambda *c: F.to_json(F.struct(F.lit(len(c)).alias("of"), *c))
    name, place = F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source")
    rows = df.select(F.explode(F.array(group(name, place), group(name), group())).alias("key"), vector(stats).alias("x"))

    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(PARTS)]
    spread = lambda i: F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i]))
    fits = settled_small(rows.groupBy("key").agg(F.count("*").alias("size"), *quartiles).where(
        F.col("size") >= MIN_ROWS).select(
        "key", "size", F.array(*[F.col(f"q{i}")[1] for i in range(PARTS)]).alias("centre"),
        F.array(*[1 / spread(i) if i == j else F.lit(0.0) for i in range(PARTS) for j in range(PARTS)]).alias("whiten")))
    sizes = fits.select("key", "size")

    moments = [F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(PARTS)]
    moments += [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}{j}") for i in range(PARTS) for j in range(i, PARTS)]
    pooled = lambda c: F.sum(c).alias(c)
    nearer = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(STEPS):
        d = _distance(F.col("x"), F.col("centre"), F.col("whiten"))
        bins = rows.join(fits.drop("size"), "key").groupBy("key", F.floor(16 * F.log1p(d)).alias("bin")).agg(
            F.count("*").alias("n"), *moments)
        core = (bins.join(sizes, "key").withColumn("before", F.coalesce(F.sum("n").over(nearer), F.lit(0)))
                .where(F.col("before") < CORE * F.col("size")).groupBy("key").agg(
            pooled("n"), *[pooled(f"s{i}") for i in range(PARTS)],
            *[pooled(f"p{i}{j}") for i in range(PARTS) for j in range(i, PARTS)]))
        packed = core.select(
            "key", "n", F.array(*[f"s{i}" for i in range(PARTS)]).alias("sums"),
            F.array(*[f"p{min(i, j)}{max(i, j)}" for i in range(PARTS) for j in range(PARTS)]).alias("products"))
        fits = settled_small(packed.mapInPandas(_whitened, "key string, centre array<double>, whiten array<double>"))

    choice = df.select(name, place).distinct().select(
        "lang", "source", F.posexplode(F.array(group(name, place), group(name), group())).alias("level", "key"))
    best = choice.join(fits, "key", "left").groupBy("lang", "source").agg(
        F.min_by(F.struct("centre", "whiten"), F.when(F.col("centre").isNotNull(), F.col("level"))).alias("fit"))
    return settled_small(best.select("lang", "source", "fit.centre", "fit.whiten"))


def with_distance(df: DataFrame, fits: DataFrame, lang: str = "lang", source: str = "source", stats: str = "stats",
                  name: str = "distance") -> DataFrame:
    """Adds each row's distance from the centre of its group; 0 without an estimate."""
    fit = free_name(df, "_fit")
    same = F.col(f"{fit}.lang").eqNullSafe(F.col(f"`{lang}`")) & F.col(f"{fit}.source").eqNullSafe(F.col(f"`{source}`"))
    d = F.sqrt(_distance(vector(stats), F.col(f"{fit}.centre"), F.col(f"{fit}.whiten")))
    return df.join(fits.select(F.struct("*").alias(fit)), same, "left").withColumn(name, F.coalesce(d, F.lit(0.0))).drop(fit)


def base_failed(stats: str = "stats") -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    s = lambda field: F.col(f"`{stats}`.{field}")
    return (s("n_words") < 10) | (100 * s("n_repeat_words") > 20 * s("n_words"))


def judge_quality(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` with ``stats``, ``distance``, ``base_failed`` and ``kept``.

    The statistics are stored once in the checkpoint folder.  Null texts count
    as empty and fail; null languages and sources are groups of their own.
    """
    keep = [c for c in df.columns if c != text] if keep is None else keep
    stored = settled(with_statistics(df, text, keep=list(dict.fromkeys([*keep, lang, source]))))
    judged = with_distance(stored, fit_groups(stored, lang, source), lang, source)
    return judged.select(*keep, "stats", "distance", base_failed().alias("base_failed"),
                         (~base_failed() & (F.col("distance") <= MAX_DISTANCE)).alias("kept"))


def keep_good(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``df`` that ``judge_quality`` would keep, unchanged."""
    fits = fit_groups(settled(with_statistics(df, text, keep=list(dict.fromkeys([lang, source])))), lang, source)
    stats = free_name(df, "_stats")
    distance = free_name(df, "_distance")
    judged = with_distance(with_statistics(df, text, stats), fits, lang, source, stats, distance)
    return judged.where(~base_failed(stats) & (F.col(distance) <= MAX_DISTANCE)).select(*[F.col(f"`{c}`") for c in df.columns])
