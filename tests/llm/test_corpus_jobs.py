"""The corpus operators on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridspread.llm import jobs, leaks, mixing, neardup, ngrams, quality, tokens, urls, wrappers

DOCS = "doc_id bigint, text string, lang string, source string, _size string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randrange(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose with near copies, exact copies, nulls, an empty text and a long one."""
    texts = [prose(RNG.randrange(20, 200)) for _ in range(60)]
    for t in texts[:12]:
        words = t.split()
        for k in range(len(words) // 25):
            words[RNG.randrange(len(words))] = "changed%d" % k
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", " \n", "one", "ONE", prose(20_000)]
    return [(i, t, [None, "en"][i % 3 > 0], [None, "a", "b", "é"][i % 4], "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def shingle_sets(rows, size):
    out = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        out[i] = {tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    return out


def test_near_duplicates_like_all_pairs(spark, docs, rows):
    sets = shingle_sets(rows, 2)
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) * 100 >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in least):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs, words=2).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in sets}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_keys_are_judged_by_text(spark):
    a, b = prose(60), prose(60)
    rows = [(1, a), (1, a), (2, b), (3, a), (3, prose(50)), (4, None), (4, None)]
    got = neardup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], *rows[4:]], key=str)


def test_mix_meets_its_targets(spark, docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    got = mixing.mix(sized, "doc_id", "source", "size").select("*", "mix.*").collect()
    assert len(got) == sized.count() and got[0]._size == "x"
    total = sum(r.size for r in got)
    by = {r.source: r for r in got}
    assert math.isclose(sum(r.target for r in by.values()), total)
    for source, r in by.items():
        mine = [x for x in got if x.source == source]
        assert r.source_size == sum(x.size for x in mine) and r.target <= 3 * r.source_size
        assert sum(x.taken for x in mine) == round(r.target)
        assert all(0 <= x.taken <= 3 * x.size for x in mine)
    again = mixing.mix(sized.repartition(3), "doc_id", "source", "size").select("doc_id", "mix.taken").collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_limited_targets_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 10, 9.0), ("b", 50, 1.0), ("c", 40, 2.0)], "source string, source_size bigint, weight double")
    got = {r.source: r.target for r in mixing.target_sizes(sources).collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 30.0, "b": round(70 / 3, 6), "c": round(140 / 3, 6)}


def test_outliers_go_and_plain_texts_stay(spark):
    good = [(i, prose(RNG.randrange(40, 300)), "en", "a", "x") for i in range(120)]
    odd = [(200, " ".join(w + "###" for w in prose(80).split()), "en", "a", "x"), (201, None, None, None, None), (202, "few words", "en", "b", "x")]
    df = spark.createDataFrame(good + odd, DOCS)
    got = {r.doc_id: r.kept for r in quality.judge_quality(df).collect()}
    assert {i for i, kept in got.items() if not kept} == {200, 201, 202}
    assert quality.keep_good(df).columns == df.columns and quality.keep_good(df).count() == 120
    assert quality.judge_quality(df.limit(0)).count() == 0


def test_columns_may_have_any_name(spark, docs):
    taken = docs.select("*", *[F.lit("x").alias(c) for c in ("_fit", "_leaks0", "_leaks", "_stats", "_distance", "stats", "_row")])
    items = spark.createDataFrame([(1, prose(30))], "item_id bigint, text string")
    for left in (quality.keep_good(taken), leaks.drop_leaks(taken, items), neardup.drop_near_duplicates(taken)):
        assert left.columns == taken.columns and {tuple(r)[5:] for r in left.collect()} == {("x",) * 7}


def test_leaks_and_clean_texts(spark, docs, monkeypatch):
    item = prose(30)
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, prose(40))], "item_id bigint, text string")
    df = docs.unionByName(spark.createDataFrame([(900, f"{prose(5)} {item}\n{prose(5)}", "en", "a", "x")], DOCS))
    for chars in (leaks.PASS_CHARS, 100):
        monkeypatch.setattr(leaks, "PASS_CHARS", chars)
        found = leaks.find_leaks(df, items, keep=["doc_id"]).where(F.size("leaks") > 0).collect()
        assert [(r.doc_id, [x.item for x in r.leaks]) for r in found] == [(900, [1])]
    assert leaks.drop_leaks(df, items.limit(0)).count() == df.count()


def test_token_files_come_back_in_order(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, f"{tmp_path}/t", path, end_id=2)
    got = sorted(tokens.read_tokens(spark, f"{tmp_path}/t", with_ids=True).collect(), key=lambda r: r.key)
    start, encoder = 0, tokens.WordEncoder(path)
    for r, (i, text, *_) in zip(got, rows, strict=True):
        want = [int.from_bytes(x, "little") for x in map(bytes, zip(*[iter(encoder.encode([text])[0])] * 4))] + [2]
        assert (r.key, r.start, r.ids) == (i, start, want)
        start += len(want)
    tokens.write_tokens(docs.limit(0), f"{tmp_path}/e", path, end_id=2)
    assert tokens.read_tokens(spark, f"{tmp_path}/e").count() == 0


def test_scores_on_held_out_texts(spark):
    # every word is followed by one of two others, which the pair model can learn
    def chain(n):
        at, out = RNG.randrange(400), []
        for _ in range(n):
            at = (at * 2 + RNG.randrange(2)) % 400
            out.append(WORDS[at])
        return " ".join(out)

    train, test = ([(i, chain(120)) for i in range(n)] for n in (150, 20))
    test += [(50, None), (51, "never seen")]
    schema = "doc_id bigint, text string"
    got = ngrams.score_texts(spark.createDataFrame(test, schema), spark.createDataFrame(train, schema)).collect()
    counts = Counter(w for _, t in train for w in [*t.split(), None])
    total = sum(counts.values())
    for r in got:
        words = [*((dict(test)[r.doc_id] or "").split()), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, abs_tol=1e-6)
    assert all(r.score > r.base_score for r in got if r.doc_id < 50)
    empty = spark.createDataFrame([], schema)
    assert ngrams.score_texts(empty, empty).count() == 0


def test_scores_do_not_depend_on_sections_and_their_groups(spark, monkeypatch):
    df = spark.createDataFrame([(i, prose(n)) for i, n in enumerate([100_000, 50_000, 30, 0])] + [(9, None)], "doc_id bigint, text string")
    few, _ = ngrams.build_sections(spark.createDataFrame([("a b",)], "text string"), "text")
    assert few.select(F.explode("levels.grams").alias("n")).agg(F.sum("n")).first()[0] == 6
    scores = lambda: {r.doc_id: (r.n_known, round(r.score, 6)) for r in ngrams.score_texts(df, df).collect()}
    whole = scores()
    monkeypatch.setattr(ngrams, "GROUP_BYTES", 1 << 16)
    monkeypatch.setattr(ngrams, "SECTION_TEXT", 1 << 18)
    assert len(list(ngrams.read_filters(*ngrams.build_sections(df, "text"), ngrams.level_means([])))) > 2
    parts = scores()
    assert parts.keys() == whole.keys()
    # other sections take other words for seen by chance
    assert all(parts[i][0] == whole[i][0] and math.isclose(parts[i][1], whole[i][1], rel_tol=0.01) for i in whole)
    monkeypatch.setattr(ngrams, "GROUP_BYTES", 1 << 27)
    assert scores() == parts


def test_filter_takes_little_memory_beside_its_texts():
    # a section's worth of pairs, most of them seen once
    rng = np.random.default_rng(3)
    keys = [np.sort(rng.integers(0, 1 << 63, 50_000).astype(np.uint64)) for _ in range(16)]
    ones = np.ones(50_000, np.uint32).tobytes()
    blocks = pa.table({"section": [0] * 16, "grams": pa.array([k.tobytes() for k in keys], pa.binary()), "n": pa.array([ones] * 16, pa.binary())})
    text = " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), 1000))
    texts = [text] * (8 * ngrams.RUN_TEXT // len(text))

    def peak(work):
        tracemalloc.start()
        work()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(lambda: ngrams._build_section(blocks)) < 6 * blocks.nbytes
    assert [t for run in ngrams.runs(texts) for t in texts[run]] == texts
    section = ngrams._build_section(blocks).to_pylist()[0]
    means = ngrams.level_means([tuple(level.values()) for level in section["levels"]])
    model = ngrams.GramFilter(np.frombuffer(section["bits"], np.uint8), np.zeros(1, np.int64), np.array([section["size"]], np.uint64), means, 0, 1)
    score = lambda some: ngrams._scores(some, None, model, np.empty(0, np.uint64), np.empty(0), 1_000_000)
    assert peak(lambda: sum(len(score(texts[run])) for run in ngrams.runs(texts))) < peak(lambda: score(texts)) / 4


def test_scored_columns_may_have_any_name(spark):
    df = spark.createDataFrame([(1, "a b", 5, 6, 7)], "doc_id bigint, text string, _m int, _scores int, _row int")
    assert ngrams.score_texts(df, df).select(*df.drop("text").columns).first() == (1, 5, 6, 7)


def test_page_templates(spark):
    page = lambda i: (f"<body><div><p>All rights reserved</p></div><section><h1>{prose(4)}</h1><p>{prose(20)}</p></section>"
                      f"<nav>menu {i}</nav></body>")
    rows = [(i, f"http://h.org/{i}", page(i)) for i in range(12)] + [(50, None, None), (51, "http://h.org/x", "")]
    got = {r.page_id: r.text for r in wrappers.main_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), name="text", keep=["page_id"]).collect()}
    assert all(got[i].count("\n") == 1 and "reserved" not in got[i] for i in range(12)) and got[50] == got[51] == ""


def test_articles_stay_beside_copies(spark):
    page = lambda i, text: f"<body><div>menu {i}</div><section><p>{text}</p></section><div><p>All rights reserved</p></div></body>"
    removed, copied, own = "This story was removed", [prose(20) for _ in range(20)], [prose(20) for _ in range(30)]
    texts = [removed] * 100 + copied * 3 + own
    rows = [(i, f"http://h.org/{i}", page(i, t)) for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in wrappers.main_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), name="text", keep=["page_id"]).collect()}
    assert all(texts[i] in got[i] for i in range(100, len(texts)))
    assert all(removed not in got[i] for i in range(100))


def test_copied_articles_are_no_template(spark):
    articles = [prose(40) for _ in range(4)]
    page = lambda i: f"<body><div>menu {i}</div><div><p>{articles[i % 4]}</p></div><div><p>advert {i % 3}</p></div></body>"
    rows = [(i, f"http://h.org/{i}", page(i)) for i in range(12)]
    got = {r.page_id: r.text for r in wrappers.main_texts(
        spark.createDataFrame(rows, "page_id bigint, url string, html string"), name="text", keep=["page_id"]).collect()}
    assert all(articles[i % 4] in got[i] for i in range(12))


def test_url_verdicts_keep_every_row(spark):
    df = spark.createDataFrame([(1, "http://a.net/x"), (1, "http://a.net/x"), (2, None)], "page_id bigint, url string")
    got = urls.judge_urls(df, jobs.URL_RULES).select("page_id", "judged.rule", "judged.verdict").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "net/", "block"), (1, "net/", "block"), (2, None, "allow")]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(30))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    at = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, at, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        at = spark.read.parquet(f"{tmp_path}/{n}")
        assert at.count() > 0 and (name == "token_output" or at.columns == docs.columns)
