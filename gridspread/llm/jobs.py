"""The corpus operators applied to the tables of a folder.

Every function takes the session and the folder that holds ``documents``,
``pages`` and ``benchmark`` and returns one row per document or page unless it
says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread.llm import leaks, lines, mixing, neardup, ngrams, phrases, quality, secrets, tokens, urls, wrappers
from gridspread.llm.frames import settled
from gridspread.sources.tables import read_table, run_dir

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    judged = urls.judge_urls(read_table(spark, root, "pages"), URL_RULES, keep=["page_id"])
    return judged.select("page_id", "judged.*")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans as text, and a
    digest of the spans that the patterns alone find."""
    found = secrets.find_secrets(read_table(spark, root, "documents"), keep=["doc_id"])
    spans = F.col("secrets.spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda some: F.concat_ws(",", F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"),
                        count("key"), count("signed"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sized = read_table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(settled(sized), "doc_id", "source", "size").select("doc_id", "size", "mix.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, root, "documents"), keep=["doc_id"])
    return judged.select("doc_id", "stats.*", "distance", "base_failed", "kept")


def token_files(spark: SparkSession, docs: DataFrame, end_id: int = 2) -> DataFrame:
    """Writes the texts' token ids to a new folder and reads them back."""
    path = run_dir(spark, "tokens")
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return tokens.read_tokens(spark, path).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, from the files."""
    return token_files(spark, read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return neardup.near_duplicates(read_table(spark, root, "documents"), words=2)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document by a model that a seventh of them is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return ngrams.score_texts(docs, docs.where("not held_out"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark item: one row per document and item."""
    found = leaks.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.distance", "leak.end")


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return lines.drop_recurring_lines(read_table(spark, root, "documents"), keep=["doc_id"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    texts = wrappers.main_texts(read_table(spark, root, "pages"), name="text", keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases of two to four words that belong together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
