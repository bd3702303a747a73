"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that the one before it left, so that every
decision takes effect; Parquet tables between them let a run resume and keep
its plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspread.llm import jobs, leaks, mixing, neardup, quality
from gridspread.sources.tables import read_table, run_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    return leaks.drop_leaks(docs, read_table(spark, root, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops or repeats documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes the token files; returns place, size and checksum of every document in them."""
    return jobs.token_files(spark, docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", different_documents),
    ("benchmark_decontamination", clean_documents),
    ("source_mixing", mixed_documents),
    ("token_output", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the ``documents`` of a folder; the last one's result."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
