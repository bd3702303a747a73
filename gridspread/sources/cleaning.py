"""Small, reusable frame operations of the staging layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keeps only the mapped columns, renamed (source name -> target name)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Removes rows with a null in any key column."""
    return df.dropna(subset=list(keys))


def non_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def union_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenates frames by column name; duplicates stay and columns a
    frame lacks become null."""
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects ``schema``'s columns cast to its types (a stored table read
    back with its key types re-normalised)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
