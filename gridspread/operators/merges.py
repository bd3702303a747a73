"""Latest-wins upserts of revised records into keyed tables.

Revisions arrive in any order and in batches of any size.  The merge keeps,
per key, the record that is greatest under a fixed ordering (latest
landing or publication, then tie-breakers), computed as ``max`` of a
struct.  ``max`` is associative and commutative, so merging batches in any
order or split gives the same table, and a batch replayed twice changes
nothing.  The aggregation is partial per partition first, so a key with a
third of all revisions never ships them all to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(c: str) -> list[Column]:
    """Ordering fields under which a null loses to any value."""
    return [F.col(c).isNotNull().alias(f"_{c}_has"), F.coalesce(F.col(c), F.lit(0.0)).alias(f"_{c}_v")]


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Column], values: list[str]) -> DataFrame:
    w = F.max(F.struct(*order, *[F.col(v).alias(f"_val_{v}") for v in values])).alias("_w")
    return rows.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_w._val_{v}").alias(v) for v in values])


PRICE_KEYS = ["date", "settlement_period"]
PRICE_VALUES = ["sbp_gbp_mwh", "ssp_gbp_mwh", "landed_at", "request_id"]


def price_order() -> list[Column]:
    return [F.col("landed_at"), F.col("request_id"), *nulls_last("sbp_gbp_mwh"), *nulls_last("ssp_gbp_mwh")]


FUEL_KEYS = ["bm_unit", "start_time"]
FUEL_VALUES = ["record_id", "publish_time", "date", "settlement_period", "fuel_type", "generation_mw"]


def fuel_order() -> list[Column]:
    return [F.col("publish_time"), F.col("record_id")]
