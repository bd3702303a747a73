"""Generation totals and wind share from staged fuel readings.

The fuel feed is by far the largest input (many reporting units, six
5-minute readings per period, revisions).  Everything here is one
conditional aggregation keyed by the settlement period (or day), which
Spark runs as a map-side partial aggregate followed by a shuffle of one
small row per key and partition, so a hot key never reaches one task with
its raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions import text as tx
from gridspread.functions.economics import is_wind, safe_percent
from gridspread.schemas import KEY


def _totals(fuel: DataFrame, keys: list[str], total: str, wind: str) -> DataFrame:
    return fuel.groupBy(*keys).agg(
        F.sum("generation_mw").alias(total),
        F.coalesce(
            F.sum(F.when(is_wind(F.col("fuel_type")), F.col("generation_mw"))), F.lit(0.0)
        ).alias(wind),
    )


def generation_totals(stg_fuel_mix: DataFrame) -> DataFrame:
    """Per period: total generation (null if all null) and wind generation
    (0.0 with no wind reading)."""
    return _totals(stg_fuel_mix, KEY, "total_generation_mw", "wind_generation_mw")


def wind_share(stg_fuel_mix: DataFrame) -> DataFrame:
    """Per period: ``wind_pct`` as a ratio of sums, not clamped."""
    return share_of_totals(generation_totals(stg_fuel_mix))


def wind_share_daily(stg_fuel_mix: DataFrame) -> DataFrame:
    """Per day: total, wind and wind share over all the day's readings."""
    t = _totals(stg_fuel_mix, ["date"], "total_mw", "wind_mw")
    return t.select("date", "total_mw", "wind_mw",
                    safe_percent(F.col("wind_mw"), F.col("total_mw")).alias("wind_pct"))


def call_sums(fuel_records: DataFrame) -> DataFrame:
    """Total and wind generation of landed readings per call and *raw* key texts.

    A map-side partial aggregate that parses only the generation value per
    reading, so the shuffle carries one row per call, period and partition
    however many readings or units there are.  Readings without a fuel are
    summed apart (``has_fuel``), since only their keys matter.
    """
    return (
        fuel_records.select("request_id", "settlement_date", "settlement_period", F.col("fuel_type").isNotNull().alias("has_fuel"),
                            is_wind(F.col("fuel_type")).alias("_wind"), tx.number("generation").alias("_g"))
        .groupBy("request_id", "settlement_date", "settlement_period", "has_fuel")
        .agg(F.sum("_g").alias("total_mw"), F.sum(F.when(F.col("_wind"), F.col("_g"))).alias("wind_mw"))
    )


def typed_sums(sums: DataFrame, *carry: str) -> DataFrame:
    """:func:`call_sums`, or other sums ``carry`` by raw keys, with typed keys.  Rows staging would drop (no date,
    period or fuel) are dropped the same way, and a malformed key fails the job."""
    parsed = sums.withColumn("_pn", tx.number("settlement_period"))
    date, period = tx.feed_date("settlement_date"), tx.period_of_number(F.col("_pn"), F.col("settlement_period"))
    return parsed.where(tx.all_present(date, period)).where("has_fuel").select(
        date.alias("date"), period.alias("settlement_period"), *(carry or ("request_id", "total_mw", "wind_mw")))


def totals_of_sums(sums: DataFrame) -> DataFrame:
    """:func:`generation_totals` from typed sums of any number of calls."""
    return sums.groupBy(*KEY).agg(
        F.sum("total_mw").alias("total_generation_mw"),
        F.coalesce(F.sum("wind_mw"), F.lit(0.0)).alias("wind_generation_mw"),
    )


def generation_totals_landed(fuel_records: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """:func:`generation_totals` computed straight from landed readings.

    Readings are summed per call first.  Only then are calls that do not
    count dropped (a join of two small sides), the key texts typed once per
    distinct text, and the sums re-aggregated by the typed key.
    """
    from gridspread.params import FEED_FUEL
    from gridspread.sources.feeds import counting_calls

    sums = call_sums(fuel_records)
    if calls is not None:
        # one row per counting call, so an inner join keeps exactly the
        # rows a semi join would, and the optimizer keeps it above the
        # aggregate instead of pushing it down to the raw readings
        ids = counting_calls(calls.where(F.col("feed") == FEED_FUEL)).select("request_id")
        sums = sums.join(ids, "request_id", "inner")
    return totals_of_sums(typed_sums(sums))


def share_of_totals(totals: DataFrame) -> DataFrame:
    """``wind_pct`` per period as a ratio of its totals, not clamped."""
    return totals.select(
        *KEY, safe_percent(F.col("wind_generation_mw"), F.col("total_generation_mw")).alias("wind_pct"))


def wind_share_landed(fuel_records: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """:func:`wind_share` from landed readings, keeping counting calls only
    when the call log is given."""
    return share_of_totals(generation_totals_landed(fuel_records, calls))
