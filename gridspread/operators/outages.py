"""Reporting units that fall silent while prices are negative."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspread.functions.periods import period_start

MINUTE = 60_000_000
DAY = 1440 * MINUTE


def reading_breaks(readings: DataFrame, minutes: int = 30) -> DataFrame:
    """Times of more than ``minutes`` between two readings of a unit.

    ``readings`` has bm_unit and start_time.  Breaks within a day are found day
    by day, so that a unit with most of the readings is spread over tasks; those
    between days follow from each day's first and last reading.
    """
    times = readings.select("bm_unit", "start_time").distinct().withColumn("day", F.floor(F.unix_micros("start_time") / DAY))
    within = times.select("bm_unit", F.lag("start_time").over(Window.partitionBy("bm_unit", "day").orderBy("start_time")).alias("break_start"),
                          F.col("start_time").alias("break_end"))
    days = times.groupBy("bm_unit", "day").agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    between = days.select("bm_unit", F.lag("last").over(Window.partitionBy("bm_unit").orderBy("day")).alias("break_start"),
                          F.col("first").alias("break_end"))
    long = F.unix_micros("break_end") - F.unix_micros("break_start") > minutes * MINUTE
    return within.unionByName(between).where(long)


def _days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.floor(F.unix_micros(start) / DAY), F.floor(F.unix_micros(end) / DAY)))


def outage_overlap(readings: DataFrame, spells: DataFrame) -> DataFrame:
    """Breaks in units' readings and the negative-price spells that they share
    more than an instant with, and for how many minutes.

    Both sides are cut into days and joined by day; a pair is kept on the day
    its shared time starts, so that it appears once.
    """
    breaks = reading_breaks(readings).withColumn("day", _days(F.col("break_start"), F.col("break_end")))
    end = F.timestamp_micros(F.unix_micros(period_start(F.col("last_date"), F.col("last_period"))) + 30 * MINUTE)
    timed = spells.select("first_date", "first_period", period_start(F.col("first_date"), F.col("first_period")).alias("from"), end.alias("to"))
    timed = timed.withColumn("day", _days(F.col("from"), F.col("to")))
    shared = F.greatest("from", "break_start")
    micros = F.unix_micros(F.least("to", "break_end")) - F.unix_micros(shared)
    return breaks.join(timed, "day").where((micros > 0) & (F.floor(F.unix_micros(shared) / DAY) == F.col("day"))).select(
        "bm_unit", "break_start", "break_end", "first_date", "first_period", (micros / MINUTE).alias("overlap_minutes"))
