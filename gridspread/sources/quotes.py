"""Gas and carbon quote files, landed as one row per CSV line.

Each ``source_file`` is one exported CSV file: line 1 is its header, the
rest are quotes.  Headers differ between files (column order, padding, a
byte-order mark, which carbon price column is present), so every file's
header is resolved first and then applied to its lines with a join on
``source_file``.  The daily price is the mean over every quote of that day
across all files, overlaps and repeats counted each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspread.functions import text as tx
from gridspread.params import CARBON_PRICE_HEADERS, PER_MWH_HEADER


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "source_file", tx.header_names("line").alias("header")
    )


def _position(header, name: str):
    """1-based position of ``name`` in the header, or null."""
    return F.nullif(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")


def resolve_price_column(carbon_lines: DataFrame) -> DataFrame:
    """Per carbon file: the header its prices are read from and whether it
    is a per-MWh column.  ``price_column`` is null for a file with none."""
    chosen = _price_column()
    return _headers(carbon_lines).select(
        "source_file", chosen.alias("price_column"),
        (chosen == F.lit(PER_MWH_HEADER)).alias("per_mwh"),
    )


def _price_column():
    """The first known price header that a file has."""
    return F.coalesce(*[
        F.when(F.array_contains("header", name), F.lit(name)) for name in CARBON_PRICE_HEADERS
    ])


def fail_on_unresolved_headers(resolved: DataFrame) -> None:
    bad = resolved.where(F.col("price_column").isNull()).orderBy("source_file").take(1)
    if bad:
        raise RuntimeError(f"carbon file {bad[0].source_file} has no recognised price column")


def warn_per_mwh(resolved: DataFrame) -> list[str]:
    """Names the files whose carbon prices are per MWh, not per tonne."""
    import warnings
    files = [r.source_file for r in resolved.where("per_mwh").select("source_file").collect()]
    if files:
        warnings.warn(
            "carbon prices read from a per-MWh column and used as per tonne: " + ", ".join(files)
        )
    return files


def _quotes(lines: DataFrame, file_columns: DataFrame) -> DataFrame:
    """Typed (date, price text) of every quote line.

    ``file_columns`` has one row per file (its header positions), which
    Spark broadcasts while it is small.
    """
    body = lines.where(F.col("line_no") > 1).join(file_columns, "source_file")
    split = body.select("date_pos", "price_pos", tx.csv_fields("line").alias("_f"))
    date_text = F.trim(F.get(F.col("_f"), F.col("date_pos") - 1))
    price_text = F.get(F.col("_f"), F.col("price_pos") - 1)
    return (
        split.select(date_text.alias("date_text"), price_text.alias("price_text"))
        .where(F.col("date_text").isNotNull() & (F.col("date_text") != ""))
        .select(tx.quote_date("date_text").alias("date"), "price_text")
    )


def gas_quotes(gas_lines: DataFrame) -> DataFrame:
    """(date, price) of every gas quote line; commas stripped."""
    cols = _headers(gas_lines).select(
        "source_file", _position("header", "Date").alias("date_pos"),
        _position("header", "Price").alias("price_pos"),
    )
    q = _quotes(gas_lines, cols)
    return q.select("date", tx.number(tx.strip_commas("price_text")).alias("price"))


def carbon_quotes(carbon_lines: DataFrame) -> DataFrame:
    """(date, price) of every carbon quote line from each file's resolved
    price column; commas are kept, so a value with a comma is null."""
    cols = _headers(carbon_lines).select(
        "source_file", _position("header", "Date").alias("date_pos"),
        F.nullif(F.array_position("header", _price_column()), F.lit(0)).cast("int").alias("price_pos"),
    )
    q = _quotes(carbon_lines, cols)
    return q.select("date", tx.number("price_text").alias("price"))


def daily_mean(quotes: DataFrame, name: str) -> DataFrame:
    """Mean quote per day, nulls skipped; an all-null day stays, as null."""
    return quotes.groupBy("date").agg(F.avg("price").alias(name))


def load_gas_csv(gas_lines: DataFrame) -> DataFrame:
    """``(date, gas_p_per_therm)``: one mean gas price per quoted day."""
    return daily_mean(gas_quotes(gas_lines), "gas_p_per_therm")


def load_carbon_csv(carbon_lines: DataFrame) -> DataFrame:
    """``(date, carbon_eur_per_tco2)``: one mean carbon price per quoted day."""
    return daily_mean(carbon_quotes(carbon_lines), "carbon_eur_per_tco2")


def price_column_counts(daily: DataFrame, column: str) -> DataFrame:
    """``days`` and ``priced_days`` of a loaded daily price column."""
    return daily.agg(
        F.count(F.lit(1)).alias("days"), F.count(column).alias("priced_days"),
    )


def check_price_column(daily: DataFrame, column: str, label: str) -> None:
    """Fails when a loaded price column holds no value (an empty file too)."""
    r = price_column_counts(daily, column).first()
    if r.priced_days == 0:
        raise RuntimeError(f"{label} price column has no usable value ({r.days} days loaded)")
