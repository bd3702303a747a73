"""Text-to-value coercions for landed feed records and quote files.

Landed records carry every field as text.  These column expressions turn
that text into typed values with one consistent rule set:

* A *number text* is, after trimming spaces, an optionally signed decimal
  with an optional exponent, or ``Infinity``.  Anything else (``NaN``,
  ``n/a``, ``12d``, ``-``, blanks) is treated as missing.  Spark's own
  cast would accept ``NaN`` and ``12d``, so the pattern is checked first.
* A *settlement period* is a number text holding a whole number
  (``7.0`` is 7).  A fractional period is a data error and fails the job.
* A *feed date* is the ``YYYY-MM-DD`` a value is or begins with; any other
  non-null form fails the job.

All of them are built-in expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"
# Plain decimals, the common case, match this cheaper pattern first; it
# accepts a subset of NUMBER_PATTERN, so results do not change.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Whole numbers that surely fit a settlement period.
PLAIN_PERIOD = r"^[+-]?[0-9]{1,9}(\.0*)?$"
ISO_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a number text; null for null input."""
    t = F.trim(_col(c))
    return t.rlike(PLAIN_DECIMAL) | t.rlike(NUMBER_PATTERN)


def number(c: Column | str) -> Column:
    """Number text to double; junk and null give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL) | t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def strip_commas(c: Column | str) -> Column:
    """Removes every comma (thousands separators in gas quotes)."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def period(c: Column | str, label: str = "settlement_period") -> Column:
    """Whole-number text to a settlement period.

    Junk gives null; a fractional value raises an error naming the value.
    """
    return period_of_number(number(c), _col(c), label)


def period_of_number(x: Column, text: Column, label: str = "settlement_period") -> Column:
    """:func:`period` from an already parsed number ``x`` of ``text``.

    Parse once into a column and pass it here, so the regular expressions
    run once per row and the expression stays small.
    """
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return (
        F.when(~finite, F.lit(None).cast("int"))
        .when(x == F.floor(x), x.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"fractional {label}: "), text)).cast("int"))
    )


def all_present(*typed: Column) -> Column:
    """A filter for rows in which all typed values are there.

    It evaluates every value, so malformed text fails the query even if a
    report never reads the column, or if another key of the row is junk.
    Spark would move a filter of plain expressions below joins, where rows
    that the join drops, such as those of superseded calls, would fail too;
    the partition's number, which is known only there, keeps it in its place.
    """
    present = F.array(*[t.isNotNull() for t in typed])
    return F.when(F.spark_partition_id() >= 0, ~F.array_contains(present, F.lit(False)))


def period_is_usable(c: Column | str) -> Column:
    """True when :func:`period` gives a non-null value or fails; used to drop
    rows without consuming the error branch in a filter."""
    x = number(c)
    full = F.coalesce(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        & (F.abs(x) < F.lit(2147483648.0)),
        F.lit(False),
    )
    return F.when(F.trim(_col(c)).rlike(PLAIN_PERIOD), F.lit(True)).otherwise(full)


def feed_date(c: Column | str, label: str = "settlement_date") -> Column:
    """The ``YYYY-MM-DD`` a feed value is or begins with, without zone shift.

    Null stays null; any other non-null form raises an error naming it.
    """
    c = _col(c)
    prefix = F.regexp_extract(c, ISO_DATE_PREFIX, 1)
    # the strict pattern has already fixed the layout; the cast only checks
    # the calendar (2024-02-30 is null) and is far cheaper than a formatter
    parsed = prefix.try_cast("date")
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparseable {label}: "), c)).cast("date"))
    )


def quote_date(c: Column | str) -> Column:
    """Quote-file date: ``M/d/yyyy`` (two-digit forms included) or ISO.

    Null or empty gives null; any other text raises an error naming it.
    """
    t = F.trim(_col(c))
    parsed = (
        F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit("unparseable quote date: "), t)).cast("date"))
    )


def csv_fields(line: Column | str) -> Column:
    """Splits one CSV line into unquoted fields.

    Commas inside double quotes do not split; surrounding quotes are removed
    and doubled quotes inside a quoted field become one.
    """
    parts = F.split(_col(line), r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(
        parts,
        lambda p: F.when(
            F.trim(p).rlike(r'^".*"$'),
            F.replace(F.regexp_extract(F.trim(p), r'^"(.*)"$', 1), F.lit('""'), F.lit('"')),
        ).otherwise(p),
    )


def header_names(line: Column | str) -> Column:
    """Header fields of a CSV file with the byte-order mark and padding removed."""
    cleaned = F.regexp_replace(_col(line), r"^\x{FEFF}", "")
    return F.transform(csv_fields(cleaned), lambda h: F.trim(h))
