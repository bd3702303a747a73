"""Lenient casts of the legacy row store, as Spark column expressions.

The legacy tables were typed by a store that casts text by its longest
numeric prefix: ``'12.7'`` as an integer is 12, ``'12abc'`` is 12,
``'1,234.5'`` is 1 and ``'abc'`` is 0.  Dates are converted to the UTC date
of the instant they describe.  Null always stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PREFIX = r"^ *([+-]?[0-9]+)"
DOUBLE_PREFIX = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
LEGACY_DATE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?"
    r"(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$"
)


def legacy_int(c: Column) -> Column:
    """Longest signed-integer prefix after leading spaces, else 0."""
    digits = F.regexp_extract(c, INT_PREFIX, 1)
    value = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("long"))
    return F.when(c.isNotNull(), value.try_cast("int"))


def legacy_double(c: Column) -> Column:
    """Longest signed-decimal prefix after leading spaces, else 0.0."""
    text = F.regexp_extract(c, DOUBLE_PREFIX, 1)
    value = F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("double"))
    return F.when(c.isNotNull(), value)


def legacy_date(c: Column) -> Column:
    """UTC date of an ISO date or date-time with optional offset; else null."""
    day = F.try_to_date(F.regexp_extract(c, LEGACY_DATE, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(c, LEGACY_DATE, 2)
    mm = F.regexp_extract(c, LEGACY_DATE, 3)
    sign = F.regexp_extract(c, LEGACY_DATE, 6)
    oh = F.regexp_extract(c, LEGACY_DATE, 7)
    om = F.regexp_extract(c, LEGACY_DATE, 8)
    minutes = F.when(hh == "", F.lit(0)).otherwise(hh.cast("int") * 60 + mm.cast("int"))
    offset = F.when(sign == "", F.lit(0)).otherwise(
        (oh.cast("int") * 60 + om.cast("int")) * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    )
    shift = F.floor((minutes - offset) / F.lit(1440)).cast("int")
    return F.when(c.rlike(LEGACY_DATE) & day.isNotNull(), F.date_add(day, shift))


def leading_number_state(c: Column) -> Column:
    """Classifies a legacy measure text: ``null``, ``zero`` (no leading
    number), ``truncated`` (a number followed by other characters) or
    ``exact`` (a number, spaces around allowed)."""
    prefix = F.regexp_extract(c, DOUBLE_PREFIX, 0)
    rest = F.rtrim(F.substring(c, F.length(prefix) + 1, 1 << 30))
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(prefix == "", F.lit("zero"))
        .when(rest != "", F.lit("truncated"))
        .otherwise(F.lit("exact"))
    )
