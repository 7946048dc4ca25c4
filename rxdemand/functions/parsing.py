"""Parsing raw request text: numbers, ISO dates and trimmed labels.

Request fields arrive as text.  A number is a trimmed decimal with optional
sign, point and exponent; anything else (``abc``, ``n/a``, ``inf``, an empty
string) does not parse.  A date is ``yyyy-mm-dd``, optionally followed by a
time, and must exist on the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxdemand.functions.domain import col

# A decimal number: optional sign, digits with an optional point (or a leading point), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An ISO calendar date, optionally followed by a clock time.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


def trimmed(c: Column | str) -> Column:
    """The text without white space at either end."""
    return F.btrim(col(c), F.lit(" \t\n\r\f\v"))


def blank(c: Column | str) -> Column:
    """True when the text is null or empty after trimming."""
    t = trimmed(c)
    return t.isNull() | (t == F.lit(""))


def parse_decimal(c: Column | str) -> Column:
    """The number in trimmed text, or null when it is not a decimal number.

    Overflowing exponents such as ``1e999`` give an infinity; callers decide
    what an infinity means.
    """
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_infinite(c: Column) -> Column:
    return c.isin(float("inf"), float("-inf"))


def number_or_default(c: Column | str, default: float, infinity_value: float | None = 0.0) -> Column:
    """Parsed number, ``default`` when absent or unparsable, ``infinity_value`` for infinities."""
    v = parse_decimal(c)
    finite = F.when(is_infinite(v), F.lit(infinity_value)).otherwise(v) if infinity_value is not None else v
    return F.coalesce(finite, F.lit(float(default)))


def parse_iso_date(c: Column | str) -> Column:
    """The calendar date of ISO text (time part allowed), null when not a valid date."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def present(c: Column | str) -> Column:
    """True when the text field carries a value (not null and not empty after trimming)."""
    return ~blank(c)
