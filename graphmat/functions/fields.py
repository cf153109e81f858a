"""Strict field validation for comma-separated text lines.

All checks are built-in Spark expressions (regular expressions and ``try_cast``)
so they stay inside whole-stage code generation; no Python runs per row.

Grammar of a field:

* integer: an optional ``+`` or ``-`` and one or more ASCII digits, nothing else
  (no spaces, no byte-order mark), within the range of the target type;
* decimal: an optional sign, digits with an optional fraction (``3``, ``-4.5``,
  ``.5``, ``2.``), an optional exponent, or ``NaN``, or an optionally signed
  ``Infinity``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are Java regular expressions; "\z" is the absolute end of the text,
# unlike "$", which would also match before a final line terminator.
# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optionally signed digits with optional fraction and exponent, NaN, or signed Infinity.
DECIMAL_PATTERN = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def strip_one_cr(line: Column) -> Column:
    """Drop a single trailing carriage return, if present."""
    return F.regexp_replace(line, "\r\\z", "")


def fields_of(line: Column) -> Column:
    """Split at every comma, keeping empty fields (including trailing ones)."""
    return F.split(strip_one_cr(line), ",", -1)


def field(fields: Column, position: int) -> Column:
    """1-based field access; NULL when the line has fewer fields."""
    return F.get(fields, position - 1)


def _integer(text: Column, spark_type: str) -> Column:
    # try_cast yields NULL on overflow, so the range check comes for free;
    # the pattern rejects what a cast would otherwise tolerate (spaces, dots).
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(spark_type))


def int64_value(text: Column) -> Column:
    """The field as a 64-bit integer, or NULL when it is not a valid integer."""
    return _integer(text, "bigint")


def int32_value(text: Column) -> Column:
    """The field as a 32-bit integer, or NULL when it is not a valid integer."""
    return _integer(text, "int")


def decimal_value(text: Column) -> Column:
    """The field as a double, or NULL when it is not a valid decimal."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
