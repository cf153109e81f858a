"""Column expressions shared by the text parsers."""

from graphmat.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_value,
    field,
    fields_of,
    int32_value,
    int64_value,
    strip_one_cr,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "decimal_value",
    "field",
    "fields_of",
    "int32_value",
    "int64_value",
    "strip_one_cr",
]
