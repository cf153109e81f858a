"""Strict parsers for comma-separated text lines.

Each parser takes a DataFrame of raw lines (``file_name``, ``line_no``,
``line`` and, for mixed inputs, ``kind``) and returns one row per line with an
``ok`` flag.  Invalid lines stay visible with NULL fields instead of being
dropped or failing the job, so callers can route them to a quarantine table
while the good lines of the same files proceed.

Text is split literally at every comma: there is no quoting and no header, and
surplus fields are ignored, so an employee address ends at its first comma.
One trailing carriage return is removed before splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmat.functions.fields import (
    decimal_value,
    field,
    fields_of,
    int32_value,
    int64_value,
)

# The formats a raw line can have, by the "kind" tag of its file.
KINDS = ("edges", "adjacency", "matrix_m", "matrix_n", "employees", "departments", "pairs")


def _nullify(ok: Column, value: Column) -> Column:
    return F.when(ok, value)


def adjacency_tail(parts: Column) -> Column:
    """Neighbour fields: every field after the first, ignoring one empty last field."""
    n = F.size(parts)
    drop_last = (n >= 2) & (F.element_at(parts, -1) == F.lit(""))
    return F.when(n <= 1, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 2, F.when(drop_last, n - 2).otherwise(n - 1))
    )


def _edges_cols(parts: Column) -> tuple[Column, Column, Column]:
    src, dst = int64_value(field(parts, 1)), int64_value(field(parts, 2))
    return src.isNotNull() & dst.isNotNull(), src, dst


def _adjacency_cols(parts: Column) -> tuple[Column, Column, Column]:
    vid = int64_value(field(parts, 1))
    tail = adjacency_tail(parts)
    values = F.transform(tail, lambda x: int64_value(x))
    ok = vid.isNotNull() & F.forall(values, lambda x: x.isNotNull())
    return ok, vid, values


def _matrix_cols(parts: Column) -> tuple[Column, Column, Column, Column]:
    i = int32_value(field(parts, 1)).cast("bigint")
    j = int32_value(field(parts, 2)).cast("bigint")
    v = decimal_value(field(parts, 3))
    return i.isNotNull() & j.isNotNull() & v.isNotNull(), i, j, v


def _employees_cols(parts: Column) -> tuple[Column, Column, Column, Column]:
    dno = int32_value(field(parts, 2))
    ok = (F.size(parts) >= 3) & dno.isNotNull()
    return ok, field(parts, 1), dno, field(parts, 3)


def _departments_cols(parts: Column) -> tuple[Column, Column, Column]:
    dno = int32_value(field(parts, 2))
    return dno.isNotNull(), field(parts, 1), dno


def _pairs_cols(parts: Column) -> tuple[Column, Column, Column]:
    key, value = int32_value(field(parts, 1)), decimal_value(field(parts, 2))
    return key.isNotNull() & value.isNotNull(), key, value


def _keys(lines: DataFrame) -> list[str]:
    """The columns that identify a line (file name, line number or position), passed through."""
    return [c for c in ("file_name", "line_no", "position") if c in lines.columns]


def _of_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    if "kind" in lines.columns:
        return lines.filter(F.col("kind").isin(*kinds))
    return lines


def read_edges(lines: DataFrame) -> DataFrame:
    """``src,dst`` lines -> (file_name, line_no, ok, src, dst).

    Fields after the second are ignored, so "5,7,9" is the edge (5, 7)."""
    return (
        _of_kind(lines, "edges")
        .select(*_keys(lines), fields_of(F.col("line")).alias("_p"))
        .select(*_keys(lines), *_with_ok(_edges_cols(F.col("_p")), ["src", "dst"]))
    )


def _with_ok(cols: tuple[Column, ...], names: list[str]) -> list[Column]:
    ok, *values = cols
    ok = F.coalesce(ok, F.lit(False))
    return [ok.alias("ok")] + [_nullify(ok, v).alias(n) for v, n in zip(values, names)]


def read_adjacency(lines: DataFrame) -> DataFrame:
    """``id,n1,n2,...`` lines -> (file_name, line_no, ok, id, adjacent).

    A trailing comma is tolerated ("4," is vertex 4 with no neighbours); any
    other empty or non-integer field makes the line invalid.  Repeated
    neighbours are kept in written order; ``line_no`` keeps file order so that
    seeds can be chosen by position."""
    return (
        _of_kind(lines, "adjacency")
        .select(*_keys(lines), fields_of(F.col("line")).alias("_p"))
        .select(*_keys(lines), *_with_ok(_adjacency_cols(F.col("_p")), ["id", "adjacent"]))
    )


def read_matrix(lines: DataFrame) -> DataFrame:
    """``i,j,v`` lines of both operands -> (file_name, line_no, matrix, ok, i, j, v)."""
    return (
        _of_kind(lines, "matrix_m", "matrix_n")
        .select(
            *_keys(lines),
            F.when(F.col("kind") == "matrix_m", "M").when(F.col("kind") == "matrix_n", "N").alias("matrix"),
            fields_of(F.col("line")).alias("_p"),
        )
        .select(*_keys(lines), "matrix", *_with_ok(_matrix_cols(F.col("_p")), ["i", "j", "v"]))
    )


def read_employees(lines: DataFrame) -> DataFrame:
    """``name,dno,address`` lines -> (file_name, line_no, ok, name, dno, address).

    Names and addresses are kept exactly as written (case, spaces, marks)."""
    return (
        _of_kind(lines, "employees")
        .select(*_keys(lines), fields_of(F.col("line")).alias("_p"))
        .select(
            *_keys(lines), *_with_ok(_employees_cols(F.col("_p")), ["name", "dno", "address"])
        )
    )


def read_departments(lines: DataFrame) -> DataFrame:
    """``name,dno`` lines -> (file_name, line_no, ok, name, dno)."""
    return (
        _of_kind(lines, "departments")
        .select(*_keys(lines), fields_of(F.col("line")).alias("_p"))
        .select(*_keys(lines), *_with_ok(_departments_cols(F.col("_p")), ["name", "dno"]))
    )


def read_pairs(lines: DataFrame) -> DataFrame:
    """``key,value`` lines -> (file_name, line_no, ok, key, value)."""
    return (
        _of_kind(lines, "pairs")
        .select(*_keys(lines), fields_of(F.col("line")).alias("_p"))
        .select(*_keys(lines), *_with_ok(_pairs_cols(F.col("_p")), ["key", "value"]))
    )


_VALIDITY = {
    "edges": _edges_cols,
    "adjacency": _adjacency_cols,
    "matrix_m": _matrix_cols,
    "matrix_n": _matrix_cols,
    "employees": _employees_cols,
    "departments": _departments_cols,
    "pairs": _pairs_cols,
}


def line_is_valid(kind: Column, line: Column) -> Column:
    """Whether the reader for ``kind`` accepts ``line``; unknown kinds are invalid."""
    parts = fields_of(line)
    expr = F.lit(False)
    for name, cols in _VALIDITY.items():
        expr = F.when(kind == name, F.coalesce(cols(parts)[0], F.lit(False))).otherwise(expr)
    return expr


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every raw line that its format's reader rejects, with its columns as stored."""
    return lines.filter(~line_is_valid(F.col("kind"), F.col("line")))


def good_lines(lines: DataFrame) -> DataFrame:
    """The complement of :func:`bad_lines`."""
    return lines.filter(line_is_valid(F.col("kind"), F.col("line")))


def quarantine(lines: DataFrame, location: str) -> DataFrame:
    """Write the bad lines to ``location`` (Parquet, as stored) and return the good ones.

    The good lines are a lazy plan over the input, so the job that consumes
    them proceeds independently of the quarantine write."""
    bad_lines(lines).write.mode("errorifexists").parquet(location)
    return good_lines(lines)
