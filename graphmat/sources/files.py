"""Delimited text files as typed DataFrames, for jobs whose input is text.

``text_lines`` reads files (local, HDFS, object stores; one file, a folder or
a pattern) as one row per line.  A line's ``position`` is a sortable struct of
(file path, split start, row id): rows of one split are produced in order, so
ordering by ``position`` is file order without numbering lines in one task.

The typed readers apply the strict line grammar of :mod:`graphmat.sources.text`.
A malformed line either fails the job, naming the file and the line (the
default), or, when a ``quarantine`` location is given, is written there as it
was read while the good lines proceed.  Nothing is dropped silently.  The check
is a filter, so it runs even when a later projection prunes the columns the
line was bad in.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphmat.functions.fields import decimal_value, fields_of, int32_value, int64_value, strip_one_cr
from graphmat.sources import text


def text_lines(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """(file_name, position, kind, line): every line of the text files at ``path``."""
    meta = F.col("_metadata")
    return spark.read.text(path).select(
        meta["file_path"].alias("file_name"),
        F.struct(
            meta["file_path"].alias("file"),
            meta["file_block_start"].alias("split"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("position"),
        F.lit(kind).cast("string").alias("kind"),
        F.col("value").alias("line"),
    )


def _valid_lines(
    lines: DataFrame, valid: Column, quarantine: str | None, parts: Column | None = None
) -> DataFrame:
    """(position, _p): the fields of the lines for which ``valid`` holds; the
    other lines fail the job or go to ``quarantine``.

    The grammar is checked once, in a filter; the typed columns are then plain
    casts of fields already known to be well formed."""
    if quarantine is not None:
        lines.filter(~valid).select("file_name", F.col("position.row").alias("row"), "kind", "line").write.mode(
            "errorifexists"
        ).parquet(quarantine)
        good = lines.filter(valid)
    else:
        message = F.concat(
            F.lit("malformed line in "), F.col("file_name"), F.lit(" at row "), F.col("position.row").cast("string")
        )
        good = lines.filter(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))
    return good.select("position", (fields_of(F.col("line")) if parts is None else parts).alias("_p"))


def _grammar(kind: str) -> Column:
    return text.line_is_valid(F.lit(kind), F.col("line"))


def _part(k: int) -> Column:
    return F.get(F.col("_p"), k)


def read_edge_file(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """(src, dst) from ``src,dst`` lines; fields after the second are ignored."""
    lines = text_lines(spark, path, "edges")
    return _valid_lines(lines, _grammar("edges"), quarantine).select(
        _part(0).cast("bigint").alias("src"), _part(1).cast("bigint").alias("dst")
    )


def read_adjacency_file(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """(id, adjacent, position) from ``id,n1,n2,...`` lines, in file order by ``position``.

    A vertex may have no neighbours ("4" or "4,"); repeated neighbours are kept."""
    lines = text_lines(spark, path, "adjacency")
    return _valid_lines(lines, _grammar("adjacency"), quarantine).select(
        _part(0).cast("bigint").alias("id"),
        F.transform(text.adjacency_tail(F.col("_p")), lambda x: x.cast("bigint")).alias("adjacent"),
        "position",
    )


def read_matrix_file(
    spark: SparkSession, path: str, name: str = "M", quarantine: str | None = None
) -> DataFrame:
    """(i, j, v) from ``i,j,v`` coordinate lines of one matrix."""
    kind = "matrix_m" if name == "M" else "matrix_n"
    lines = text_lines(spark, path, kind)
    return _valid_lines(lines, _grammar(kind), quarantine).select(
        _part(0).cast("int").cast("bigint").alias("i"),
        _part(1).cast("int").cast("bigint").alias("j"),
        _part(2).cast("double").alias("v"),
    )


def _typed(value: Column, dtype: T.DataType) -> Column:
    """The field as ``dtype``, or NULL when it does not parse."""
    if isinstance(dtype, T.LongType):
        return int64_value(value)
    if isinstance(dtype, T.IntegerType):
        return int32_value(value)
    if isinstance(dtype, T.DoubleType):
        return decimal_value(value)
    if isinstance(dtype, T.StringType):
        return value
    raise TypeError(f"unsupported field type {dtype.simpleString()}")


def read_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    quarantine: str | None = None,
) -> DataFrame:
    """Positional records: field k of each line is column k of ``schema``.

    There is no quoting and no header; surplus fields are ignored, so a text
    field ends at the first separator.  A line is malformed when it has fewer
    fields than the schema or a numeric field does not parse.  Columns may be
    bigint, int, double or string."""
    lines = text_lines(spark, path)
    parts = F.split(strip_one_cr(F.col("line")), re.escape(sep), -1)
    valid = F.size(parts) >= len(schema.fields)
    for k, f in enumerate(schema.fields):
        if not isinstance(f.dataType, T.StringType):
            valid = valid & _typed(F.get(parts, k), f.dataType).isNotNull()
    good = _valid_lines(lines, F.coalesce(valid, F.lit(False)), quarantine, parts)
    return good.select(
        *[
            (_part(k) if isinstance(f.dataType, T.StringType) else _part(k).cast(f.dataType)).alias(f.name)
            for k, f in enumerate(schema.fields)
        ]
    )
