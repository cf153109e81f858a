"""Sinks: headerless delimited text and typed intermediate stages.

Text output follows the classic MapReduce text format: one line per row, fields
joined by a separator, no header.  Writers refuse to overwrite an existing
output (Spark's ``errorifexists`` mode), so a rerun can never silently replace a
previous result.

A stage is a typed intermediate table (Parquet) at a caller-given location; it
keeps exact types and nulls, and doubles come back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(c: Column, dtype: T.DataType) -> Column:
    # Spark renders doubles the way Java does ("1.0E10"); keep that, it parses
    # back exactly.  Integers render without padding or grouping.
    return c.cast("string")


def render_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One string column ``value``: the row's fields, in column order, joined by ``sep``.

    NULL fields render as empty text."""
    cols = [F.coalesce(_as_text(F.col(f.name), f.dataType), F.lit("")) for f in df.schema.fields]
    return df.select(F.concat_ws(sep, *cols).alias("value"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as headerless text files at ``path``.

    Fails if ``path`` already exists."""
    lines.write.mode("errorifexists").text(path)


def write_records(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Render each row as a delimited line and write the lines to ``path``."""
    write_lines(render_lines(df, sep), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files back as one ``value`` row per line."""
    return spark.read.text(path)


def save_stage(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a typed stage at ``path`` and return the table read back.

    The returned DataFrame scans ``path``; keep the location for as long as the
    rows are used."""
    df.write.mode(mode).parquet(path)
    return read_stage(df.sparkSession, path, df.schema)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in ascending order of ``keys`` (a range-partitioned global sort),
    for writers whose output must come out sorted; order within a key is unspecified."""
    return df.orderBy(*keys)
