"""Declared schemas of the stored tables and a reader that never infers.

Reading with a declared schema keeps a job's input contract explicit: a column
that changes type upstream fails at the scan instead of flowing on silently, and
Parquet only decodes the columns a plan actually uses (column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Directed edge list: one row per delivered arc.
    "arcs": _schema(("src", _L), ("dst", _L), ("added_at", _TS), ("loaded_at", _TS)),
    # Ragged adjacency lines, in file order by line_no.
    "adjacency": _schema(("line_no", _L), ("id", _L), ("adjacent", T.ArrayType(_L, True))),
    # Two sparse matrices, M and N, as coordinate triples.
    "matrix_entries": _schema(("matrix", _S), ("i", _L), ("j", _L), ("v", _D)),
    "employees": _schema(("emp_id", _L), ("name", _S), ("dno", _I), ("address", _S)),
    "departments": _schema(("dno", _I), ("name", _S)),
    "measures": _schema(("key", _I), ("value", _D), ("recorded_at", _TS)),
    # Raw text input, one row per line, tagged with the format of its file.
    "raw_lines": _schema(("file_name", _S), ("line_no", _L), ("kind", _S), ("line", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
