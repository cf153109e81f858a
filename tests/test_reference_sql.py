"""Every query that has reference SQL returns the same rows as the SQL.

Both run over the whole stored tables: the clean sf0.01 set and the odd set
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from graphmat.plans import queries
from graphmat.plans.sql import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_dir

SQL = reference_sql()
ORDERED = {"sort_by_key"}


def duck(scale: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, scale):
    con = duck(scale)
    expected = con.execute(SQL[name]).fetchall()
    df = getattr(queries, name)(spark, data_dir(scale))
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
