"""Traversal and sketch queries against brute-force versions in plain Python.

The brute-force versions read the same stored tables with DuckDB and compute
the answer with dictionaries, union-find and NumPy."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from graphmat.plans import queries
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def arc_rows(scale: str):
    return duckdb.sql(f"SELECT src, dst FROM read_parquet('{data_dir(scale)}/arcs.parquet')").fetchall()


def edges(scale: str):
    return [(s, d) for s, d in arc_rows(scale) if d is not None]


def _out_degrees(scale: str) -> dict[int, int]:
    deg: dict[int, int] = defaultdict(int)
    for s, _ in edges(scale):
        deg[s] += 1
    return deg


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_sources(spark, scale):
    exact = len({s for s, _ in arc_rows(scale)})
    (row,) = queries.approx_distinct_sources(spark, data_dir(scale)).collect()
    assert abs(row["sources"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_out_degree_quantiles(spark, scale):
    degrees = sorted(_out_degrees(scale).values())
    s = len(degrees)

    def exact(p):
        p = min(max(p, 0.0), 1.0)
        return degrees[max(1, math.ceil(p * s)) - 1]

    rows = queries.approx_out_degree_quantiles(spark, data_dir(scale)).collect()
    assert sorted(r["q"] for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert exact(r["q"] - 0.01) <= r["degree"] <= exact(r["q"] + 0.01)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_heavy_sources(spark, scale):
    deg = _out_degrees(scale)
    total = sum(deg.values())
    got = {r["src"]: r["edges"] for r in queries.approx_heavy_sources(spark, data_dir(scale)).collect()}
    for v, d in deg.items():
        if d >= 0.01 * total:
            assert v in got
        if d < 0.005 * total:
            assert v not in got
    for v, est in got.items():
        assert abs(est - deg[v]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_neighbours_per_source(spark, scale):
    nbrs = defaultdict(set)
    for s, d in edges(scale):
        nbrs[s].add(d)
    got = {r["id"]: r["neighbours"] for r in queries.approx_distinct_neighbours_per_source(spark, data_dir(scale)).collect()}
    assert set(got) == set(nbrs)
    for v, ns in nbrs.items():
        assert abs(got[v] - len(ns)) <= 0.05 * len(ns)
