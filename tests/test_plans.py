"""Plan properties of every batch query: no row-at-a-time or Arrow Python
evaluation, no cartesian product or nested-loop join, and scans that read only
the columns a query uses.  Iterative queries are checked on the plan they
return, which reads their last written state, so its size does not depend on
the number of rounds."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from graphmat.operators import degree, partition
from graphmat.plans import queries
from tests.conftest import data_dir

STREAMING = {
    "streaming_degree_distribution",
    "streaming_out_degree_upsert",
    "streaming_mean_per_key",
    "hourly_arc_counts_with_lateness",
    "streaming_employee_join",
    "incremental_matrix_product",
    "streaming_edge_ingest",
}
BATCH = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in STREAMING
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation_or_cartesian_product(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_degree_scan_reads_two_columns_and_pushes_the_null_filter(spark):
    plan = plan_text(queries.out_degree(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "IsNotNull(dst)" in plan


def test_search_plan_does_not_grow_with_rounds(spark):
    adj = spark.read.parquet(f"{data_dir('sf0.001')}/adjacency.parquet")
    edges = degree.adjacency_edges(adj)
    seeds = partition.first_k_seeds(adj, 10).select("id")
    short = plan_text(partition.nearest_seed_search(edges, seeds, 1))
    long = plan_text(partition.nearest_seed_search(edges, seeds, 8))
    assert long.count("Scan") == short.count("Scan") == 1
