"""Properties on random small inputs: the degree law, the product against
NumPy, the nearest-seed search against a plain breadth-first search, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter, deque

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from graphmat.operators import degree, matrix, partition
from tests.compare import assert_same_rows

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=40)


@SETTINGS
@given(edges=edge_lists, parts=st.integers(1, 5))
def test_degree_law_and_partition_count(spark, edges, parts):
    df = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(parts)
    dist = {r["degree"]: r["n"] for r in degree.degree_distribution(df).collect()}
    assert sum(d * n for d, n in dist.items()) == len(edges)
    assert dist == dict(Counter(Counter(s for s, _ in edges).values()))


cells = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(-3, 3).map(float)), min_size=0, max_size=20
)


@SETTINGS
@given(m=cells, n=cells, parts=st.integers(1, 4))
def test_matmul_agrees_with_numpy(spark, m, n, parts):
    schema = "i bigint, j bigint, v double"
    got = matrix.matmul(
        spark.createDataFrame(m, schema).repartition(parts), spark.createDataFrame(n, schema)
    ).collect()
    a, b = np.zeros((6, 6)), np.zeros((6, 6))
    has_a, has_b = np.zeros((6, 6), bool), np.zeros((6, 6), bool)
    for i, j, v in m:
        a[i, j] += v
        has_a[i, j] = True
    for i, j, v in n:
        b[i, j] += v
        has_b[i, j] = True
    product = a @ b
    meets = (has_a.astype(int) @ has_b.astype(int)) > 0  # a cell exists when any pair meets
    expected = [(i, j, product[i, j]) for i in range(6) for j in range(6) if meets[i, j]]
    assert_same_rows([tuple(r) for r in got], expected)


def plain_search(edges, seeds, max_depth):
    """Breadth-first search from all seeds at once; ties go to the smallest seed."""
    out = {}
    for s in sorted(set(seeds)):
        dist = {s: 0}
        queue = deque([s])
        while queue:
            u = queue.popleft()
            if dist[u] == max_depth:
                continue
            for a, b in edges:
                if a == u and b not in dist:
                    dist[b] = dist[u] + 1
                    queue.append(b)
        for v, d in dist.items():
            if v not in out or d < out[v][1]:
                out[v] = (s, d)
    return [(v, c, d) for v, (c, d) in out.items()]


@SETTINGS
@given(
    edges=edge_lists,
    seeds=st.lists(st.integers(0, 12), min_size=1, max_size=4),
    max_depth=st.integers(0, 4),
    parts=st.integers(1, 4),
)
def test_nearest_seed_search_agrees_with_plain_search(spark, edges, seeds, max_depth, parts):
    df = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(parts)
    seed_df = spark.createDataFrame([(s,) for s in seeds], "id bigint")
    got = partition.nearest_seed_search(df, seed_df, max_depth).select("id", "centroid", "depth").collect()
    assert_same_rows([tuple(r) for r in got], plain_search(edges, seeds, max_depth))
