"""Local clustering against counting every pair of neighbours, on made graphs."""

from __future__ import annotations

import itertools
import random

import pytest

from graphmat.operators.triangles import clustering_coefficients


def plain(edges: list[tuple]) -> set[tuple]:
    near = {v: set() for edge in edges for v in edge if v is not None}
    for a, b in edges:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    out = set()
    for v, around in near.items():
        closed = sum(b in near[a] for a, b in itertools.combinations(around, 2))
        pairs = len(around) * (len(around) - 1) // 2
        out.add((v, len(around), closed, closed / pairs if pairs else None))
    return out


def found(spark, edges: list[tuple]) -> set[tuple]:
    rows = clustering_coefficients(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({row[0] for row in rows})
    return set(map(tuple, rows))


@pytest.mark.parametrize("n, m", [(12, 40), (60, 500)])
def test_random_graphs(spark, n, m):
    rng = random.Random(m)
    edges = [(rng.randrange(n), rng.choice([None, *range(n), *range(n)])) for _ in range(m)]
    assert found(spark, edges) == plain(edges)


def test_hub_with_a_ring_around_it(spark):
    ring = [(i, i % 800 + 1) for i in range(1, 801)]
    edges = ring + [(0, i) for i in range(1, 801)] + [(5, 0), (7, 7), (900, None), (901, 901)]
    assert found(spark, edges) == plain(edges)


def test_no_edges(spark):
    assert found(spark, []) == set()
