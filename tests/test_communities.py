"""Strong components, core numbers and communities against plain versions, on made graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from graphmat.operators import strong_components
from graphmat.operators.strong_components import strongly_connected_components


def made_graph(n: int, m: int) -> list[tuple]:
    rng = random.Random(m)
    return [(rng.randrange(n), rng.choice([None, *range(n), *range(n)])) for _ in range(m)]


def frame(spark, edges: list[tuple]):
    return spark.createDataFrame(edges, "src long, dst long")


def vertices(edges: list[tuple]) -> set[int]:
    return {v for edge in edges for v in edge if v is not None}


def neighbours(edges: list[tuple]) -> dict[int, set[int]]:
    near = {v: set() for v in vertices(edges)}
    for a, b in edges:
        if b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def plain_components(edges: list[tuple]) -> dict[int, int]:
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)

    def reach(start: int) -> set[int]:
        seen, todo = {start}, [start]
        while todo:
            for v in out[todo.pop()] - seen - {None}:
                seen.add(v)
                todo.append(v)
        return seen

    reached = {v: reach(v) for v in vertices(edges)}
    return {v: min(w for w in reached[v] if v in reached[w]) for v in reached}


def test_strong_components(spark):
    # Two random parts, two rings joined by a path, a ring with a tail, loops and a lone vertex, in one graph.
    part = [(a + 100, None if b is None else b + 100) for a, b in made_graph(60, 130)]
    ring = [(200 + i, 200 + (i + 1) % 30) for i in range(30)]
    far = [(300 + i, 300 + (i + 1) % 30) for i in range(30)]
    bridge = [(205, 250), (250, 251), (251, 305)]
    tail = [(400, 401), (401, 400), (401, 402), (402, 403), (500, 500), (501, None)]
    edges = made_graph(40, 70) + part + ring + far + bridge + tail
    assert dict(map(tuple, strongly_connected_components(frame(spark, edges)).collect())) == plain_components(edges)


def test_dense_core_shrinks_to_its_strongest_vertex(spark, monkeypatch):
    coloured = []
    monkeypatch.setattr(strong_components, "_coloured", lambda links, colour=strong_components._coloured: coloured.append(links.count()) or colour(links))
    # Vertex 0 links to all others, which form a thicket; the rings beside it stay for the later steps.
    thicket = [(0, i) for i in range(1, 200)] + [(i, i * k % 200) for i in range(1, 200) for k in (3, 7, 9)] + [(i, 0) for i in range(1, 200)]
    rings = [(300 + i, 300 + (i + k) % 20) for i in range(20) for k in (1, 2)]
    edges = thicket + rings + [(5, 300), (310, 400)]
    assert dict(map(tuple, strongly_connected_components(frame(spark, edges)).collect())) == plain_components(edges)
    assert coloured == [40]


def test_long_chain_and_long_ring(spark):
    chain = spark.range(5000).selectExpr("id AS src", "id + 1 AS dst")
    ring = spark.range(5000).selectExpr("10000 + id AS src", "10000 + (id + 1) % 5000 AS dst")
    found = dict(map(tuple, strongly_connected_components(chain.union(ring)).collect()))
    assert found == {i: i for i in range(5001)} | {10000 + i: 10000 for i in range(5000)}
