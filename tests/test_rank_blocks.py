"""Ranks move between blocks as plain numbers, one for each vertex and block that it links to."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from graphmat.operators.rank_blocks import rank_blocks


@pytest.mark.parametrize("hot_share", [0.5, 10])
def test_one_number_for_each_vertex_and_block(spark, hot_share):
    # Half of all links lead to vertex 0; the others repeat.
    edges = spark.range(4000).selectExpr("id % 700 AS src", "id % 2 * (id % 90) AS dst").cache()
    ends = edges.selectExpr("src AS id", "1L AS outs", "0L AS ins").union(edges.selectExpr("dst", "0L", "1L"))
    vertices = ends.groupBy("id").agg(F.sum("outs").alias("outs"), F.sum("ins").alias("ins"))
    with rank_blocks(edges, vertices, 4, hot_share) as blocks:
        single = blocks.routes.filter("target IS NULL")
        sent = single.agg(F.sum(F.length("places")) / 4).first()[0]
        summed = {r.target for r in blocks.routes.filter("target IS NOT NULL").collect()}
        found = dict(map(tuple, blocks.by_vertex(blocks.step(blocks.start(1.0), F.lit(0.0), 1.0)).collect()))
    assert summed == ({0} if hot_share < 1 else set())
    to_block = edges.filter(~F.col("dst").isin(summed)).select("src", F.pmod(F.xxhash64("dst"), F.lit(4)))
    assert sent == to_block.distinct().count() < edges.count() / 2
    rows = [tuple(r) for r in edges.collect()]
    outs = {v: sum(s == v for s, _ in rows) for v in range(700)}
    expected = dict.fromkeys(range(700), 0.0)
    for s, d in rows:
        expected[d] += 1 / outs[s]
    assert found == pytest.approx(expected)
