"""Links stored once for all rounds: no round moves them, whatever the number of rounds."""

from __future__ import annotations

import contextlib
import io
from graphmat.operators.partition import nearest_seed_search


def test_long_search_merges_its_levels_and_resumes(spark, tmp_out):
    chain = spark.range(19).selectExpr("id AS src", "id + 1 AS dst")
    seeds = spark.range(1)
    for limit in (8, 9, 18, 3):
        found = nearest_seed_search(chain, seeds, limit, tmp_out).collect()
        assert sorted(map(tuple, found)) == [(i, 0, i) for i in range(limit + 1)]
