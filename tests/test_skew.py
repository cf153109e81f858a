"""Group columns joined to rows, with and without a key that holds most of them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from graphmat.operators.skew import attach_groups


def test_rows_get_their_groups_columns(spark):
    rows = [(i, "big" if i % 3 else f"k{i % 50}", i % 7) for i in range(3000)] + [(5000, None, 1), (5001, "alone", 1)]
    frame = spark.createDataFrame(rows, "id long, key string, first long")
    groups = frame.filter("key != 'alone'").groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    got = attach_groups(frame, groups, "key", "n", "id", len(rows)).collect()
    least = {"big": 1} | {f"k{k}": min(i for i, key, _ in rows if key == f"k{k}") for k in range(50)}
    assert Counter(map(tuple, got)) == Counter((*row, least.get(row[1])) for row in rows)
