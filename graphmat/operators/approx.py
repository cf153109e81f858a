"""Approximate statistics of an edge list, each with a stated error bound.

* distinct sources: HyperLogLog++ (``approx_count_distinct``), one small
  sketch per task merged into one; the relative standard deviation is a
  parameter;
* out-degree percentiles: exact degrees (a partial aggregate), then the
  Greenwald-Khanna style ``percentile_approx`` whose rank error is
  ``1 / accuracy``;
* heavy sources: a Misra-Gries frequent-items pass (``DataFrame.stat.freqItems``)
  proposes at most ``1 / support`` candidates, whose exact counts are then
  taken in a second scan restricted to those candidates.  The candidate list is
  bounded by construction, so it is safe to ship to every task;
* distinct neighbours per source: computed exactly.  A per-group sketch would
  ship a fixed-size register array for every (task, source) pair, which for a
  heavy-tailed graph is larger than the distinct pairs themselves; the exact
  two-level aggregate spreads a hub's pairs over all reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmat.operators.degree import distinct_neighbour_out_degree, out_degree


def approx_distinct_sources(arcs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``sources``, an estimate of the number of distinct ``src`` values."""
    return arcs.agg(F.approx_count_distinct("src", rsd).cast("double").alias("sources"))


def approx_out_degree_quantiles(
    edges: DataFrame, levels: Sequence[float] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """(q, degree): approximate out-degree percentiles over the source vertices."""
    qs = [float(q) for q in levels]
    est = out_degree(edges).agg(F.percentile_approx("degree", qs, accuracy).alias("d"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("d").alias("degree"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.degree").cast("bigint").alias("degree"))


def heavy_sources(edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(src, edges) for every source owning at least ``min_share`` of all edges.

    Candidates come from a frequent-items pass at half the share, which returns
    every source above that frequency (with possible false positives), so no
    source at or above ``min_share`` is missed.  Counts are exact."""
    spark = edges.sparkSession
    support = min_share / 2.0
    found = edges.select("src").stat.freqItems(["src"], support).first()
    candidates = sorted({int(x) for x in (found[0] if found else []) if x is not None})
    if not candidates:
        return spark.createDataFrame([], "src bigint, edges bigint")
    # One scan counts every candidate and, under a NULL key, all other edges:
    # at most 1 / support + 1 groups, so the total over them is a tiny window.
    counted = edges.groupBy(F.when(F.col("src").isin(candidates), F.col("src")).alias("src")).agg(
        F.count(F.lit(1)).alias("edges")
    )
    total = F.sum("edges").over(Window.partitionBy())
    return (
        counted.withColumn("e", total)
        .filter(F.col("src").isNotNull() & (F.col("edges") >= F.lit(min_share) * F.col("e")))
        .select("src", "edges")
    )


def approx_distinct_neighbours(edges: DataFrame) -> DataFrame:
    """(id, neighbours as double): distinct targets per source (exact, see module doc)."""
    return distinct_neighbour_out_degree(edges).select("id", F.col("neighbours").cast("double"))
