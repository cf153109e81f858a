"""Connected components by alternating large-star and small-star steps.

Each step rewires every vertex to the smallest vertex it knows of, so the links
turn into stars around the smallest vertex of each component.  The number of
rounds grows with the logarithm of a component's size, not with its diameter, and
no step gathers a vertex's neighbours in one place: it takes their minimum, which
is summed up before the shuffle, and joins it back to the links.  Up to
half a million links stay in one partition, where a round needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmat.operators.skew import attach_groups
from graphmat.session import compact_checkpoint


#: Links that one task handles; the minima of so few take at most 16 MB to broadcast.
_ONE_TASK = 500_000


def _both_ways(links: DataFrame) -> DataFrame:
    # Unlike a union, this keeps the partitioning of the links.
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _star(links: DataFrame, n_links: int) -> DataFrame:
    """One large-star and one small-star step over ``n_links`` links (a, b) with a > b."""
    few = n_links <= _ONE_TASK
    sent = F.broadcast if few else lambda minima: minima
    least = _both_ways(links).groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"), F.count("*").alias("n"))
    # Large star: every larger neighbour of v moves to the smallest of v and its neighbours.
    # In the end nearly all links have the same b, which must not gather them in one task.
    met = links.join(sent(least), F.col("b") == F.col("v")) if few else attach_groups(links, least.withColumnRenamed("v", "b"), "b", "n", "a", 2 * n_links)
    large = met.select("a", F.least("b", "m").alias("b"))
    least = large.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
    # Small star: v and its smaller neighbours move to the smallest of them.
    small = large.join(sent(least), F.col("a") == F.col("v")).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
    return small.distinct()


def star_components(links: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``links`` (columns src and dst).

    ``component`` is the smallest vertex that can be reached, the vertex itself
    included; direction does not matter.  A row without a target or with equal
    ends links nothing and gives no row of its own.  Each round is checkpointed,
    and only a count and a checksum return to the caller's process."""
    ordered = links.filter(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    stars = compact_checkpoint(ordered.distinct(), _ONE_TASK)
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        stars = compact_checkpoint(_star(stars, state[0]), _ONE_TASK)
    # Every vertex but the smallest has one link, to the smallest.
    return _both_ways(stars).groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
