"""Triangles and local clustering of an undirected view of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmat.operators.skew import attach_groups
from graphmat.operators.traversal import edge_vertices
from graphmat.session import ensure_checkpointing


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """(id, neighbours, triangles, clustering) for every src and every non-null dst.

    Two different vertices are neighbours if an edge joins them in either direction,
    however often.  ``triangles`` counts the pairs of a vertex's neighbours that are
    neighbours too, and ``clustering`` is their share of all its pairs, null below
    two neighbours.

    Every link is directed from the end with fewer neighbours to the other.  Then no
    vertex of m links has more than sqrt(2m) outgoing ones, so a hub never has all
    pairs of its neighbours formed.  A triangle is found once, at its first vertex:
    where one of the vertices that it points to points to another of them."""
    ensure_checkpointing(edges.sparkSession)
    ends = edges.filter(F.col("src") != F.col("dst"))
    links = ends.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct().checkpoint()
    neighbours = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours")).checkpoint()
    n_links = links.count()

    def with_degree(rows: DataFrame, end: str) -> DataFrame:
        degrees = neighbours.select(F.col("id").alias(end), "neighbours", F.col("neighbours").alias(f"of_{end}"))
        return attach_groups(rows, degrees, end, "neighbours", "b" if end == "a" else "a", n_links)

    ranked = with_degree(with_degree(links, "a"), "b")
    one, two = F.struct(F.col("of_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("of_b").alias("n"), F.col("b").alias("id"))
    directed = ranked.select(F.least(one, two).alias("low"), F.greatest(one, two).alias("high"))
    # Vertices that a vertex points to, in rising order, so that each pair is looked at from its lower one.
    lists = directed.groupBy(F.col("low.id").alias("first")).agg(F.sort_array(F.collect_list("high")).alias("high")).select(
        "first", F.transform("high", lambda v: v["id"]).alias("out")
    ).checkpoint()
    pairs = lists.select("first", F.posexplode("out").alias("at", "second"), "out").select(
        "first", "second", F.slice("out", F.col("at") + 2, F.size("out")).alias("later")
    ).filter(F.size("later") > 0)
    targets = lists.select(F.col("first").alias("second"), "out").join(neighbours.withColumnRenamed("id", "second"), "second")
    closed = attach_groups(pairs, targets, "second", "neighbours", "first", n_links).select("first", "second", F.array_intersect("later", "out").alias("third"))
    found = closed.filter(F.size("third") > 0)
    corners = found.select(
        F.inline(F.concat(
            F.array(F.struct(F.col("first").alias("id"), F.size("third").alias("n")), F.struct(F.col("second").alias("id"), F.size("third").alias("n"))),
            F.transform("third", lambda v: F.struct(v.alias("id"), F.lit(1).alias("n"))),
        ))
    )
    triangles = corners.groupBy("id").agg(F.sum("n").alias("triangles"))
    n = F.coalesce("neighbours", F.lit(0)).cast("long")
    return (
        edge_vertices(edges)
        .join(neighbours, "id", "left")
        .join(triangles, "id", "left")
        .select("id", n.alias("neighbours"), F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
        .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / (F.col("neighbours") * (F.col("neighbours") - 1) / 2)))
    )
