"""Incremental out-degrees and out-degree distribution of an arriving edge stream.

Each micro-batch is pre-aggregated to one (source, added edges) row per source,
so a hub that owns a third of a batch's rows costs one row per map task.  The
batch counts are merged into the degree table of the previous batch with one
full outer join on the vertex id: untouched vertices pass through, touched ones
are raised, new ones inserted, none deleted.  The same join yields each touched
vertex's old and new degree, so the distribution is updated by moving one vertex
out of its old bucket and into its new one; the distribution itself is never
recomputed from the whole degree table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphmat.operators.degree import edges_of, out_degree
from graphmat.streaming.versioned import KeyedTable, VersionedTable, each_batch, start

DEGREES = T.StructType([T.StructField("id", T.LongType()), T.StructField("degree", T.LongType())])
DISTRIBUTION = T.StructType([T.StructField("degree", T.LongType()), T.StructField("n", T.LongType())])


def degree_table(spark, root: str) -> VersionedTable:
    """The per-vertex out-degree table kept below ``root``."""
    return VersionedTable(spark, f"{root.rstrip('/')}/degrees", DEGREES)


def distribution_table(spark, root: str) -> VersionedTable:
    """The out-degree distribution kept below ``root``."""
    return VersionedTable(spark, f"{root.rstrip('/')}/distribution", DISTRIBUTION)


def merge_degrees(previous: DataFrame, added: DataFrame) -> DataFrame:
    """(id, old, added, degree): the previous degree table merged with batch counts.

    ``added`` is (id, added); ``old`` is NULL for a new vertex and ``added`` is
    NULL for a vertex the batch does not touch."""
    return (
        previous.alias("p")
        .join(added.alias("a"), "id", "full")
        .select(
            "id",
            F.col("p.degree").alias("old"),
            F.col("a.added").alias("added"),
            (F.coalesce(F.col("p.degree"), F.lit(0)) + F.coalesce(F.col("a.added"), F.lit(0))).alias("degree"),
        )
    )


def distribution_moves(merged: DataFrame) -> DataFrame:
    """(degree, n): net change of each bucket caused by the touched vertices."""
    touched = merged.filter(F.col("added").isNotNull())
    moves = touched.select(
        F.explode(
            F.array(
                F.struct(F.col("old").alias("degree"), F.lit(-1).cast("bigint").alias("n")),
                F.struct(F.col("degree").alias("degree"), F.lit(1).cast("bigint").alias("n")),
            )
        ).alias("m")
    ).select("m.degree", "m.n")
    return moves.filter(F.col("degree").isNotNull()).groupBy("degree").agg(F.sum("n").alias("n"))


def apply_moves(previous: DataFrame, moves: DataFrame) -> DataFrame:
    """(degree, n): a distribution after its bucket changes; empty buckets vanish."""
    return (
        previous.alias("p")
        .join(moves.alias("m"), "degree", "full")
        .select("degree", (F.coalesce(F.col("p.n"), F.lit(0)) + F.coalesce(F.col("m.n"), F.lit(0))).alias("n"))
        .filter(F.col("n") != 0)
    )


def start_out_degrees(
    arcs: DataFrame,
    root: str,
    checkpoint: str,
    distribution: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the out-degree table (and, with ``distribution``, the out-degree
    distribution) of the streamed arc rows current below ``root``.

    Rows without a target are not edges; repeated rows, parallel edges and loops
    all count, including rows delivered twice by the source."""
    spark = arcs.sparkSession
    degrees = degree_table(spark, root)
    buckets = distribution_table(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = out_degree(edges_of(batch)).withColumnRenamed("degree", "added")
        merged = merge_degrees(degrees.before(batch_id), added).persist()
        try:
            degrees.publish(merged.select("id", "degree"), batch_id)
            if distribution:
                buckets.publish(apply_moves(buckets.before(batch_id), distribution_moves(merged)), batch_id)
        finally:
            merged.unpersist()

    return start(arcs.writeStream.foreachBatch(each_batch(merge)), checkpoint, trigger)


def degrees_by_id(spark, root: str) -> KeyedTable:
    """The out-degree table kept below ``root`` by :func:`start_out_degree_upsert`."""
    return KeyedTable(spark, f"{root.rstrip('/')}/degrees-by-id", DEGREES, ["id"])


def start_out_degree_upsert(
    arcs: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Upsert every streamed source's out-degree into a table keyed by id below ``root``.

    The running degree of each vertex is Spark's streaming aggregation state
    (partial counts per task, then the keyed state store), emitted in update
    mode: each batch carries the new degree of the sources it touched.  They are
    merged into the table, :func:`degrees_by_id`, which holds one row per id after
    every batch; only the buckets with touched sources are rewritten."""
    totals = out_degree(edges_of(arcs))
    table = degrees_by_id(arcs.sparkSession, root)
    writer = totals.writeStream.outputMode("update").foreachBatch(each_batch(table.merge))
    return start(writer, checkpoint, trigger)
