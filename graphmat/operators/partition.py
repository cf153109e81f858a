"""Nearest-seed graph partitioning by multi-source breadth-first search.

Every vertex joins the seed nearest to it along directed edges, within a hop
limit; among equally near seeds the smallest seed id wins, which makes the
result deterministic.  Unreached vertices belong to no cluster.

Two forms are offered:

* the one-round operators (:func:`init_vertices`, :func:`expand_frontier`,
  :func:`nearest_label`, :func:`merge_labels`, :func:`bfs_step`) work on a full
  vertex-state table (id, centroid, depth) and compose into a round by hand;
* :func:`nearest_seed_search` runs the whole search as a driver loop over
  *levels*.  Level d holds only the vertices first reached at depth d.  A round
  joins the newest level with the edges (older levels already offered their seed
  to all their neighbours at a smaller depth, so resending cannot change the
  result), keeps the smallest seed per target, and removes vertices already
  reached with an anti-join.  The links are stored once in buckets of their
  source, so no round shuffles them.  Each level is written as a typed stage, and
  after every eighth round all levels are merged into one table.  A round thus
  reads few stored tables, and an executor loss never needs more than the current
  round recomputed.  A round log next to the levels records finished rounds; a
  rerun over the same stage resumes after the last finished round.  The search
  stops early when a round reaches no new vertex.

The tie rule uses ``min(struct(depth, centroid))`` (or ``min(centroid)`` within
one level): the smallest nearest seed of a vertex is the smallest of the
smallest nearest seeds of its predecessors one level up, so taking the minimum
each round equals taking it over all shortest paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphmat.operators.links import stored_links
from graphmat.operators.skew import attach_groups
from graphmat.session import ensure_checkpointing, scratch_path

STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("centroid", T.LongType(), True),
        T.StructField("depth", T.IntegerType(), True),
    ]
)
_LOG_SCHEMA = T.StructType(
    [T.StructField("depth", T.IntegerType(), False), T.StructField("assigned", T.LongType(), False)]
)


# ---------------------------------------------------------------- seeds


def first_k_seeds(adjacency: DataFrame, k: int = 10, order_by: str = "line_no") -> DataFrame:
    """(id, <order_by>): the distinct ids among the first k lines in file order.

    An id that occurs twice among those lines is one seed, keeping its first
    position, so there may be fewer than k seeds."""
    first = adjacency.select("id", order_by).orderBy(order_by).limit(k)
    return first.groupBy("id").agg(F.min(order_by).alias(order_by))


def smallest_ids(vertices: DataFrame, k: int = 10) -> DataFrame:
    """(id): the k smallest distinct ids."""
    return vertices.select("id").distinct().orderBy("id").limit(k)


# ------------------------------------------------------- one-round operators


def init_vertices(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """(id, centroid, depth): seeds own themselves at depth 0, the rest are unassigned."""
    marked = seeds.select("id", F.col("id").alias("centroid"), F.lit(0).alias("depth"))
    return vertices.select("id").distinct().join(marked, "id", "full")


def expand_frontier(state: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """(id, centroid, depth): one offer per out-edge of every vertex at ``depth - 1``.

    Only the newest layer sends; older vertices already offered their seed."""
    frontier = state.filter(F.col("depth") == depth - 1).select("id", "centroid")
    return frontier.join(edges, frontier["id"] == edges["src"]).select(
        edges["dst"].alias("id"), frontier["centroid"], F.lit(depth).alias("depth")
    )


def nearest_label(offers: DataFrame) -> DataFrame:
    """(id, centroid, depth): the shallowest offer per vertex, smallest seed on ties."""
    best = offers.groupBy("id").agg(F.min(F.struct("depth", "centroid")).alias("b"))
    return best.select("id", F.col("b.centroid").alias("centroid"), F.col("b.depth").alias("depth"))


def merge_labels(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Outer merge of a state with its best offers; existing labels are final.

    An offer to a vertex that has no state row creates that vertex."""
    s, o = state.alias("s"), offers.alias("o")
    keep = F.col("s.centroid").isNotNull()
    return s.join(o, F.col("s.id") == F.col("o.id"), "full").select(
        F.coalesce(F.col("s.id"), F.col("o.id")).alias("id"),
        F.when(keep, F.col("s.centroid")).otherwise(F.col("o.centroid")).alias("centroid"),
        F.when(keep, F.col("s.depth")).otherwise(F.col("o.depth")).alias("depth"),
    )


def assigned_vertices(state: DataFrame) -> DataFrame:
    """The state rows that hold a seed."""
    return state.filter(F.col("centroid").isNotNull())


def bfs_step(state: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Grow every cluster of ``state`` by one hop, to vertices at ``depth``."""
    return merge_labels(state, nearest_label(expand_frontier(state, edges, depth)))


def cluster_sizes(state: DataFrame) -> DataFrame:
    """(centroid, size): assigned vertices per seed, the seed included."""
    return assigned_vertices(state).groupBy("centroid").agg(F.count(F.lit(1)).alias("size"))


# ------------------------------------------------------------ whole search

#: Rounds after which the stored levels are merged into one table.
_MERGE_EVERY = 8


def _round_path(stage: str, depth: int) -> str:
    return f"{stage}/round-{depth:05d}"


def _log_rounds(spark: SparkSession, stage: str, rows: DataFrame, depth: int, assigned: int) -> None:
    # Literals over a range stay in the JVM; rows made in Python would start a worker every round.
    entry = rows.select(F.lit(depth).cast("int").alias("depth"), F.lit(assigned).cast("long").alias("assigned"))
    entry.coalesce(1).write.mode("append").parquet(f"{stage}/rounds")


def _finished_rounds(spark: SparkSession, stage: str) -> dict[int, int]:
    """The round log of ``stage``; an empty log is created first, so a fresh stage reads as empty."""
    _log_rounds(spark, stage, spark.range(0), 0, 0)
    rows = spark.read.schema(_LOG_SCHEMA).parquet(f"{stage}/rounds").collect()
    return {int(r["depth"]): int(r["assigned"]) for r in rows}


def _merged_path(stage: str, depth: int) -> str:
    return f"{stage}/up-to-{depth:05d}"


def _read_levels(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(*paths)


def _reached(spark: SparkSession, stage: str, depth: int) -> DataFrame:
    """All levels up to the finished round ``depth``."""
    merged = max(depth - 1, 0) // _MERGE_EVERY * _MERGE_EVERY
    first = _merged_path(stage, merged) if merged else _round_path(stage, 0)
    return _read_levels(spark, first, *(_round_path(stage, d) for d in range(merged + 1, depth + 1)))


def search_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with both ends known: multiplicity is irrelevant to reachability."""
    return edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()


def nearest_seed_search(
    edges: DataFrame,
    seeds: DataFrame,
    max_depth: int | None = 8,
    stage: str | None = None,
) -> DataFrame:
    """(id, centroid, depth) of every vertex within ``max_depth`` hops of a seed.

    ``edges`` has (src, dst); ``seeds`` has (id).  ``max_depth=None`` searches
    until no new vertex is reached.  ``stage`` is the folder that keeps one typed
    table per round and the round log; reusing a stage resumes the search (the
    inputs must be the same).  Without one a fresh folder under the session's
    checkpoint folder is used."""
    spark = edges.sparkSession
    ensure_checkpointing(spark)
    # A fresh folder has no finished rounds; only a given stage can be resumed.
    done = {} if stage is None else _finished_rounds(spark, stage)
    if max_depth is not None:  # a stage may hold deeper rounds of an earlier search
        done = {depth: assigned for depth, assigned in done.items() if depth <= max_depth}
    stage = stage or scratch_path(spark, "nearest-seed-search")

    def commit(depth: int, level: DataFrame) -> int:
        path = _round_path(stage, depth)
        rows = Observation()
        level.select("id", "centroid", F.col("depth").cast("int")).observe(
            rows, F.count(F.lit(1)).alias("assigned")
        ).write.mode("overwrite").parquet(path)
        assigned = int(rows.get["assigned"])
        _log_rounds(spark, stage, spark.range(1), depth, assigned)
        done[depth] = assigned
        return assigned

    if 0 not in done:
        commit(0, seeds.select("id").distinct().select("id", F.col("id").alias("centroid"), F.lit(0).alias("depth")))

    depth = max(done)

    def unfinished() -> bool:
        return done[depth] > 0 and (max_depth is None or depth < max_depth)

    if unfinished():
        with stored_links(search_edges(edges)) as send:
            while unfinished():
                reached = _reached(spark, stage, depth)
                if depth and depth % _MERGE_EVERY == 0:
                    # The next round counts as finished only after this, so a resumed search finds it whole.
                    reached.write.mode("overwrite").parquet(path := _merged_path(stage, depth))
                    reached = _read_levels(spark, path)
                frontier = _read_levels(spark, _round_path(stage, depth)).select(F.col("id").alias("src"), "centroid")
                best = send(frontier).groupBy(F.col("dst").alias("id")).agg(F.min("centroid").alias("centroid"))
                depth += 1
                commit(depth, best.join(reached.select("id"), "id", "left_anti").withColumn("depth", F.lit(depth)))

    return _reached(spark, stage, depth)


def partition_state(vertices: DataFrame, reached: DataFrame) -> DataFrame:
    """Every vertex of ``vertices`` (id) plus every reached vertex, with its label or NULLs."""
    return vertices.select("id").distinct().join(reached, "id", "full").select("id", "centroid", "depth")


def depth_histogram(state: DataFrame) -> DataFrame:
    """(depth, n): vertices per hop distance, NULL for unreached ones."""
    return state.groupBy("depth").agg(F.count(F.lit(1)).alias("n"))


def bfs_partition(
    edges: DataFrame,
    seeds: DataFrame,
    max_depth: int | None = 8,
    vertices: DataFrame | None = None,
    stage: str | None = None,
) -> DataFrame:
    """(id, centroid, depth) for every vertex of ``vertices`` (default: the
    distinct sources) and every reached vertex; unreached ones carry NULLs."""
    reached = nearest_seed_search(edges, seeds, max_depth, stage)
    if vertices is None:
        vertices = edges.select(F.col("src").alias("id"))
    return partition_state(vertices, reached)


def partition_sizes(
    edges: DataFrame, seeds: DataFrame, max_depth: int | None = 8, stage: str | None = None
) -> DataFrame:
    """(centroid, size): vertices per seed of the nearest-seed partition, the seed included."""
    return cluster_sizes(nearest_seed_search(edges, seeds, max_depth, stage))


def links_between_clusters(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """(from_centroid, to_centroid, links): edges by the clusters of their ends, NULL for unreached ones.

    ``reached`` has (id, centroid).  Every edge counts, repeated ones and loops too.
    They are summed up before each join, and the edges of hubs are spread over tasks."""
    ensure_checkpointing(edges.sparkSession)
    counted = edges.groupBy("src", "dst").agg(F.count("*").alias("links")).checkpoint()

    def label(rows: DataFrame, end: str, name: str, spread_by: str) -> DataFrame:
        sizes = rows.groupBy(F.col(end).alias("id")).agg(F.count("*").alias("size"))
        clusters = reached.join(sizes, "id").select(F.col("id").alias(end), F.col("centroid").alias(name), "size")
        return attach_groups(rows, clusters, end, "size", spread_by, rows.count())

    left = label(counted, "src", "from_centroid", "dst").groupBy("from_centroid", "dst").agg(F.sum("links").alias("links")).checkpoint()
    both = label(left, "dst", "to_centroid", "from_centroid")
    return both.groupBy("from_centroid", "to_centroid").agg(F.sum("links").alias("links"))


def partition_sizes_per_group(edges: DataFrame, seeds: DataFrame, group: str, max_depth: int = 8) -> DataFrame:
    """(group, centroid, size): the nearest-seed partition of each group's own edges.

    ``edges`` has (group, src, dst); the seeds are the same for every group, and
    each holds at least itself.  All groups are searched together, round by round."""
    ensure_checkpointing(edges.sparkSession)
    links = edges.select(group, "src", "dst").distinct().checkpoint()
    layer = links.select(group).distinct().crossJoin(F.broadcast(seeds.select("id"))).withColumn("centroid", F.col("id"))
    layer = reached = layer.checkpoint()  # as many rows as groups times seeds
    with stored_links(links, (group, "src")) as send:
        for _ in range(max_depth):
            offers = send(layer.withColumnRenamed("id", "src"))
            best = offers.groupBy(group, F.col("dst").alias("id")).agg(F.min("centroid").alias("centroid"))
            layer = best.join(reached, [group, "id"], "left_anti").checkpoint()
            if layer.isEmpty():
                break
            reached = reached.union(layer)
    return reached.groupBy(group, "centroid").agg(F.count(F.lit(1)).alias("size"))
