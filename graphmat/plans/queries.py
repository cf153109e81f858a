"""One function per named query: ``(spark, base) -> DataFrame``.

``base`` is the folder holding the stored tables (``<base>/<table>.parquet``).
Each function reads the whole tables it needs with their declared schemas and
returns a lazy DataFrame.  Queries that write (text outputs, stages, round
state) do so below the session's checkpoint folder, in a fresh location per
call that outlives the returned DataFrame.  Streaming queries run their stream
over the stored table to the end before they return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphmat import streaming
from graphmat.operators import approx, degree, matrix, partition, relational, triangles
from graphmat.operators import strong_components as strong
from graphmat.plans import jobs
from graphmat.session import ensure_checkpointing, scratch_path
from graphmat.sources import sinks, text
from graphmat.sources.tables import read_table, table_path
from graphmat.streaming import degrees as stream_degrees
from graphmat.streaming import hourly as stream_hourly
from graphmat.streaming import ingest as stream_ingest
from graphmat.streaming import joins as stream_joins
from graphmat.streaming import means as stream_means
from graphmat.streaming.versioned import read_stream_table

SEEDS = 10  # seeds of the nearest-seed partition
MAX_DEPTH = 8  # hop limit of the nearest-seed partition


def _arcs_edges(spark: SparkSession, base: str) -> DataFrame:
    return degree.edges_of(read_table(spark, base, "arcs"))


def _adjacency(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "adjacency")


def _matrix(spark: SparkSession, base: str, name: str) -> DataFrame:
    return matrix.entries(read_table(spark, base, "matrix_entries"), name)


# ------------------------------------------------------------ text readers


def read_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edge-list lines parsed into (src, dst) with a validity flag."""
    return text.read_edges(read_table(spark, base, "raw_lines"))


def read_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Adjacency lines parsed into (id, adjacent) with a validity flag."""
    return text.read_adjacency(read_table(spark, base, "raw_lines"))


def read_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate lines of both operands parsed into (matrix, i, j, v)."""
    return text.read_matrix(read_table(spark, base, "raw_lines"))


def read_employees(spark: SparkSession, base: str) -> DataFrame:
    """Employee lines parsed into (name, dno, address)."""
    return text.read_employees(read_table(spark, base, "raw_lines"))


def read_departments(spark: SparkSession, base: str) -> DataFrame:
    """Department lines parsed into (name, dno)."""
    return text.read_departments(read_table(spark, base, "raw_lines"))


def read_pairs(spark: SparkSession, base: str) -> DataFrame:
    """key,value lines parsed into (key, value)."""
    return text.read_pairs(read_table(spark, base, "raw_lines"))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines rejected by their format's reader, written to a quarantine location and read back."""
    location = scratch_path(spark, "quarantine")
    text.quarantine(read_table(spark, base, "raw_lines"), location)
    return spark.read.schema(read_table(spark, base, "raw_lines").schema).parquet(location)


# ------------------------------------------------------------ sinks, stages


def write_degree_lines(spark: SparkSession, base: str) -> DataFrame:
    """Out-degrees rendered as ``id<TAB>degree`` text, written and read back."""
    location = scratch_path(spark, "degree-lines")
    sinks.write_records(degree.out_degree(_arcs_edges(spark, base)), location)
    return sinks.read_lines(spark, location)


def save_stage(spark: SparkSession, base: str) -> DataFrame:
    """Matrix M kept as a typed stage and read back unchanged."""
    m = read_table(spark, base, "matrix_entries").filter(F.col("matrix") == "M").select("i", "j", "v")
    return sinks.save_stage(m, scratch_path(spark, "stage"))


def sort_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Matrix M with repeated coordinates summed, in ascending (i, j) order."""
    return sinks.sort_by_key(matrix.sum_cells(_matrix(spark, base, "M")), "i", "j")


# ------------------------------------------------------- first partition rounds


def _round_one(spark: SparkSession, base: str):
    adj = _adjacency(spark, base)
    seeds = partition.first_k_seeds(adj, SEEDS).select("id")
    edges = degree.adjacency_edges(adj)
    state0 = partition.init_vertices(adj, seeds)
    return adj, seeds, edges, state0


def first_k_seeds(spark: SparkSession, base: str) -> DataFrame:
    """The ids of the first ten adjacency lines, with their first line number."""
    return partition.first_k_seeds(_adjacency(spark, base), SEEDS)


def init_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Seeds own themselves at depth 0; every other described vertex is unassigned."""
    return _round_one(spark, base)[3]


def expand_frontier(spark: SparkSession, base: str) -> DataFrame:
    """First-round offers: one per listed neighbour of a seed."""
    _, _, edges, state0 = _round_one(spark, base)
    return partition.expand_frontier(state0, edges, 1)


def nearest_label(spark: SparkSession, base: str) -> DataFrame:
    """Best first-round offer per vertex."""
    _, _, edges, state0 = _round_one(spark, base)
    return partition.nearest_label(partition.expand_frontier(state0, edges, 1))


def merge_labels(spark: SparkSession, base: str) -> DataFrame:
    """Partition state after the first round."""
    _, _, edges, state0 = _round_one(spark, base)
    return partition.bfs_step(state0, edges, 1)


def assigned_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Vertices holding a seed after the first round."""
    return partition.assigned_vertices(merge_labels(spark, base))


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Cluster sizes after the first round."""
    return partition.cluster_sizes(merge_labels(spark, base))


def bfs_step(spark: SparkSession, base: str) -> DataFrame:
    """Partition state after the second round."""
    ensure_checkpointing(spark)
    _, _, edges, state0 = _round_one(spark, base)
    state1 = partition.bfs_step(state0, edges, 1).checkpoint()
    return partition.bfs_step(state1, edges, 2)


# ------------------------------------------------------------ whole searches


def _adjacency_search(spark: SparkSession, base: str, seeds_of) -> tuple[DataFrame, DataFrame]:
    adj = _adjacency(spark, base)
    reached = partition.nearest_seed_search(degree.adjacency_edges(adj), seeds_of(adj), MAX_DEPTH)
    return adj, reached


def bfs_partition(spark: SparkSession, base: str) -> DataFrame:
    """Every described or reached vertex with its nearest seed within eight hops."""
    adj, reached = _adjacency_search(spark, base, lambda a: partition.first_k_seeds(a, SEEDS).select("id"))
    return partition.partition_state(adj, reached)


def partition_depth_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Vertices per hop distance from their nearest seed, unreached ones under NULL."""
    return partition.depth_histogram(bfs_partition(spark, base))


def partition_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Cluster sizes when the seeds are the ten smallest vertex ids."""
    adj = _adjacency(spark, base)
    return partition.partition_sizes(degree.adjacency_edges(adj), partition.smallest_ids(adj, SEEDS), MAX_DEPTH)


def arcs_nearest_seed_partition(spark: SparkSession, base: str) -> DataFrame:
    """Cluster sizes of the arc graph around its ten biggest hubs."""
    edges = _arcs_edges(spark, base)
    hubs = degree.top_hubs(edges, SEEDS).select("id")
    return partition.cluster_sizes(partition.nearest_seed_search(edges, hubs, MAX_DEPTH))


def partition_sizes_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Cluster sizes around the ten biggest hubs, from the edges created on each UTC day alone."""
    arcs = read_table(spark, base, "arcs").filter(F.col("dst").isNotNull())
    hubs = degree.top_hubs(arcs.select("src", "dst"), SEEDS).select("id")
    dated = arcs.filter(F.col("added_at").isNotNull()).select(degree.utc_day(F.col("added_at")).alias("day"), "src", "dst")
    return partition.partition_sizes_per_group(dated, hubs, "day", MAX_DEPTH)


def graph_partition_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole partition job, its text output parsed back."""
    out = scratch_path(spark, "partition-out")
    jobs.graph_partition_job(spark, table_path(base, "adjacency"), scratch_path(spark, "partition-stage"), out)
    return jobs.read_tab_records(spark, out, T.StructType.fromDDL("centroid bigint, size bigint"))


def partition_cut_job(spark: SparkSession, base: str) -> DataFrame:
    """Links within and between the clusters of the partition, its text output parsed back."""
    out = scratch_path(spark, "partition-cut")
    jobs.partition_cut_job(spark, table_path(base, "adjacency"), out, SEEDS, MAX_DEPTH)
    return jobs.read_tab_records(spark, out, T.StructType.fromDDL("from_centroid bigint, to_centroid bigint, links bigint"))


# ------------------------------------------------------------ adjacency shape


def adjacency_to_edges(spark: SparkSession, base: str) -> DataFrame:
    """One edge per listed neighbour, with its line and 1-based position."""
    return degree.adjacency_to_edges(_adjacency(spark, base))


def adjacency_degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree distribution of the adjacency graph."""
    return degree.adjacency_degree_distribution(_adjacency(spark, base))


def adjacency_repeated_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids described by more than one adjacency line."""
    return degree.adjacency_repeated_ids(_adjacency(spark, base))


# ------------------------------------------------------------ arc statistics


def out_degree(spark: SparkSession, base: str) -> DataFrame:
    """Edge rows per source vertex."""
    return degree.out_degree(_arcs_edges(spark, base))


def in_degree(spark: SparkSession, base: str) -> DataFrame:
    """Edge rows per target vertex."""
    return degree.in_degree(_arcs_edges(spark, base))


def in_degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Vertices per in-degree."""
    return degree.in_degree_distribution(_arcs_edges(spark, base))


def distinct_neighbour_out_degree(spark: SparkSession, base: str) -> DataFrame:
    """Distinct out-neighbours per source."""
    return degree.distinct_neighbour_out_degree(_arcs_edges(spark, base))


def top_hubs(spark: SparkSession, base: str) -> DataFrame:
    """The twenty sources of largest out-degree, ranked."""
    return degree.top_hubs(_arcs_edges(spark, base), 20)


def degree_distribution_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree distribution of each UTC day's new edges."""
    return degree.degree_distribution_per_day(read_table(spark, base, "arcs"))


def arcs_validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row quality profile of the delivered arcs."""
    return degree.arcs_validation_summary(read_table(spark, base, "arcs"))


def edges_to_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """One sorted adjacency list per source vertex."""
    return degree.edges_to_adjacency(_arcs_edges(spark, base))


def degree_distribution_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole degree-distribution job, its text output parsed back."""
    out = scratch_path(spark, "degree-distribution")
    jobs.degree_distribution_job(spark, table_path(base, "arcs"), out)
    return jobs.read_tab_records(spark, out, T.StructType.fromDDL("degree bigint, n bigint"))


def daily_out_degree_change(spark: SparkSession, base: str) -> DataFrame:
    """Per source and UTC day: out-degree of the edges created that day and its change."""
    return degree.daily_out_degree_change(read_table(spark, base, "arcs"))


def reciprocal_arcs(spark: SparkSession, base: str) -> DataFrame:
    """Per source vertex: distinct targets and how many of them link back."""
    return degree.reciprocal_arcs(_arcs_edges(spark, base))


def clustering_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours, triangles and local clustering of every vertex of the arc table."""
    return triangles.clustering_coefficients(read_table(spark, base, "arcs").select("src", "dst"))


def strongly_connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Smallest vertex id of every vertex's strong component."""
    return strong.strongly_connected_components(read_table(spark, base, "arcs").select("src", "dst"))


def clean_arcs_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole cleaning job: one row per arc with its first delivery, read back from the table by day."""
    out = scratch_path(spark, "clean-arcs")
    jobs.clean_arcs_job(spark, table_path(base, "arcs"), out, scratch_path(spark, "arcs-without-target"))
    return spark.read.schema(jobs.CLEAN_ARCS).parquet(out).drop("day")


def approx_distinct_sources(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct sources."""
    return approx.approx_distinct_sources(read_table(spark, base, "arcs"))


def approx_out_degree_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate out-degree percentiles 0.5, 0.9, 0.99, 0.999."""
    return approx.approx_out_degree_quantiles(_arcs_edges(spark, base))


def approx_heavy_sources(spark: SparkSession, base: str) -> DataFrame:
    """Sources owning at least 1% of the edges."""
    return approx.heavy_sources(_arcs_edges(spark, base), 0.01)


def approx_distinct_neighbours_per_source(spark: SparkSession, base: str) -> DataFrame:
    """Distinct out-neighbours of every source."""
    return approx.approx_distinct_neighbours(_arcs_edges(spark, base))


# ------------------------------------------------------------ matrices


def partial_products(spark: SparkSession, base: str) -> DataFrame:
    """Every product of an M entry and an N entry sharing the inner index."""
    return matrix.partial_products(_matrix(spark, base, "M"), _matrix(spark, base, "N"))


def sum_cells(spark: SparkSession, base: str) -> DataFrame:
    """Both matrices with repeated coordinates summed."""
    return matrix.sum_cells(read_table(spark, base, "matrix_entries"), ("matrix", "i", "j"))


def matrix_self_product(spark: SparkSession, base: str) -> DataFrame:
    """M times M."""
    m = _matrix(spark, base, "M")
    return matrix.matmul(m, m)


def matrix_row_sums(spark: SparkSession, base: str) -> DataFrame:
    """Row totals and entry counts of M."""
    return matrix.row_sums(_matrix(spark, base, "M"))


def matrix_shape_summary(spark: SparkSession, base: str) -> DataFrame:
    """Entries, nulls, cells and index ranges of each stored matrix."""
    return matrix.shape_summary(read_table(spark, base, "matrix_entries"))


def sparse_matrix_product_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole product job, its text output parsed back."""
    out = scratch_path(spark, "product-out")
    path = table_path(base, "matrix_entries")
    jobs.sparse_matrix_product_job(spark, path, path, out)
    return jobs.read_tab_records(spark, out, T.StructType.fromDDL("i bigint, j bigint, v double"))


def matrix_low_rank_factorization(spark: SparkSession, base: str) -> DataFrame:
    """Rank-8 row and column factors of M's observed cells."""
    return matrix.low_rank_factors(matrix.sum_cells(_matrix(spark, base, "M")))


# ------------------------------------------------------------ keyed records


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Employee rows per department number."""
    return degree.value_histogram(read_table(spark, base, "employees"), "dno")


def department_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Employee rows per department, departments without employees included."""
    return relational.department_headcount(read_table(spark, base, "employees"), read_table(spark, base, "departments"))


def employees_without_department(spark: SparkSession, base: str) -> DataFrame:
    """Employee rows that the department join drops."""
    return relational.employees_without_department(
        read_table(spark, base, "employees"), read_table(spark, base, "departments")
    )


def mean_per_key_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Mean value per key and UTC day."""
    return relational.mean_per_key_per_day(read_table(spark, base, "measures"))


def employee_department_join_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole join job; returns the pairs it wrote."""
    out = scratch_path(spark, "join-out")
    return jobs.employee_department_join_job(
        spark, table_path(base, "employees"), table_path(base, "departments"), out
    )


def mean_per_key_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole mean-per-key job, its text output parsed back."""
    out = scratch_path(spark, "mean-out")
    jobs.mean_per_key_job(spark, table_path(base, "measures"), out)
    return jobs.read_tab_records(spark, out, T.StructType.fromDDL("key int, mean double"))


# ------------------------------------------------------------ streaming
#
# Each query streams its stored table to the end (trigger ``availableNow``),
# with progress and state in a fresh folder below the checkpoint folder, and
# returns the published result table.


def _streamed(spark: SparkSession, name: str):
    root = scratch_path(spark, name)
    return f"{root}/tables", f"{root}/checkpoint"


def streaming_degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree distribution kept current over the streamed arc table."""
    root, checkpoint = _streamed(spark, "stream-degrees")
    streaming.start_out_degrees(read_stream_table(spark, base, "arcs"), root, checkpoint).awaitTermination()
    return stream_degrees.distribution_table(spark, root).current()


def streaming_out_degree_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Per-vertex out-degree table upserted batch by batch from the streamed arcs."""
    root, checkpoint = _streamed(spark, "stream-upsert")
    streaming.start_out_degree_upsert(read_stream_table(spark, base, "arcs"), root, checkpoint).awaitTermination()
    return stream_degrees.degrees_by_id(spark, root).current()


def streaming_mean_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Mean value per key kept current over the streamed measurements."""
    root, checkpoint = _streamed(spark, "stream-means")
    streaming.start_key_means(read_stream_table(spark, base, "measures"), root, checkpoint).awaitTermination()
    return stream_means.means_table(spark, root).current().select("key", "mean")


def hourly_arc_counts_with_lateness(spark: SparkSession, base: str) -> DataFrame:
    """New edges per creation hour, rows landing over an hour after the window ends dropped."""
    root, checkpoint = _streamed(spark, "stream-hourly")
    streaming.start_hourly_counts(read_stream_table(spark, base, "arcs"), root, checkpoint).awaitTermination()
    return stream_hourly.hourly_counts(spark, root)


def streaming_employee_join(spark: SparkSession, base: str) -> DataFrame:
    """Streamed employees joined with the department table, appended to Parquet."""
    root, checkpoint = _streamed(spark, "stream-join")
    streaming.start_employee_join(
        read_stream_table(spark, base, "employees"), read_table(spark, base, "departments"), root, checkpoint
    ).awaitTermination()
    return spark.read.parquet(root)


def incremental_matrix_product(spark: SparkSession, base: str) -> DataFrame:
    """M x N kept current while entries of both matrices stream in."""
    root, checkpoint = _streamed(spark, "stream-product")
    streaming.start_matrix_product(
        read_stream_table(spark, base, "matrix_entries"), root, checkpoint
    ).awaitTermination()
    return stream_joins.product_table(spark, root).current()


def streaming_edge_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Valid edges ingested from the streamed edge-list lines (bad lines quarantined)."""
    root, checkpoint = _streamed(spark, "stream-ingest")
    streaming.start_edge_ingest(read_stream_table(spark, base, "raw_lines"), root, checkpoint).awaitTermination()
    return stream_ingest.ingest_tables(spark, root)[0].read()
