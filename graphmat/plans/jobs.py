"""Whole programs: read input locations, compute, write the output.

Each job takes its input, optional stage and output locations as arguments.
Outputs are headerless text, one line per result row, but for the cleaned arcs,
which are a typed table.  A job refuses to overwrite an existing output.  Inputs are Parquet tables read with their
declared schemas or, with ``text=True``, comma-separated text files read by the
strict line readers of :mod:`graphmat.sources.files` (a malformed line fails
the job and names the file).

* :func:`degree_distribution_job` -- edges -> (degree, n)
* :func:`sparse_matrix_product_job` -- M, N coordinate triples -> M x N cells
* :func:`graph_partition_job` -- adjacency lines -> nearest-seed cluster sizes
* :func:`employee_department_join_job` -- employees x departments on dno
* :func:`mean_per_key_job` -- keyed measures -> mean per key
* :func:`clean_arcs_job` -- delivered arcs -> one row per arc, by day of creation
* :func:`partition_cut_job` -- adjacency lines -> links within and between clusters
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphmat.operators.degree import adjacency_edges, degree_distribution, edges_of, utc_day
from graphmat.operators.matrix import matmul, partial_products, sum_cells
from graphmat.operators.partition import cluster_sizes, first_k_seeds, links_between_clusters, nearest_seed_search
from graphmat.operators.relational import employee_department_pairs, group_mean
from graphmat.sources.files import read_adjacency_file, read_edge_file, read_matrix_file, read_records
from graphmat.sources.sinks import render_lines, save_stage, write_lines, write_records
from graphmat.sources.tables import SCHEMAS

# Positional layouts of the text inputs.
EMPLOYEE_LINE = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("dno", T.IntegerType()), T.StructField("address", T.StringType())]
)
DEPARTMENT_LINE = T.StructType([T.StructField("name", T.StringType()), T.StructField("dno", T.IntegerType())])
CLEAN_ARCS = "src bigint, dst bigint, added_at timestamp, loaded_at timestamp, deliveries bigint, day date"
PAIR_LINE = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("value", T.DoubleType())])


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def degree_distribution_job(spark: SparkSession, edges_path: str, out_path: str, text: bool = False) -> None:
    """Write ``degree<TAB>n`` lines: how many sources have each out-degree.

    One plan with two aggregations and no intermediate files."""
    edges = read_edge_file(spark, edges_path) if text else edges_of(_read(spark, edges_path, "arcs"))
    write_records(degree_distribution(edges), out_path)


def read_coordinates(spark: SparkSession, path: str, name: str | None = None, text: bool = False) -> DataFrame:
    """(i, j, v) entries of a coordinate table; ``name`` selects one matrix of a
    table that stores several (its ``matrix`` column).  Rows without a value are ignored.
    With ``text`` the path holds ``i,j,v`` lines of one matrix."""
    if text:
        return read_matrix_file(spark, path, name or "M")
    if name is None:
        schema = T.StructType([f for f in SCHEMAS["matrix_entries"].fields if f.name != "matrix"])
        df = spark.read.schema(schema).parquet(path)
    else:
        df = _read(spark, path, "matrix_entries").filter(F.col("matrix") == name)
    return df.filter(F.col("v").isNotNull()).select("i", "j", "v")


def sparse_matrix_product_job(
    spark: SparkSession,
    m_path: str,
    n_path: str,
    out_path: str,
    stage_path: str | None = None,
    m_name: str | None = "M",
    n_name: str | None = "N",
    text: bool = False,
) -> DataFrame:
    """Write ``i<TAB>j<TAB>v`` lines of M x N, ascending by i then j.

    With ``stage_path`` the partial products are kept there as a typed stage and
    summed from it; otherwise the product is one pipelined plan.  Returns the
    product cells (a plan over the inputs or the stage)."""
    m = read_coordinates(spark, m_path, m_name, text)
    n = read_coordinates(spark, n_path, n_name, text)
    if stage_path is not None:
        product = sum_cells(save_stage(partial_products(m, n), stage_path))
    else:
        product = matmul(m, n)
    write_records(product.orderBy("i", "j"), out_path)
    return product


def graph_partition_job(
    spark: SparkSession,
    adjacency_path: str,
    stage_path: str,
    out_path: str,
    seeds: int = 10,
    max_depth: int = 8,
    text: bool = False,
) -> DataFrame:
    """Write ``centroid<TAB>size`` lines of the nearest-seed partition.

    Seeds are the ids of the first ``seeds`` lines in file order.  Every round's
    vertex state is kept under ``stage_path``; rerunning with the same stage
    resumes after the last finished round and gives the same result."""
    if text:
        adjacency = read_adjacency_file(spark, adjacency_path)
        chosen = first_k_seeds(adjacency, seeds, order_by="position").select("id")
    else:
        adjacency = _read(spark, adjacency_path, "adjacency")
        chosen = first_k_seeds(adjacency, seeds).select("id")
    reached = nearest_seed_search(adjacency_edges(adjacency), chosen, max_depth, stage=f"{stage_path}/rounds")
    sizes = cluster_sizes(reached)
    write_records(sizes, out_path)
    return sizes


def employee_department_join_job(
    spark: SparkSession, employees_path: str, departments_path: str, out_path: str, text: bool = False
) -> DataFrame:
    """Write ``dno<TAB>ename dname`` lines, one per matching employee-department pair.

    Text inputs are ``name,dno,address`` and ``name,dno`` lines."""
    if text:
        employees = read_records(spark, employees_path, EMPLOYEE_LINE)
        departments = read_records(spark, departments_path, DEPARTMENT_LINE)
    else:
        employees = _read(spark, employees_path, "employees")
        departments = _read(spark, departments_path, "departments")
    pairs = employee_department_pairs(employees, departments)
    names = F.concat_ws(" ", F.coalesce(F.col("ename"), F.lit("")), F.coalesce(F.col("dname"), F.lit("")))
    write_lines(
        pairs.select(F.concat_ws("\t", F.col("dno").cast("string"), names).alias("value")), out_path
    )
    return pairs


def mean_per_key_job(spark: SparkSession, measures_path: str, out_path: str, text: bool = False) -> None:
    """Write ``key<TAB>mean`` lines; a key whose values are all NULL has an empty mean.

    Text input is ``key,value`` lines."""
    measures = read_records(spark, measures_path, PAIR_LINE) if text else _read(spark, measures_path, "measures")
    write_lines(render_lines(group_mean(measures, "key", "value")), out_path)


def clean_arcs_job(spark: SparkSession, arcs_path: str, out_path: str, quarantine_path: str) -> None:
    """Write one row per arc: its first ``loaded_at`` and its number of ``deliveries``.

    Rows with equal source, target and creation time, or none, are deliveries of one
    arc.  The table is divided by ``day``, the UTC day of creation; arcs without a
    creation time have a part of their own.  Rows without a target go to
    ``quarantine_path`` unchanged.  Cleaning the output again changes no arc."""
    arcs = _read(spark, arcs_path, "arcs")
    merged = arcs.filter("dst IS NOT NULL").groupBy("src", "dst", "added_at").agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("deliveries")
    )
    # Sorting by day gives a busy day several tasks and every day few files.
    by_day = merged.withColumn("day", utc_day(F.col("added_at"))).repartitionByRange("day", "src", "dst")
    by_day.write.mode("errorifexists").partitionBy("day").parquet(out_path)
    arcs.filter("dst IS NULL").write.mode("errorifexists").parquet(quarantine_path)


def partition_cut_job(spark: SparkSession, adjacency_path: str, out_path: str, seeds: int = 10, max_depth: int = 8) -> None:
    """Write ``from<TAB>to<TAB>links`` lines: the links from each cluster to each other and to itself.

    The clusters are those of :func:`graph_partition_job`; vertices that no seed
    reaches form a group with an empty name."""
    adjacency = _read(spark, adjacency_path, "adjacency")
    links = adjacency_edges(adjacency)
    reached = nearest_seed_search(links, first_k_seeds(adjacency, seeds).select("id"), max_depth)
    write_records(links_between_clusters(links, reached), out_path)


def read_tab_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse tab-separated text lines back into typed columns (empty text is NULL)."""
    parts = F.split(F.col("value"), "\t", -1)
    cols = [
        F.when(F.get(parts, k) != "", F.get(parts, k)).cast(f.dataType).alias(f.name)
        for k, f in enumerate(schema.fields)
    ]
    return spark.read.text(path).select(*cols)
