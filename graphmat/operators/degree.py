"""Degree statistics and edge/adjacency reshaping.

Edge rows count individually: repeated rows, parallel edges and loops all add
to a degree, and a vertex without an out-edge has no out-degree row (there is no
degree-0 bucket).  Every count is a ``groupBy`` that Spark executes as a partial
aggregate before the shuffle and a final aggregate after it, so a hub that owns
a large share of the edges costs one pre-aggregated row per map task, not a hot
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def edges_of(arcs: DataFrame) -> DataFrame:
    """The edges of a delivered arc table: rows with a target, as (src, dst)."""
    return arcs.filter(F.col("dst").isNotNull()).select("src", "dst")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("int"))


def value_histogram(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Rows per distinct value of ``column`` (NULL is one more value); no binning."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def out_degree(edges: DataFrame) -> DataFrame:
    """(id, degree): edge rows per source vertex."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """(id, degree): edge rows per target vertex."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """(degree, n): number of source vertices having each out-degree."""
    return value_histogram(out_degree(edges), "degree")


def in_degree_distribution(edges: DataFrame) -> DataFrame:
    """(degree, n): number of target vertices having each in-degree."""
    return value_histogram(in_degree(edges), "degree")


def distinct_neighbour_out_degree(edges: DataFrame) -> DataFrame:
    """(id, neighbours): distinct targets per source.

    Planned as two aggregations, first on (src, dst) and then on src, so the
    distinct pairs of a hub spread over all reducers before they are counted."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count_distinct("dst").alias("neighbours"))


def top_hubs(edges: DataFrame, k: int = 20) -> DataFrame:
    """(rank, id, degree): the k vertices of largest out-degree, ties to the smaller id.

    The limit is planned as a per-partition top-k followed by a merge of at most
    k rows per partition; only those k rows are ranked."""
    top = out_degree(edges).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
    order = Window.orderBy(F.col("degree").desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "id", "degree")


def degree_distribution_per_day(arcs: DataFrame) -> DataFrame:
    """(day, degree, n): out-degree distribution of the edges created on each UTC day."""
    daily = (
        arcs.filter(F.col("dst").isNotNull() & F.col("added_at").isNotNull())
        .groupBy(utc_day(F.col("added_at")).alias("day"), "src")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    return daily.groupBy("day", "degree").agg(F.count(F.lit(1)).alias("n"))


def edges_to_adjacency(edges: DataFrame) -> DataFrame:
    """(id, adjacent): every target of each source, repeats kept, sorted ascending.

    Parallel edges are first collapsed into (dst, multiplicity) pairs with a
    partial aggregate, so only distinct neighbours travel to the reducer that
    builds a vertex's list; the repeats are restored when the list is built."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k"))
    return pairs.groupBy(F.col("src").alias("id")).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("dst", "k"))),
                lambda p: F.array_repeat(p["dst"], p["k"].cast("int")),
            )
        ).alias("adjacent")
    )


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """(line_no, pos, src, dst): one edge per listed neighbour, pos 1-based."""
    return adjacency.select(
        "line_no", F.col("id").alias("src"), F.posexplode("adjacent").alias("p", "dst")
    ).select("line_no", (F.col("p") + 1).alias("pos"), "src", "dst")


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """(src, dst) edges of an adjacency table: every listed neighbour of every line."""
    return adjacency.select(F.col("id").alias("src"), F.explode("adjacent").alias("dst"))


def adjacency_degree_distribution(adjacency: DataFrame) -> DataFrame:
    """(degree, n) over ids, degree being the total list length of all their lines.

    Works on list sizes, so no list is exploded."""
    degrees = (
        adjacency.groupBy("id")
        .agg(F.sum(F.size("adjacent")).cast("bigint").alias("degree"))
        .filter(F.col("degree") > 0)
    )
    return value_histogram(degrees, "degree")


def adjacency_repeated_ids(adjacency: DataFrame) -> DataFrame:
    """(id, lines, neighbours, first_line_no) for ids described by several lines."""
    return (
        adjacency.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.size("adjacent")).cast("bigint").alias("neighbours"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.col("lines") > 1)
    )


def arcs_validation_summary(arcs: DataFrame) -> DataFrame:
    """One-row quality profile of a delivered arc table.

    Three aggregation levels instead of several distinct aggregates: rows are
    first grouped whole (counting copies), then per source, then globally.  Each
    level is a partial-then-final aggregate, so no level needs more than a
    pre-aggregated row per group and map task."""
    late = F.col("added_at").isNotNull() & (
        F.unix_micros("loaded_at") - F.unix_micros("added_at") > F.lit(3_600_000_000)
    )
    flags = {
        "edges": F.col("dst").isNotNull(),
        "null_dst": F.col("dst").isNull(),
        "null_added_at": F.col("added_at").isNull(),
        "loops": F.col("dst").isNotNull() & (F.col("dst") == F.col("src")),
        "late_rows": late,
    }
    rows = arcs.groupBy("src", "dst", "added_at", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    weighted = [F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name) for name, cond in flags.items()]
    per_source = rows.groupBy("src").agg(
        F.sum("copies").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *weighted,
    )
    totals = per_source.agg(
        F.sum("total_rows").alias("total_rows"),
        *[F.sum(name).alias(name) for name in ("edges", "null_dst", "null_added_at", "loops")],
        F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.count(F.lit(1)).alias("distinct_sources"),
    )
    return totals.select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("total_rows", "edges", "null_dst", "null_added_at", "loops")
        ],
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
        .cast("bigint")
        .alias("repeated_rows"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        F.col("distinct_sources").cast("bigint"),
    )


def reciprocal_arcs(edges: DataFrame) -> DataFrame:
    """(id, targets, reciprocated): distinct non-loop targets per source, and
    how many of them have an edge back to the source.

    Distinct pairs are matched with their reversal by a join on the whole pair,
    so every join key is unique and a hub's pairs spread over all tasks."""
    pairs = edges.filter(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    return (
        pairs.join(back, ["src", "dst"], "left")
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("targets"), F.count("back").alias("reciprocated"))
    )


def daily_out_degree_change(arcs: DataFrame) -> DataFrame:
    """(id, day, degree, change): out-degree of each source on each UTC day it
    created edges, and the change from its previous such day (NULL on its first).

    Edges are counted per (source, day) first, a partial-then-final aggregate;
    the window then sees one row per source and active day, so even a hub
    contributes only as many rows as it has active days."""
    daily = (
        arcs.filter(F.col("dst").isNotNull() & F.col("added_at").isNotNull())
        .groupBy(F.col("src").alias("id"), utc_day(F.col("added_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    previous = F.lag("degree").over(Window.partitionBy("id").orderBy("day"))
    return daily.select("id", "day", "degree", (F.col("degree") - previous).alias("change"))
