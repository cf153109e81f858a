"""Streaming joins: employees against a fixed department table, and the
incremental product of two sparse matrices whose entries arrive mixed.

The employee join is a stream-static inner join written by Spark's Parquet file
sink, whose metadata log makes the append exactly-once.  Whether the department
side is broadcast is Catalyst's decision, taken from its measured size against
``spark.sql.autoBroadcastJoinThreshold``; larger tables are shuffle-joined.

The matrix product follows the bilinear update rule.  With A and B the entries
seen before a batch and dA, dB the batch's own entries,

    (A + dA)(B + dB) = AB + dA·B + A·dB + dA·dB,

so each batch joins only its own entries against the stored ones and adds the
three partial products to the stored product: a pair whose rows arrive in
different batches is counted by exactly one of the terms.  Repeated coordinates
of a batch are summed before the joins, which by distributivity changes neither
the sums nor which cells exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphmat.operators.matrix import partial_products, sum_cells
from graphmat.operators.relational import employee_department_pairs
from graphmat.streaming.versioned import BatchLog, VersionedTable, each_batch, start

ENTRY = T.StructType(
    [
        T.StructField("matrix", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
CELL = T.StructType(
    [T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("v", T.DoubleType())]
)


def start_employee_join(
    employees: DataFrame,
    departments: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append (dno, ename, dname) for every streamed employee row and every
    department row of its number to the Parquet table at ``path``."""
    pairs = employee_department_pairs(employees, departments)
    return start(pairs.writeStream.format("parquet").option("path", path), checkpoint, trigger)


def _tables(spark, root: str) -> tuple[BatchLog, VersionedTable]:
    root = root.rstrip("/")
    return BatchLog(spark, f"{root}/entries", ENTRY), VersionedTable(spark, f"{root}/product", CELL)


def product_table(spark, root: str) -> VersionedTable:
    """The (i, j, v) product table kept below ``root``."""
    return _tables(spark, root)[1]


def add_cells(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """(i, j, v): ``previous`` with ``delta``'s per-cell sums added; new cells inserted."""
    return (
        previous.alias("p")
        .join(sum_cells(delta).alias("d"), ["i", "j"], "full")
        .select(
            "i",
            "j",
            F.when(F.col("p.v").isNull(), F.col("d.v"))
            .when(F.col("d.v").isNull(), F.col("p.v"))
            .otherwise(F.col("p.v") + F.col("d.v"))
            .alias("v"),
        )
    )


def start_matrix_product(
    entries: DataFrame,
    root: str,
    checkpoint: str,
    left: str = "M",
    right: str = "N",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the product ``left`` x ``right`` of the streamed (matrix, i, j, v)
    entries current below ``root``; rows without a value are ignored."""
    spark = entries.sparkSession
    seen, product = _tables(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = (
            batch.filter(F.col("v").isNotNull() & F.col("matrix").isin(left, right))
            .groupBy("matrix", "i", "j")
            .agg(F.sum("v").alias("v"))
            .persist()
        )
        try:
            old = seen.read(below=batch_id)
            d_a = new.filter(F.col("matrix") == left).select("i", "j", "v")
            d_b = new.filter(F.col("matrix") == right).select("i", "j", "v")
            # Only stored entries that share an inner index with the batch can pair
            # with it; the semi-joins keep those before the products are formed.
            inner_a = d_a.select(F.col("j").alias("k")).distinct()
            inner_b = d_b.select(F.col("i").alias("k")).distinct()
            a = old.filter(F.col("matrix") == left).select("i", "j", "v")
            b = old.filter(F.col("matrix") == right).select("i", "j", "v")
            a = a.join(inner_b, a["j"] == inner_b["k"], "left_semi")
            b = b.join(inner_a, b["i"] == inner_a["k"], "left_semi")
            delta = partial_products(d_a, b).unionByName(partial_products(a, d_b)).unionByName(
                partial_products(d_a, d_b)
            )
            seen.write(new, batch_id)
            product.publish(add_cells(product.before(batch_id), delta), batch_id)
        finally:
            new.unpersist()

    return start(entries.writeStream.foreachBatch(each_batch(merge)), checkpoint, trigger)
