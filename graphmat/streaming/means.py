"""Running mean per key of an arriving measurement stream.

The state per key is (total, values): the sum of its non-null values and their
count, kept by Spark's streaming aggregation (partial aggregates per task before
the keyed state store, so a hot key costs one row per map task).  Each batch
appends the new state of the keys it touched to a change log, so its work
follows the batch, not the number of keys.  The mean is total / values, NULL
for a key whose values are all NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphmat.streaming.versioned import ChangeLog, each_batch, start

STATE = T.StructType(
    [
        T.StructField("key", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("values", T.LongType()),
        T.StructField("mean", T.DoubleType()),
    ]
)


def means_table(spark, root: str) -> ChangeLog:
    """The (key, total, values, mean) table kept below ``root``."""
    return ChangeLog(spark, f"{root.rstrip('/')}/means", STATE, ["key"])


def with_mean(state: DataFrame) -> DataFrame:
    """Add ``mean``: total / values, NULL for a key whose values are all NULL."""
    return state.withColumn("mean", F.when(F.col("values") > 0, F.col("total") / F.col("values")))


def start_key_means(
    measures: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the mean of every key of the streamed ``(key, value)`` rows current below ``root``.

    (total, values) per key is Spark's streaming aggregation state, emitted in
    update mode; each batch appends the new state of the keys it touched."""
    state = measures.groupBy("key").agg(F.sum("value").alias("total"), F.count("value").alias("values"))
    table = means_table(measures.sparkSession, root)

    def write(changes: DataFrame, batch_id: int) -> None:
        table.write(with_mean(changes), batch_id)

    return start(state.writeStream.outputMode("update").foreachBatch(each_batch(write)), checkpoint, trigger)
