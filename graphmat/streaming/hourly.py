"""Edges created per hour, counted as rows land, with a lateness limit.

A row counts toward the hour of its ``added_at`` (windows aligned to whole UTC
hours) when it lands (``loaded_at``) at most ``lateness`` after that window
ends; later rows and rows without ``added_at`` are dropped.  The rule looks at
the row alone, so the counts do not depend on how, or in which order, the stream
is cut into batches.

Spark's watermark measures lateness on the event-time column against what has
arrived before, which would drop rows that this rule counts.  The counts are
therefore a streaming aggregation without a watermark: one state row per hour.
Each batch publishes the new count of the windows it touched, which corrects what
was published before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphmat.streaming.versioned import ChangeLog, start

HOUR_MICROS = 3_600_000_000

WINDOWS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("arcs", T.LongType()),
    ]
)


def hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour holding ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def windows_table(spark, root: str) -> ChangeLog:
    """The published windows below ``root``: one row per window and batch that touched it."""
    return ChangeLog(spark, f"{root.rstrip('/')}/windows", WINDOWS, ["window_start", "window_end"])


def hourly_counts(spark, root: str) -> DataFrame:
    """(window_start, window_end, arcs): the latest count of every window."""
    return windows_table(spark, root).current()


def start_hourly_counts(
    arcs: DataFrame, root: str, checkpoint: str, lateness_hours: float = 1.0, trigger: dict | None = None
) -> StreamingQuery:
    """Count streamed arc rows per creation hour below ``root``; see the module notes."""
    start_ = hour_start(F.col("added_at"))
    in_time = F.unix_micros("loaded_at") <= F.unix_micros(start_) + F.lit(HOUR_MICROS + int(lateness_hours * HOUR_MICROS))
    counts = (
        arcs.filter(F.col("added_at").isNotNull() & in_time)
        .groupBy(start_.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("arcs"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "arcs")
    )
    table = windows_table(arcs.sparkSession, root)
    return start(counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint, trigger)
