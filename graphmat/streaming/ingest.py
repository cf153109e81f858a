"""Ingest of edge-list text lines as they arrive.

Valid lines are appended to an edge table (file_name, line_no, src, dst) and
rejected lines, unchanged, to a quarantine table, both in one pass over each
micro-batch.  The grammar is the strict edge-line reader's.  A line delivered
twice (the same file and line number) is ingested once: Spark's streaming
de-duplication keeps the seen (file, line) keys in its state store, so copies in
later batches are recognised too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from graphmat.sources import text
from graphmat.sources.tables import SCHEMAS
from graphmat.streaming.versioned import BatchLog, each_batch, start

EDGE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]
)


def ingest_tables(spark, root: str) -> tuple[BatchLog, BatchLog]:
    """The (edges, quarantine) tables kept below ``root``."""
    root = root.rstrip("/")
    return BatchLog(spark, f"{root}/edges", EDGE), BatchLog(spark, f"{root}/quarantine", SCHEMAS["raw_lines"])


def start_edge_ingest(
    lines: DataFrame,
    root: str,
    checkpoint: str,
    drop_copies: bool = True,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse streamed raw lines of kind ``edges`` into the tables below ``root``."""
    edges, quarantine = ingest_tables(lines.sparkSession, root)
    lines = lines.filter(F.col("kind") == "edges")
    if drop_copies:
        lines = lines.dropDuplicates(["file_name", "line_no"])

    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = text.read_edges(batch)
        edges.write(parsed.filter("ok").select("file_name", "line_no", "src", "dst"), batch_id)
        quarantine.write(text.bad_lines(batch), batch_id)

    return start(lines.writeStream.foreachBatch(each_batch(route)), checkpoint, trigger)
