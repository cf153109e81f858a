"""Session-level helpers: where durable intermediate state lives.

Iterative jobs (breadth-first search, label propagation, PageRank) cut their
lineage every round by writing state to reliable storage, and streaming jobs keep
their progress logs there too.  The location is the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  It is read from the session; only a local-mode
session without one gets a private folder, so that notebooks and tests work out
of the box.  On a cluster an unset value is an error rather than a silent fall
back to a machine-local folder that executors cannot share.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for durable state, making sure that
    ``DataFrame.checkpoint`` writes there too."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(
                f"{_CONF_KEY} is not set; iterative and streaming jobs need a folder "
                "on storage that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="graphmat-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the checkpoint folder.

    Nothing is created here; the first writer creates it.  Returned paths are
    unique per call, so concurrent or repeated runs never collide."""
    return f"{checkpoint_root(spark)}/graphmat/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (reliable, not local)."""
    checkpoint_root(spark)


def compact_checkpoint(df: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """A reliable checkpoint that is read by as many tasks as its rows call for.

    The state of an iterative job often shrinks to a few rows that still lie in as
    many partitions as its first shuffle had; every later shuffle would then write
    files for each of them."""
    ensure_checkpointing(df.sparkSession)
    stored = df.checkpoint()
    return stored.coalesce(stored.count() // rows_per_task + 1)


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` as it reads back from Parquet files in the checkpoint folder.

    For tables that many rounds scan: columns are packed and decoded in bulk, where a
    checkpoint holds whole rows as they lie in memory."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
