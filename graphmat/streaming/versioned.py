"""Tables published once per micro-batch, for idempotent ``foreachBatch`` sinks.

A :class:`VersionedTable` keeps one Parquet snapshot per batch id below its
root, ``<root>/version=<batch id>``, plus a small commit log, ``<root>/_commits``,
written after a snapshot is complete.  A batch reads the newest committed
version below its own id, computes its new state from it and writes its own
version with ``overwrite``.  When Spark replays a batch after a failure it
rewrites that same version from that same predecessor, so no batch is ever
applied twice and a half-written attempt is simply replaced.

Snapshots are never deleted by this module; retention is left to the owner of
the root folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from graphmat.sources.tables import SCHEMAS, table_path

_COMMITS = T.StructType([T.StructField("version", T.LongType(), False)])


class VersionedTable:
    """A table whose state after batch ``n`` is the snapshot ``version=n``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMITS).parquet(f"{self.root}/_commits")

    def latest(self, below: int | None = None) -> int | None:
        """Newest committed version, optionally only among versions < ``below``."""
        if below is not None and below <= 0:
            return None  # batch ids start at 0
        try:
            commits = self._commits()
            if below is not None:
                commits = commits.filter(F.col("version") < below)
            row = commits.agg(F.max("version").alias("v")).first()
        except Exception as err:  # no commit written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return None if row is None else row["v"]

    def read(self, version: int | None) -> DataFrame:
        """Snapshot ``version``; the empty table when ``version`` is None."""
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(version))

    def before(self, batch_id: int) -> DataFrame:
        """The state a batch starts from: the newest version below its id."""
        return self.read(self.latest(below=batch_id))

    def current(self) -> DataFrame:
        """The newest committed snapshot."""
        return self.read(self.latest())

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as version ``batch_id``, replacing an earlier attempt, then commit it."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(self._path(batch_id))
        self.spark.createDataFrame([(batch_id,)], _COMMITS).write.mode("append").parquet(
            f"{self.root}/_commits"
        )


class BatchLog:
    """An append-only table with one partition per batch id.

    ``write`` replaces the partition of its batch, so a replayed batch leaves
    exactly one copy of its rows; ``read`` returns every batch's rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, below: int | None = None) -> DataFrame:
        """All logged rows, or those of batches with an id below ``below``."""
        if below is not None and below <= 0:
            return self.spark.createDataFrame([], self.schema)  # batch ids start at 0
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], self.schema)
            raise
        if below is not None:
            rows = rows.filter(F.col("batch_id") < below)
        return rows.select(*self.schema.names)


class ChangeLog(BatchLog):
    """Rows changed by each batch of a keyed table; the table is the newest row per key.

    Suited to streaming aggregations in update mode, whose batches carry the new
    value of every key they touched: a batch appends only those rows, so its
    cost follows the batch, not the table, and a replay replaces its own rows."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        super().__init__(spark, root, schema)
        self.keys = list(keys)

    def current(self) -> DataFrame:
        """One row per key: the one written by the latest batch that changed it."""
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], self.schema)
            raise
        values = [n for n in self.schema.names if n not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*self.keys, *[F.col("_v")[n].alias(n) for n in values])


class KeyedTable:
    """A table with one row per key, into which each batch merges its rows.

    Rows lie in ``buckets`` by the hash of their key.  A batch rewrites only the
    buckets that it touches, below ``version=<batch id>``, and then records them in
    ``_commits``.  The table is the newest recorded version of each bucket, so a batch
    that is replayed starts from the same rows and replaces its own.

    One task rewrites a bucket: choose as many as the table needs for each to fit
    one, and keep the number for as long as the table lives."""

    _COMMIT = "bucket int, version bigint"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets

    def _newest(self, below: int | None = None) -> dict[int, int]:
        """Bucket -> its newest recorded version, at most one entry per bucket."""
        if below is not None and below <= 0:
            return {}  # batch ids start at 0
        try:
            commits = self.spark.read.schema(self._COMMIT).parquet(f"{self.root}/_commits")
        except AnalysisException as err:  # no batch has been merged yet
            if err.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        if below is not None:
            commits = commits.filter(F.col("version") < below)
        return {r["bucket"]: r["version"] for r in commits.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/version={version}/bucket={bucket}" for bucket, version in versions.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The stored rows: one per key."""
        return self._read(self._newest())

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``df``, which has one row per key, and add the new ones."""
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        touched = {r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return
        old = self._read({b: version for b, version in self._newest(below=batch_id).items() if b in touched})
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys]
        merged = old.alias("old").join(rows.alias("new"), same, "left_anti").unionByName(rows).withColumn("bucket", bucket)
        path = f"{self.root}/version={batch_id}"
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        done = self.spark.range(1).select(F.explode(F.array(*map(F.lit, sorted(touched)))).alias("bucket"), F.lit(batch_id).cast("long").alias("version"))
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")


def read_stream_table(
    spark: SparkSession, base: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table ``name`` under folder ``base`` with its declared schema.

    The path is given as a pattern that only this name matches, so a table stored
    as one file and one stored as a folder of part files both work; new files
    appearing under a folder become new micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(base, name)[:-1] + "[t]")


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start ``writer`` with progress kept at ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so its input is read once per batch.

    Micro-batch input is persisted (memory, then disk) while the function runs
    and released afterwards; a lost executor recomputes its part from the
    replayable source."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run
