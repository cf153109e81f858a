"""Pick training documents that resemble a target set, by importance resampling.

Two models describe texts: one the target documents, one the whole corpus.  Each
is a distribution over hashed single words and word pairs.  A document's weight is
the ratio of its likelihood under the two.  Adding Gumbel noise to the log-weights
and keeping the largest sums draws documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmat.llm.words import run_hashes, word_hashes
from graphmat.session import ensure_checkpointing

#: Buckets that the hashes of words and word pairs share.
BUCKETS = 1 << 16


def _grams(words: np.ndarray) -> np.ndarray:
    """Buckets of a text's words and pairs of neighbouring words."""
    both = np.concatenate([run_hashes(words, 1), run_hashes(words, 2)])
    return (both >> np.uint64(48)).astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """(bucket, raw, target): how often each bucket occurs in all of ``docs`` (text,
    is_target), and in its target documents.  Counted per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for words, is_target in zip(word_hashes(batch.column(0).to_pylist()), batch.column(1).to_pylist()):
                grams = _grams(words)
                np.add.at(counts[0], grams, 1)
                if is_target:
                    np.add.at(counts[1], grams, 1)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "target"])

    found = docs.select("text", "is_target").mapInArrow(count, "bucket long, raw long, target long")
    return found.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Log of target over corpus probability per bucket: one bounded array on the driver."""
    table = np.full((2, BUCKETS), smoothing)
    for row in counts.toLocalIterator():
        table[:, row["bucket"]] += row["raw"], row["target"]
    raw, target = np.log(table / table.sum(axis=1, keepdims=True))
    return (target - raw).astype(np.float32)


def importance_weights(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, log_weight): the sum of the log ratios of a text; 0 without words."""

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[_grams(words)].sum(dtype=np.float64)) for words in word_hashes(texts.to_pylist())], pa.float64())

    return docs.select(key, log_weight(text).alias("log_weight"))


def largest(rows: DataFrame, column: str, key: str, k: int, close: int = 10_000) -> DataFrame:
    """Add ``kept``: whether a row is among the ``k`` with the largest ``column``.

    The limit is found by counting rows in ever narrower ranges, so no task sorts
    the table; only the last few rows around the limit are sorted.  Equal values
    are taken by the smallest ``key``.  Pass a stored table: it is read repeatedly."""
    n, low, high = rows.agg(F.count("*"), F.min(column), F.max(column)).first()
    if k <= 0 or k >= n:
        return rows.withColumn("kept", F.lit(k > 0))
    above, cells = 0, 1000
    while True:
        step = (high - low) / cells
        if step <= 0 or low + step == low:
            break
        cell = F.least(F.floor((F.col(column) - low) / step), F.lit(cells - 1)).alias("cell")
        inside = rows.filter(F.col(column).between(low, high)).groupBy(cell).agg(F.count("*"), F.min(column), F.max(column))
        for _, count, least, most in sorted(inside.collect(), reverse=True):
            if above + count >= k:
                low, high = least, most
                break
            above += count
        if count <= close:
            break
    last = rows.filter(F.col(column).between(low, high)).orderBy(F.desc(column), key).limit(k - above)
    value, at = last.orderBy(column, F.desc(key)).select(column, key).first()
    return rows.withColumn("kept", (F.col(column) > value) | ((F.col(column) == value) & (F.col(key) <= at)))


def resample(docs: DataFrame, labels: DataFrame, target_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, sampling_key, kept): draw documents like the good ones.

    ``labels`` has doc_id, quality and toxic.  The target model is fitted on at most
    ``target_rows`` documents labelled good and not toxic, chosen by hash; the model
    of the corpus counts all documents.  As many documents are drawn as the labels
    say are good: their share among labelled rows times all documents.  Null texts
    count as empty.  Without any label, nothing is kept."""
    ensure_checkpointing(docs.sparkSession)
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    n_labels, n_good = labels.agg(F.count("*"), F.count_if(good)).first()
    sample = labels.filter(good).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(target_rows)
    marked = docs.join(F.broadcast(sample.select("doc_id", F.lit(True).alias("is_target"))), "doc_id", "left")
    ratios = log_ratios(gram_counts(marked))
    # Gumbel noise from a hash of the id, so that a rerun draws the same documents.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed + 1)), 11) + 0.5) / float(1 << 53)
    weighed = importance_weights(docs, ratios).withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    k = round(weighed.count() * n_good / n_labels) if n_labels else 0
    return largest(weighed, "sampling_key", "doc_id", k)
