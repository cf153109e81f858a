"""Ranked word search: the best documents for each of a set of query texts.

One pass over the texts counts, for every document, the terms that any query has.
A second pass over these counts takes documents in segments.  In a segment each
term has a bitmap of the documents that hold it.  For one query, its terms' bitmaps
turned on their side give every document a mask of the terms it matches, and
documents with equal masks form a group.  No document scores above the sum of its
terms' highest scores in the segment, so groups are scored in falling order of that
sum, until it lies below the best results found so far.  Every task reports its best
results for each query, and Spark ranks them.

The queries go to the tasks in blocks of bounded size; each block reads the
documents once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphmat.session import scratch_path

#: Bytes that belong to terms: digits, letters (A-Z in lower case) and all characters beyond ASCII.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Terms of the queries that are searched together, and of the documents that are counted together.
_BLOCK_TERMS, _GROUP_TERMS = 1 << 16, 2_000_000
#: Documents in a segment.
_SEGMENT = 8192
#: Documents that are scored first; each further step takes four times as many.
_FIRST = 64
_FOUND = "item_no int, item_id long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; a null text has none."""
    return (text or "").encode().translate(_FOLD).split()


def _count_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> pa.StructArray:
    """How many terms each text has, which of the vocabulary's are among them, and how often."""
    sizes, numbers, found, counts = [], [], [], []

    def count(group: list[list[bytes]]) -> None:
        lengths = [len(one) for one in group]
        number = np.fromiter((n for one in group for n in map(vocabulary.get, one, repeat(-1))), np.int64, sum(lengths))
        place = np.repeat(np.arange(len(group)), lengths)[number >= 0]
        pairs, times = np.unique(place * len(vocabulary) + number[number >= 0], return_counts=True)
        sizes.extend(lengths)
        found.append(np.bincount(pairs // max(len(vocabulary), 1), minlength=len(group)))
        numbers.append(pairs % max(len(vocabulary), 1))
        counts.append(times)

    group, held = [], 0
    for text in texts:
        group.append(terms(text.as_py()))
        held += len(group[-1])
        if held >= _GROUP_TERMS:
            count(group)
            group, held = [], 0
    count(group)
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(found))]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part), pa.int32())) for part in (numbers, counts)]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n_terms", "terms", "counts"])


class _Segment:
    """Some thousand documents: what each term is worth in each of them, and a bitmap for each term."""

    def __init__(self, docs: np.ndarray, n_terms: np.ndarray, starts: np.ndarray, terms_: np.ndarray, counts: np.ndarray, weights: np.ndarray, n_docs: int, all_terms: int):
        self.docs, self.starts, self.terms = docs, starts, terms_
        place = np.repeat(np.arange(len(docs)), np.diff(starts))
        long_ = 100 - 75 + 75 * n_terms * n_docs // max(all_terms, 1)
        self.worth = weights[terms_] * (1_000_000_000 * counts // (1000 * counts + 8 * long_[place]))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, terms_, self.worth)
        self._bits = np.zeros((len(weights), -(-len(docs) // 8)), np.uint8)
        np.bitwise_or.at(self._bits, (terms_, place >> 3), np.uint8(128) >> (place & 7).astype(np.uint8))

    def groups(self, query: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, bounds): the documents that match, those with equal masks together,
        and the highest score that each one's mask allows, falling."""
        masks = np.packbits(np.unpackbits(self._bits[query], axis=1, count=len(self.docs)), axis=0)
        masks = np.pad(masks, ((0, -len(masks) % 8), (0, 0)))
        group = np.zeros(len(self.docs), np.int64)
        for word in np.ascontiguousarray(masks.T).view(np.uint64).T:
            # Numbering each word's values keeps the joint number within 64 bits.
            values, number = np.unique(word, return_inverse=True)
            first, group = np.unique(group * len(values) + number, return_index=True, return_inverse=True)[1:]
        matched = np.unpackbits(masks[:, first], axis=0, count=len(query))
        bounds = (times * self.most[query]) @ matched.astype(np.int64)
        order = np.lexsort((group, -bounds[group]))
        order = order[bounds[group[order]] > 0]
        return order, bounds[group[order]]

    def scores(self, places: np.ndarray, worth_of: np.ndarray) -> np.ndarray:
        """The scores of some documents that each hold a term; ``worth_of`` says how often the query has each term."""
        sizes = self.starts[places + 1] - self.starts[places]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[places] - first, sizes)
        return np.add.reduceat(self.worth[at] * worth_of[self.terms[at]], first)


class _Best:
    """The best results of one query so far: highest score first, then the smallest document id."""

    def __init__(self, most: int):
        self._most = most
        self.docs, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort((docs, -scores))[: self._most]
        self.docs, self.scores = docs[order], scores[order]

    def may_take(self, score: int) -> bool:
        return len(self.scores) < self._most or score >= self.scores[-1]


def _search(segment: _Segment, query: np.ndarray, times: np.ndarray, best: _Best) -> None:
    order, bounds = segment.groups(query, times)
    worth_of = np.zeros(len(segment.most), np.int64)
    worth_of[query] = times
    start, step = 0, _FIRST
    while start < len(order) and best.may_take(bounds[start]):
        # A whole step is scored at once, with the rest of its last mask's group.
        stop = int(np.searchsorted(-bounds, -bounds[min(start + step, len(order)) - 1], side="right"))
        best.add(segment.docs[order[start:stop]], segment.scores(order[start:stop], worth_of))
        start, step = stop, 4 * step


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The queries (id, terms) in blocks of bounded size; one may exceed it by its last query."""
    block, held = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, terms(text)))
        held += len(block[-1][1])
        if held >= _BLOCK_TERMS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({term for _, found in block for term in found}))}

    @F.arrow_udf("struct<n_terms: long, terms: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        return _count_terms(texts, vocabulary)

    docs.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*").write.parquet(path := scratch_path(spark, "term-counts"))
    index = spark.read.parquet(path)
    n_docs, all_terms = index.filter("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for number, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held_by[number] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    queries = [np.unique([vocabulary[term] for term in found], return_counts=True) for _, found in block]
    names = [item for item, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(most) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, _SEGMENT):
                doc, n_terms, found, counts = batch.slice(at, _SEGMENT).columns
                starts = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
                values = [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (doc, n_terms, found.flatten(), counts.flatten())]
                segment = _Segment(values[0], values[1], starts, *values[2:], weights, n_docs, all_terms)
                for (query, times), one in zip(queries, best):
                    if len(query):
                        _search(segment, query, times, one)
        sizes = [len(one.docs) for one in best]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(best)), sizes), pa.int32()),
                pa.array([name for name, size in zip(names, sizes) for _ in range(size)], pa.int64()),
                pa.array(np.concatenate([one.docs for one in best]), pa.int64()),
                pa.array(np.concatenate([one.scores for one in best]), pa.int64()),
            ],
            ["item_no", "item_id", "doc_id", "score"],
        )

    # Only documents that hold a term can score.
    found = index.filter("doc_id is not null and size(terms) > 0").mapInArrow(search, _FOUND)
    place = F.row_number().over(Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` highest-scoring documents of every item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term is a run of
    letters, digits and characters beyond ASCII, A-Z in lower case.  Its weight falls
    with the number of documents that hold it; its score in a document rises with its
    occurrences there, less so in long documents.  Scores are whole numbers; equal
    ones rank by the smaller doc_id.

    An item without terms, or whose terms no document has, gives no rows.  Items that
    repeat both id and text are searched once; one id with several texts gets a
    ranking for each.  Documents without an id count in the weights but aren't
    ranked; rows that repeat an id are ranked each on its own."""
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(wanted):
        result = result.unionByName(_search_block(texts, block, most))
    return result
