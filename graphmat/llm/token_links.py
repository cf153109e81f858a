"""How the tokens of two tokenizers line up, and which of them go together corpus-wide.

Both tokenizers cut the same bytes, a space and the text.  Two tokens are linked
where they share bytes; places where tokens of both end cut a text into groups.

A first pass encodes the documents, stores their token ids and counts each task's
links.  The distinct pairs of ids are dealt into buckets of bounded size, and each
bucket gets a minimal perfect hash, so its counts are a plain vector with one place
per pair.  Vectors are added up in a tree: a few at a time, until each bucket has
one.  A second pass aligns the stored ids again and looks the counts up.  A bucket
also holds its pairs in the order of their numbers, which shows whether a pair that
is looked up was counted at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmat.llm.minimal_hash import MinimalHash
from graphmat.llm.pieces import PieceEncoder
from graphmat.llm.token_files import library_encoder
from graphmat.llm.words import mix
from graphmat.session import scratch_path

#: Tokens that are aligned together, which bounds the memory of a task.
_GROUP_TOKENS = 500_000
#: Pairs that a bucket holds on average, and vectors that are added up at a time.
_BUCKET_PAIRS, _BRANCHES = 1 << 15, 16
#: Buckets that a task keeps open.
_OPEN_BUCKETS = 256
#: Stands for a part whose tokens are not the bytes of the text.
_CHANGED = (-1).to_bytes(4, "little", signed=True)


def _split_at_spaces(text: str) -> list[str]:
    """The words of ``" " + text``, each without the space before it; further spaces stay with the word after them, those at the end with the last word."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [part[1:] for part in re.findall(r" +[^ ]+(?: +\Z)?| +", " " + text)]
    return text.split(" ")


def _piece_bytes(processor) -> list[bytes]:
    """The bytes that each id of a piece vocabulary stands for."""
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else b"" if processor.is_control(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


@lru_cache(maxsize=1)
def _piece_encoder(model: bytes) -> PieceEncoder:
    """Encodes by a sentencepiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    meaning = _piece_bytes(processor)

    def encode(parts: list[str]) -> list[bytes]:
        return [
            np.array(ids, "<i4").tobytes() if b"".join([meaning[i] for i in ids]) == b" " + part.encode() else _CHANGED
            for part, ids in zip(parts, processor.encode(parts, num_threads=1))
        ]

    # Words can be encoded one by one unless some piece goes on after a word's end.
    across = any(re.search("[^▁]▁", processor.id_to_piece(i)) for i in range(len(meaning)))
    return PieceEncoder((lambda text: [text]) if across else _split_at_spaces, encode)


@lru_cache(maxsize=1)
def _lengths(tokenizer: str, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes each token id of either vocabulary stands for."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(tokenizer)
    names = [first.id_to_token(i) or "" for i in range(first.get_vocab_size())]
    return np.array([len(name) for name in names]), np.array([len(b) for b in _piece_bytes(SentencePieceProcessor(model_proto=model))])


@lru_cache(maxsize=1)
def _written_ids(n_ids: int) -> list[str]:
    """Each id four times: a first token within and at the end of a group, and a second one likewise."""
    return [f"{i}{mark}" for i in range(n_ids) for mark in ",|,;"]


class TokenPair(NamedTuple):
    """A byte-level tokenizer as JSON, and a sentencepiece model that puts a space before each text."""

    tokenizer: str
    model: bytes

    def widths(self) -> list[str]:
        """The least numpy type that holds all ids of each vocabulary."""
        return ["<u2" if len(lengths) <= 1 << 16 else "<u4" for lengths in _lengths(*self)]

    def encode(self, text: Column) -> Column:
        """struct<a: binary, b: binary>: the ids of a text by both, in the types that ``widths`` states.

        A text has no ids if it is null or empty, or if either tokenizer changes its
        bytes, as some do with unusual characters."""

        @F.arrow_udf("struct<a: binary, b: binary>")
        def both(texts: pa.Array) -> pa.Array:
            rows = [t or "" for t in texts.to_pylist()]
            lengths, widths = _lengths(*self)[0], self.widths()
            packed = [], []
            pairs = zip(rows, library_encoder(self.tokenizer)[0].encode_texts([" " + t for t in rows]), _piece_encoder(self.model).encode_texts(rows))
            for row, a, b in pairs:
                whole = row and _CHANGED not in b and lengths[np.frombuffer(a, "<i4")].sum() == 1 + len(row.encode())
                for side, ids in enumerate((a, b)):
                    packed[side].append(np.frombuffer(ids if whole else b"", "<i4").astype(widths[side]).tobytes())
            return pa.StructArray.from_arrays([pa.array(one, pa.binary()) for one in packed], ["a", "b"])

        return both(text)


def _forget_encoders() -> None:
    """Free what this worker remembers of words, once all texts are encoded."""
    library_encoder.cache_clear()
    _piece_encoder.cache_clear()


class Alignment:
    """The links and groups of some documents, whose columns a and b hold the ids that ``both`` encoded."""

    def __init__(self, docs: pa.RecordBatch, both: TokenPair):
        self._lengths, widths = _lengths(*both), both.widths()
        rows = [docs.column(side).to_pylist() for side in "ab"]
        self.ids = [np.frombuffer(b"".join(rows[i]), widths[i]).astype(np.int64) for i in (0, 1)]
        self.sizes = [np.fromiter(map(len, rows[i]), np.int64, len(rows[i])) // int(widths[i][-1]) for i in (0, 1)]
        self.ends = [np.cumsum(self._lengths[i][self.ids[i]]) for i in (0, 1)]
        both = np.sort(np.concatenate(self.ends), kind="stable")
        again = both[1:] == both[:-1]
        #: Where tokens of both end: the ends of groups.
        self.common = both[1:][again]
        # Each stretch between two ends lies in one token of either kind, so it is one link.
        stretches = both[np.append(~again, True)] if len(both) else both
        self.linked = [np.searchsorted(ends, stretches) for ends in self.ends]
        self.pairs = self.ids[0][self.linked[0]] << 32 | self.ids[1][self.linked[1]]

    def per_document(self, side: int, places: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``values``, or the number of ``places``, per document; ``places`` are positions of tokens."""
        running = np.concatenate([[0], np.cumsum(np.ones(len(places), np.int64) if values is None else values)])
        stops = np.searchsorted(places, np.cumsum(self.sizes[side]))
        return np.diff(running[stops], prepend=0)

    def groups_of(self) -> np.ndarray:
        """The number of groups of every document."""
        return self.per_document(0, np.searchsorted(self.ends[0], self.common))

    def written(self) -> list[str]:
        """Each document's groups, as in ``a1,a2|b1;a3|b2,b3``."""
        group = [np.searchsorted(self.common, ends) for ends in self.ends]
        numbers = np.arange(len(self.common))
        # A group's first tokens stand before its second ones.
        place = [
            np.arange(len(group[0])) + np.searchsorted(group[1], numbers)[group[0]],
            np.arange(len(group[1])) + np.searchsorted(group[0], numbers, side="right")[group[1]],
        ]
        tokens = np.empty(len(group[0]) + len(group[1]), np.int64)
        for side in (0, 1):
            last = np.isin(self.ends[side], self.common, assume_unique=True) if side == 1 else np.append(group[0][1:] != group[0][:-1], True)[: len(group[0])]
            tokens[place[side]] = self.ids[side] * 4 + 2 * side + last
        words = list(map(_written_ids(max(map(len, self._lengths))).__getitem__, tokens.tolist()))
        stops = np.cumsum(self.sizes[0] + self.sizes[1]).tolist()
        return ["".join(words[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch (…, a, b) with a bounded number of tokens, or one document."""
    held = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = held[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(held, before + 2 * _GROUP_TOKENS, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _bucket_part(pairs: np.ndarray) -> np.ndarray:
    """What a pair's bucket follows from: an evenly spread number of 30 bits."""
    return (mix(pairs.astype(np.uint64)) >> np.uint64(34)).astype(np.int64)


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _count_links(tokens: DataFrame, both: TokenPair) -> DataFrame:
    """(part, pair, n): each task's number of links of every pair of ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_encoders()
        keys, counts, held = [], [], 0
        for batch in batches:
            for group in _groups(batch):
                found, n = np.unique(Alignment(group, both).pairs, return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held > 4_000_000:
                    found, n = _add_up(keys, counts)
                    if len(found) > 2_000_000:
                        yield from _pair_batches(found, n)
                        found, n = found[:0], n[:0]
                    keys, counts, held = [found], [n], len(found)
        if keys:
            yield from _pair_batches(*_add_up(keys, counts))

    return tokens.select("a", "b").mapInArrow(count, "part long, pair long, n long")


def _pair_batches(pairs: np.ndarray, n: np.ndarray, rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(pairs), rows):
        some = pairs[at : at + rows]
        yield pa.RecordBatch.from_arrays([pa.array(_bucket_part(some)), pa.array(some), pa.array(n[at : at + rows])], ["part", "pair", "n"])


def _row(folder: str, bucket: int) -> dict:
    """The one row of a bucket, in a folder that Spark wrote partitioned by bucket."""
    store, base = fs.FileSystem.from_uri(folder)
    files = store.get_file_info(fs.FileSelector(f"{base}/bucket={bucket}"))
    rows = [row for f in files if f.path.endswith(".parquet") for row in pq.read_table(store.open_input_file(f.path)).to_pylist()]
    (row,) = rows
    return row


def _load(folder: str, bucket: int) -> tuple[MinimalHash, np.ndarray]:
    row = _row(folder, bucket)
    sizes = np.frombuffer(row["sizes"], "<i8")
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
    return MinimalHash(bits, sizes), np.frombuffer(row["pairs"], "<i8")


@lru_cache(maxsize=_OPEN_BUCKETS)
def _open_bucket(folder: str, bucket: int) -> tuple[MinimalHash, np.ndarray, np.ndarray]:
    return *_load(f"{folder}/hashes", bucket), np.frombuffer(_row(f"{folder}/counts", bucket)["counts"], "<i8")


class PairCounts(NamedTuple):
    """Looks up corpus-wide counts in the buckets that ``count_pairs`` stored."""

    folder: str
    n_buckets: int

    def hash_of(self, bucket: int) -> tuple[MinimalHash, np.ndarray]:
        """A bucket's hash, and its pairs in the order of their numbers."""
        return _load(f"{self.folder}/hashes", bucket)

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The counts of distinct pairs; a pair that was never counted is an error."""
        out, buckets = np.zeros(len(pairs), np.int64), _bucket_part(pairs) % self.n_buckets
        order = np.argsort(buckets, kind="stable")
        cuts = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=-1))
        for start, stop in zip(cuts, cuts[1:]):
            some = order[start:stop]
            numbers, keys, counts = _open_bucket(self.folder, int(buckets[some[0]]))
            number = numbers.number(pairs[some])
            if (number < 0).any() or (keys[number] != pairs[some]).any():
                raise ValueError("a pair of tokens that was not counted")
            out[some] = counts[number]
        return out


def _hashed(bucket: pa.Table) -> pa.Table:
    """A bucket's distinct pairs as one row: their hash, and the pairs in its order."""
    pairs = bucket.column("pair").to_numpy()
    found = MinimalHash.of(pairs)
    ordered = np.empty(len(pairs), "<i8")
    ordered[found.number(pairs)] = pairs
    row = {"bucket": bucket.column("bucket")[0].as_py(), "bits": np.packbits(found.bits).tobytes(), "sizes": found.sizes.astype("<i8").tobytes(), "pairs": ordered.tobytes()}
    return pa.Table.from_pylist([row], pa.schema([("bucket", pa.int64()), ("bits", pa.binary()), ("sizes", pa.binary()), ("pairs", pa.binary())]))


_VECTOR = pa.schema([("bucket", pa.int64()), ("branch", pa.int64()), ("counts", pa.binary())])


def _vector(bucket: int, branch: int, counts: np.ndarray) -> pa.Table:
    return pa.Table.from_pylist([{"bucket": bucket, "branch": branch, "counts": counts.astype("<i8").tobytes()}], _VECTOR)


def count_pairs(tokens: DataFrame, both: TokenPair) -> tuple[PairCounts, np.ndarray]:
    """The corpus-wide count of every pair of linked ids, stored in the shared checkpoint
    folder, and the highest count of each second id."""
    spark = tokens.sparkSession
    folder = scratch_path(spark, "token-links")
    _count_links(tokens, both).withColumn("task", F.spark_partition_id().cast("long")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    distinct = links.groupBy("part", "pair").agg(F.count("*").alias("n_tasks")).checkpoint()
    n_buckets = distinct.count() // _BUCKET_PAIRS + 1
    bucket = F.pmod("part", F.lit(n_buckets)).alias("bucket")
    schema = "bucket long, bits binary, sizes binary, pairs binary"
    distinct.select(bucket, "pair").groupBy("bucket").applyInArrow(_hashed, schema).write.partitionBy("bucket").parquet(f"{folder}/hashes")
    counts = PairCounts(folder, n_buckets)

    def vector(group: pa.Table) -> pa.Table:
        numbers, pairs = counts.hash_of(first := group.column("bucket")[0].as_py())
        at = numbers.number(group.column("pair").to_numpy())
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, at, group.column("n").to_numpy())
        return _vector(first, group.column("branch")[0].as_py(), total)

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), "<i8") for v in group.column("counts"))
        return _vector(group.column("bucket")[0].as_py(), group.column("branch")[0].as_py(), total)

    branch = F.floor(F.col("task") / _BRANCHES).alias("branch")
    wide = "bucket long, branch long, counts binary"
    vectors = links.select(bucket, branch, "pair", "n").groupBy("bucket", "branch").applyInArrow(vector, wide).checkpoint()
    while vectors.filter("branch > 0").limit(1).count():
        level = vectors.withColumn("branch", F.floor(F.col("branch") / _BRANCHES))
        vectors = level.groupBy("bucket", "branch").applyInArrow(add, wide).checkpoint()
    vectors.select("bucket", "counts").write.partitionBy("bucket").parquet(f"{folder}/counts")
    return counts, _highest(vectors, counts, len(_lengths(*both)[1]))


def _highest(vectors: DataFrame, counts: PairCounts, n_ids: int) -> np.ndarray:
    """The highest count of each second id; a vocabulary has few enough ids for one array."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                most = np.zeros(n_ids, np.int64)
                np.maximum.at(most, counts.hash_of(bucket)[1] & 0xFFFFFFFF, np.frombuffer(found, "<i8"))
                ids = np.flatnonzero(most)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(most[ids])], ["id", "most"])

    best = np.zeros(n_ids, np.int64)
    found = vectors.select("bucket", "counts").mapInArrow(highest, "id long, most long").groupBy("id").agg(F.max("most"))
    for number, most in found.toLocalIterator():
        best[number] = most
    return best


_REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_documents(docs: DataFrame, both: TokenPair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two tokenizers' ids line up in every document.

    n_a and n_b count its tokens, n_groups the stretches between places where
    tokens of both end, n_links the pairs of tokens that share bytes.  A pair of ids
    counts as often as it is linked in the corpus: count_sum adds that up over the
    document's links, and n_best counts the links whose pair has the highest count of
    its second id, ties included.  ``groups`` is written ``a1,a2|b1;a3|b2,b3``.  A text
    without ids (see ``TokenPair.encode``) has zeros and an empty ``groups``."""
    spark = docs.sparkSession
    coded = docs.select(F.col(key).cast("long").alias("doc_id"), both.encode(F.col(text)).alias("ids"))
    coded.select("doc_id", "ids.*").write.option("compression", "zstd").parquet(path := scratch_path(spark, "token-pairs"))
    tokens = spark.read.parquet(path)
    counts, best = count_pairs(tokens, both)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_encoders()
        for batch in batches:
            for group in _groups(batch):
                found = Alignment(group, both)
                pairs, place = np.unique(found.pairs, return_inverse=True)
                n = counts.look_up(pairs)
                top = n == best[pairs & 0xFFFFFFFF]
                columns = [
                    *found.sizes, found.groups_of(), found.per_document(0, found.linked[0]),
                    found.per_document(0, found.linked[0], top[place]), found.per_document(0, found.linked[0], n[place]),
                ]
                yield pa.RecordBatch.from_arrays(
                    [group.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(found.written(), pa.string())],
                    [column.split()[0] for column in _REPORT.split(", ")],
                )

    return tokens.mapInArrow(report, _REPORT)
