"""Token-id files with fixed-width bit packing.

Each id takes as many bits as the vocabulary's largest id needs.  A file holds,
in this order:

- the ids, in blocks of a fixed number of ids that each start on a byte
- per document, its id and the position of its first token id (64-bit integers)
- per block, its first byte (64-bit integers)
- the counts of token ids, documents and blocks, the ids per block and the bits
  per id (64-bit integers), and the four bytes ``BITS``

All integers are little-endian.  Any token id is found by its block's offset, so
a reader can unpack one block or all of them with numpy.  Files are written in
ascending order of document id and listed in a manifest, a Parquet table that
Spark commits; a file that a lost executor left behind is in no manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphmat.llm.pieces import SPLIT_PATTERN, PieceEncoder, splitter

_END = b"BITS"
_BLOCK_IDS = 1 << 16
_MANIFEST = "file string, first_doc long, n_docs long, n_ids long"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids, ``bits`` each, filled up to a whole byte at the end."""
    if bits % 8 == 0:
        return ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - bits // 8 :].tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, 4 - bits // 8 :] = np.frombuffer(data, np.uint8).reshape(-1, bits // 8)
        return whole.view(">u4").ravel().astype("<u4")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(-1, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


class TokenFileWriter:
    """Writes documents' ids to an open file; ``close`` adds the offsets."""

    def __init__(self, out, bits: int):
        self._out, self._bits = out, bits
        self._held, self._n_held = [], 0
        self.docs, self._starts, self._blocks, self.n_ids, self._n_bytes = [], [], [], 0, 0

    def add(self, doc: int, ids: np.ndarray) -> None:
        self.docs.append(doc)
        self._starts.append(self.n_ids)
        self.n_ids += len(ids)
        self._held.append(ids)
        self._n_held += len(ids)
        if self._n_held >= _BLOCK_IDS:
            ready = np.concatenate(self._held)
            whole = len(ready) - len(ready) % _BLOCK_IDS
            for at in range(0, whole, _BLOCK_IDS):
                self._block(ready[at : at + _BLOCK_IDS])
            self._held, self._n_held = [ready[whole:]], len(ready) - whole

    def _block(self, ids: np.ndarray) -> None:
        self._blocks.append(self._n_bytes)
        data = pack(ids, self._bits)
        self._n_bytes += len(data)
        self._out.write(data)

    def close(self) -> None:
        if self._n_held:
            self._block(np.concatenate(self._held))
        counts = [self.n_ids, len(self.docs), len(self._blocks), _BLOCK_IDS, self._bits]
        for part in (self.docs, self._starts, self._blocks, counts):
            self._out.write(np.array(part, "<i8").tobytes())
        self._out.write(_END)
        self._out.close()


def read_documents(source) -> Iterator[tuple[int, int, np.ndarray]]:
    """(document id, position of its first token id, token ids) from an open file, in order."""
    size = source.size()
    tail = source.read_at(44, size - 44)
    if tail[-4:] != _END:
        raise ValueError("not a token file, or not a whole one")
    n_ids, n_docs, n_blocks, per_block, bits = np.frombuffer(tail[:40], "<i8").tolist()
    index = np.frombuffer(source.read_at(8 * (2 * n_docs + n_blocks), size - 44 - 8 * (2 * n_docs + n_blocks)), "<i8")
    docs, starts, blocks = index[:n_docs].tolist(), index[n_docs : 2 * n_docs].tolist(), index[2 * n_docs :].tolist()
    held, first, block = np.zeros(0, "<u4"), 0, 0
    for doc, start, stop in zip(docs, starts, [*starts[1:], n_ids]):
        parts = [held[start - first :]]
        have = first + len(held)
        while have < stop:
            count = min(per_block, n_ids - block * per_block)
            parts.append(unpack(source.read_at((count * bits + 7) // 8, blocks[block]), bits, count))
            have += count
            block += 1
        held, first = np.concatenate(parts) if len(parts) > 1 else parts[0], start
        yield doc, start, held[: stop - start]


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself if it is one."""
    spare = iter(range(256, 512))
    return [chr(b) if 33 <= b < 127 or 161 <= b < 256 and b != 173 else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def library_encoder(tokenizer: str) -> tuple[PieceEncoder, int]:
    """Encodes by a byte-level tokenizer, given as JSON; and the bits that its ids need.

    The library merges each part of a text.  Cutting texts into parts and writing
    their bytes as characters, which it does once for every text, happens here once
    for every distinct part.  Strings of special tokens are ordinary text."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    tokenize, written = model.model.tokenize, dict(enumerate(byte_alphabet()))
    # No text holds this byte, so it can stand between parts.
    between = b"\xff"

    def encode(parts: list[str]) -> list[bytes]:
        if not parts:
            return []
        words = between.join([part.encode() for part in parts]).decode("latin-1").translate(written).split(written[0xFF])
        ids = [[token.id for token in tokenize(word)] for word in words]
        packed, stops = np.array(list(chain.from_iterable(ids)), "<u4").tobytes(), [0, *accumulate(4 * len(i) for i in ids)]
        return [packed[start:stop] for start, stop in pairwise(stops)]

    return PieceEncoder(splitter(SPLIT_PATTERN), encode), (model.get_vocab_size() - 1).bit_length()


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode texts and write their ids below ``folder``, which executors must share.

    ``tokenizer`` is the JSON text of a byte-level tokenizer; strings of its
    special tokens in a text are ordinary text.  Each document ends with
    ``end_id``.  A null text has only that one.  Documents are dealt out by ranges
    of ``key``, which must be an integer without nulls; equal keys follow each
    other in any order.  Fails if the folder has a manifest already."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bits = library_encoder(tokenizer)
        store, base = fs.FileSystem.from_uri(folder)
        writer, end = None, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            if writer is None:
                store.create_dir(f"{base}/ids", recursive=True)
                name = f"ids/{uuid.uuid4().hex}.bin"
                writer = TokenFileWriter(store.open_output_stream(f"{base}/{name}"), bits)
            ids = encoder.encode_texts([t or "" for t in batch.column(1).to_pylist()])
            for doc, packed in zip(batch.column(0).to_pylist(), ids):
                writer.add(doc, np.frombuffer(packed + end, "<u4"))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "first_doc": [writer.docs[0]], "n_docs": [len(writer.docs)], "n_ids": [writer.n_ids]},
                pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
            )

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every document of the files below ``folder``, one task a file.

    ``start`` counts the token ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers."""
    # One row per file, so one task can add up their counts.
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(f"{base}/{name}") as source:
                    yield from _document_batches(read_documents(source), start)

    # All rows come from one task, which deals them out in turn; a stated number of parts is kept.
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _document_batches(docs: Iterator[tuple[int, int, np.ndarray]], start: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Batches of a few million token ids."""
    names = ["doc_id", "start", "n_tokens", "ids"]
    rows, held = [], 0
    for doc, at, ids in docs:
        rows.append((doc, start + at, len(ids), ids.tobytes()))
        held += len(ids)
        if held >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def round_trip(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): write the token files of ``docs`` and read them back."""
    write_token_files(docs, tokenizer, folder)
    return read_token_files(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
