"""WARC archives of web pages, written and read as streams.

Reading gives a table of chunks: one row per piece of a record's payload, named by
the record's id and the piece's number.  Each row also holds the size and digest of
the payload up to its end, so a record's last row describes all of it and nothing
ever gathers a record in one place.  Payloads of any size pass through tasks one
chunk at a time.

Pages with equal payloads are stored once.  The one with the largest id is a
response; the others are revisits, which repeat its HTTP head and refer to it.

Each task writes gzip-compressed files, cut at a given size.  Spark commits a
manifest of them; a file that a lost executor left behind is in no manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmat.operators.skew import attach_groups

_RECORD_URN = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, n_records long"
_CHUNKS = "record_id string, record_type string, url string, refers_to string, chunk_no long, data binary, payload_bytes long, payload_digest string, last boolean"
_NAMES = [column.split()[0] for column in _CHUNKS.split(", ")]
#: Characters of a URL that stay as they are; others, such as line ends, are percent-encoded.
_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"
#: Bytes of payload that a batch of chunks may hold.
_BATCH_BYTES = 8 << 20


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


class ArchiveWriter:
    """Writes records to an open file, each as a gzip member of its own."""

    def __init__(self, out, date: str, chunk_bytes: int):
        self._out, self._date, self._chunk = out, date, chunk_bytes
        self.n_records, self.n_bytes = 0, 0
        self._record("warcinfo", f"urn:uuid:{uuid.uuid4()}", {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n", memoryview(b""))

    def page(self, key: int | None, url: str | None, payload: memoryview, digest: bytes, first: int | None) -> None:
        """A response, or a revisit of page ``first`` if there is one."""
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        fields = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{_base32(digest)}"}
        if url:
            fields["WARC-Target-URI"] = urllib.parse.quote(url, safe=_URL_SAFE)
        name = _RECORD_URN + (f"without-id:{uuid.uuid4()}" if key is None else str(key))
        if first is None:
            self._record("response", name, fields, head, payload)
        else:
            self._record("revisit", name, fields | {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<{_RECORD_URN}{first}>"}, head, payload[:0])
        self.n_records += 1

    def _record(self, kind: str, name: str, fields: dict[str, str], head: bytes, payload: memoryview) -> None:
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": self._date, **fields, "Content-Length": str(len(head) + len(payload))}
        member = zlib.compressobj(1, zlib.DEFLATED, 31)
        self._write(member.compress("WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + head))
        for at in range(0, len(payload), self._chunk):
            self._write(member.compress(payload[at : at + self._chunk]))
        self._write(member.compress(b"\r\n\r\n") + member.flush())

    def _write(self, data: bytes) -> None:
        self.n_bytes += len(data)
        self._out.write(data)


def _fields(stream) -> tuple[dict[str, str], int]:
    """The ``name: value`` lines up to an empty one, names in lower case, and how many bytes they took."""
    fields, taken = {}, 0
    while line := stream.readline():
        taken += len(line)
        if not line.strip():
            return fields, taken
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    raise ValueError("the archive ends within a record")


def read_chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of the chunk table from an uncompressed archive; a record without payload has one row.

    Raises an error if the archive is cut off or a payload doesn't match its digest."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields, _ = _fields(stream)
        left, http = int(fields["content-length"]), {}
        if fields.get("content-type", "").startswith("application/http") and left:
            left -= len(stream.readline())
            http, taken = _fields(stream)
            left -= taken
        refers_to = fields.get("warc-refers-to", "").strip("<>") or None
        record = (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), refers_to)
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        if fields["warc-type"] == "revisit":
            stream.read(left)
            yield *record, 0, b"", int(http.get("content-length", 0)), stated, True
            continue
        digest, n_bytes, number = hashlib.sha1(), 0, 0
        while number == 0 or left:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError("the archive ends within a record")
            digest.update(data)
            n_bytes += len(data)
            left -= len(data)
            so_far = _base32(digest.digest())
            if not left and len(stated) == 32 and stated != so_far:
                raise ValueError(f"the payload of {record[0]} doesn't match its digest")
            yield *record, number, data, n_bytes, so_far, not left
            number += 1


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(key, digest, first): the pages whose payload is that of page ``first``, which has a larger id."""
    # No texts from here on: a payload that a third of all pages have stays a matter of small rows.
    slim = pages.filter(F.col("key").isNotNull() & (F.octet_length("payload") >= least_bytes)).select("key", "digest")
    groups = slim.groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return attach_groups(slim, groups, "digest", "n", "key", pages.count()).filter("key < first").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1 << 30,
    chunk_bytes: int = 1 << 20,
) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``, which executors must share.

    The payload is the html in UTF-8; null is empty.  Payloads of fewer than
    ``least_bytes`` are always responses.  So is a page without an id, which no
    revisit refers to.  Rows that repeat both id and payload are alike: all
    responses or all revisits.  ``date`` is the time of capture that every record
    states.  A file is closed once it has ``file_bytes``.  Fails if the folder has a
    manifest already."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        writer, out, done = None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                if writer is None:
                    store.create_dir(f"{base}/archives", recursive=True)
                    name = f"archives/{uuid.uuid4().hex}.warc.gz"
                    # The name ends in .gz, but records are compressed one by one here.
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                    writer = ArchiveWriter(out, date, chunk_bytes)
                key, url, payload, digest, first = (column[i] for column in batch.columns)
                writer.page(key.as_py(), url.as_py(), memoryview(payload.as_buffer()), digest.as_py(), first.as_py())
                if writer.n_bytes >= file_bytes:
                    out.close()
                    done.append((name, writer.n_records))
                    writer = None
        if writer is not None:
            out.close()
            done.append((name, writer.n_records))
        files, counts = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64())], ["file", "n_records"])

    payload = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("long").alias("key"), "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    records = named.join(_revisits(named, least_bytes), ["key", "digest"], "left").select("key", "url", "payload", "digest", "first")
    records.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = 1 << 20) -> DataFrame:
    """The chunk table of all archives below ``folder``, one task a file.

    record_id, record_type, url and refers_to repeat on every row of a record;
    chunk_no counts from 0; data is a piece of the payload.  payload_bytes and
    payload_digest (SHA-1 in base 32) cover the payload up to the end of that piece,
    all of it where ``last`` is true.  A revisit has one row without data, which
    states the size and digest of the payload that it stands for."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as source, gzip.GzipFile(fileobj=source) as stream:
                    yield from _chunk_batches(read_chunks(io.BufferedReader(stream), chunk_bytes))

    # All rows come from one task, which deals them out in turn; a stated number of parts is kept.
    return manifest.select("file").coalesce(1).repartition(max(1, manifest.count())).mapInArrow(read, _CHUNKS)


def _chunk_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    group, held = [], 0
    for row in rows:
        group.append(row)
        held += len(row[5]) + 200
        if held >= _BATCH_BYTES:
            yield _batch(group)
            group, held = [], 0
    if group:
        yield _batch(group)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"chunk_no": pa.int64(), "data": pa.binary(), "payload_bytes": pa.int64(), "last": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(name, pa.string())) for name, c in zip(_NAMES, zip(*rows))], _NAMES)


def page_records(chunks: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to): one row per page of a chunk table.

    A page that was written without an id has none here."""
    def page_of(record: str):
        return F.regexp_extract(record, f"^{_RECORD_URN}(-?[0-9]+)$", 1).try_cast("long")

    whole = chunks.filter(F.col("last") & F.col("record_id").startswith(_RECORD_URN))
    return whole.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))
