"""Web archives read back, on small pages made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from graphmat.llm import warc

PAGES = "page_id long, url string, html string, record_type string"


def expected(pages: list[tuple], least_bytes: int) -> Counter:
    largest = defaultdict(int)
    for page, _, html, _ in pages:
        if page is not None:
            largest[html or ""] = max(largest[html or ""], page)
    out = []
    for page, _, html, _ in pages:
        data = (html or "").encode()
        first = largest[html or ""]
        again = page is not None and page < first and len(data) >= least_bytes
        out.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None))
    return Counter(out)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_pages_read_back(spark, tmp_out, least_bytes):
    pages = [(i, f"http://a.example/{i}", "<p>copy</p>" if i % 3 else f"<p>{i}</p>", "x") for i in range(60)]
    pages += [
        (100, None, None, None), (101, "", "", None), (102, "http://b.example/\r\nWARC-Type: x é", "WARC/1.1\r\n\r\n", "x"),
        (103, "u", "é漢\0" * 5000, "x"), (104, "u", "abc", "x"), (105, "u", "abc", "x"), (3, "again", "<p>3</p>", "x"), (None, "u", "<p>copy</p>", "x"),
    ]
    warc.write_archives(spark.createDataFrame(pages, PAGES).repartition(3), tmp_out, least_bytes, file_bytes=900, chunk_bytes=1000)
    chunks = warc.read_archives(spark, tmp_out, chunk_bytes=1000)
    assert Counter(map(tuple, warc.page_records(chunks).collect())) == expected(pages, least_bytes)
    long_one = chunks.filter("record_id = 'urn:page:103'").orderBy("chunk_no").collect()
    data = b"".join(row["data"] for row in long_one)
    assert data.decode() == "é漢\0" * 5000 and len(long_one) == 30
    for i, row in enumerate(long_one):
        so_far = data[: 1000 * (i + 1)]
        assert (row["chunk_no"], row["payload_bytes"], row["last"]) == (i, len(so_far), i == 29)
        assert base64.b32decode(row["payload_digest"]) == hashlib.sha1(so_far).digest()
    # Line ends in a URL can't add fields to a record.
    assert chunks.filter("record_id = 'urn:page:102'").first()["url"] == "http://b.example/%0D%0AWARC-Type:%20x%20%C3%A9"
    files = list(Path(tmp_out, "archives").glob("*.warc.gz"))
    assert len(files) > 3 and all(gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for f in files)


def test_empty_table(spark, tmp_out):
    warc.write_archives(spark.createDataFrame([], PAGES), tmp_out)
    assert warc.page_records(warc.read_archives(spark, tmp_out)).collect() == []


def test_damaged_archives_are_errors():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 3\r\n%b\r\nabc\r\n\r\n"
    rows = list(warc.read_chunks(io.BytesIO(record % b"" * 2), 2))
    assert [(r[4], r[5], r[8]) for r in rows] == [(0, b"ab", False), (1, b"c", True)] * 2
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_chunks(io.BytesIO((record % b"")[:-6]), 2))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_chunks(io.BytesIO(record % b"WARC-Payload-Digest: sha1:AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA\r\n"), 2))
    with pytest.raises(ValueError, match="not a WARC"):
        list(warc.read_chunks(io.BytesIO(b"<html>"), 2))
