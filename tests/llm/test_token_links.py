"""Alignment of two tokenizers against a plain version, on small rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from graphmat.llm import token_links
from graphmat.llm.minimal_hash import MinimalHash
from graphmat.llm.queries import tokenizer_file
from graphmat.llm.token_files import byte_alphabet

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "  a   b  ", "\n", "x\n y", "tab\t end", "Don't we'll", "12345 678", "é ü ß — 漢字 🙂🙂", "nul\0 in\0side",
    "a▁b", "▁", "<s> </s> <unk> <0x41> <|endoftext|>", "é ﬁ ²", " x　y", "no" * 300, "unbelievable thonblesh. thonblesh, the the the",
]


def test_minimal_hash_numbers_keys_without_gaps():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(-(2**63), 2**63 - 1, n))
        found = MinimalHash.of(keys)
        assert sorted(found.number(keys).tolist()) == list(range(len(keys)))
        assert len(found.bits) <= 6 * n + 10
    with pytest.raises(ValueError):
        MinimalHash.of(np.array([3, 3]))


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    first = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=tokenizer_file("piece_bpe_32k.model"))
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    links, groups, sizes = {}, defaultdict(str), {}
    for doc, text in texts.items():
        links[doc] = []
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            sizes[doc] = (0, 0)
            continue
        sizes[doc] = (len(a), len(b))
        spans = []
        for tokens in (a, b):
            at, span = 0, []
            for i, t in tokens:
                span.append((i, at, at + len(t)))
                at += len(t)
            spans.append(span)
        links[doc] = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        start, cut = 0, []
        for end in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
            cut.append("|".join(",".join(str(i) for i, s, e in span if start <= s and e <= end) for span in spans))
            start = end
        groups[doc] = ";".join(cut)
    count = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return {
        doc: (*sizes[doc], len(groups[doc].split(";")) if groups[doc] else 0, len(found), sum(count[p] == best[p[1]] for p in found), sum(count[p] for p in found), groups[doc])
        for doc, found in links.items()
    }


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(token_links, "_BUCKET_PAIRS", 100)
    monkeypatch.setattr(token_links, "_BRANCHES", 2)
    rng = random.Random(2)
    made = [" ".join(rng.choice(("the", "thonble", "ndst,", "Aichoiment", "é", "x1")) + rng.choice(("", "", "ing", ".\n", "  ")) for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts = dict(enumerate(TEXTS + made))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, a string, n_a int").repartition(7)
    both = token_links.TokenPair(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    got = {row[0]: tuple(row)[1:] for row in token_links.align_documents(docs, both).collect()}
    expected = plain_alignment(texts)
    assert got.keys() == expected.keys()
    for doc, row in expected.items():
        assert got[doc] == row, repr(texts[doc])[:80]


def test_tables_without_tokens(spark):
    both = token_links.TokenPair(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    assert token_links.align_documents(spark.createDataFrame([], "doc_id long, text string"), both).collect() == []
    rows = token_links.align_documents(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"), both).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
