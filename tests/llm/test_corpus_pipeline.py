"""The stages of the corpus pipeline, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tests.llm.test_corpus_operators import ODD_TEXTS, prose, words

DOCS = "doc_id long, source string, text string, n_chars long"


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, len(row[2] or "")) for row in rows], DOCS)


def test_mixed_documents_are_interleaved(spark):
    rng = random.Random(4)
    docs = documents(spark, [(i, "abc"[i // 100], prose(rng, 250)) for i in range(300)])
    order = [r["source"] for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()]
    total, so_far = Counter(order), Counter()
    assert len(order) > 400 and len(total) == 3
    for n, source in enumerate(order, 1):
        so_far[source] += 1
        assert all(abs(so_far[s] - total[s] * n / len(order)) <= 5 for s in total), n


def test_rows_with_null_or_repeated_ids_are_documents_of_their_own(spark):
    rng = random.Random(6)
    a, b, c, d, e = (prose(rng, 300) for _ in range(5))
    docs = documents(spark, [(None, "s", a), (None, "s", b), (3, "s", c), (3, "s", c), (3, "s", d), (None, "s", e), (8, "s", e), (5, "s", e)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter([(None, a), (None, b), (3, c), (3, d), (5, e)])
    # The mix holds one and a half times all words, so each row stands there once or twice.
    mixed = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect())
    assert set(mixed) == {(None, a), (None, b), (3, c), (3, d), (5, e)}
    assert set(mixed.values()) <= {1, 2} and 7 <= sum(mixed.values()) <= 8


def test_every_stage_takes_odd_rows(spark):
    docs = documents(spark, [(i, None if i % 3 else "s", t) for i, t in enumerate(ODD_TEXTS)])
    with_words = {i for i, t in enumerate(ODD_TEXTS) if words(t)}
    got = {name: [r["doc_id"] for r in stage(spark, docs, "").collect()] for name, stage in corpus_pipeline.STAGES}
    # None of these texts reads like prose.
    assert got["quality rules"] == []
    for name in ("secrets", "token ids"):
        assert sorted(got[name]) == list(range(len(ODD_TEXTS))), name
    # Two of them have the same words.
    assert sorted(got["near-duplicates"]) == [i for i in range(len(ODD_TEXTS)) if i != ODD_TEXTS.index("x\n  y ")]
    assert got["source mix"] and set(got["source mix"]) <= with_words
