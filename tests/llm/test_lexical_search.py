"""Ranked search against scoring every document, on small rows made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from graphmat.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], most: int) -> dict:
    counted = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held_by = Counter(term for _, c in counted for term in c)
    ranking = {}
    for item, text in items:
        scores = []
        for doc, found in counted:
            length = 100 - 75 + 75 * found.total() * n_docs // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * length))
                for t in plain_terms(text)
                if t in found
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        if scores:
            ranking[item] = [(doc, -score) for score, doc in sorted(scores)[:most]]
    return ranking


def found(spark, docs: list[tuple], items: list[tuple], most: int = 10) -> dict:
    rows = lexical_search.best_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int"),
        most,
    ).collect()
    ranking = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["item_id"], r["rank"])):
        ranking[row["item_id"]].append((row["doc_id"], row["score"]))
        assert row["rank"] == len(ranking[row["item_id"]])
    return dict(ranking)


def test_terms_are_runs_of_letters_digits_and_other_characters():
    for text in ("A-b_C é1\x7f²x y\x85z {K} ÀB", None, "", "\0\t", "İstanbul", "K"):
        assert [t.decode() for t in lexical_search.terms(text)] == plain_terms(text)


def test_rankings_equal_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BLOCK_TERMS", 400)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice((3, 20, 200))))) for i in range(400)]
    # Ties between copies, odd texts, a repeated id and a document without one.
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2 w3"), (5, "w250 W250")]
    items = [(i, " ".join(rng.choices(words, weights, k=rng.choice((1, 8, 150))))) for i in range(20)]
    items += [(90, None), (91, "--"), (92, "unknown words"), (93, docs[7][1]), (93, docs[7][1]), (94, "w250")]
    assert found(spark, docs, items) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == {}
    assert found(spark, [(1, "a")], []) == {}
    assert found(spark, [(1, None)], [(1, "a")]) == {}
