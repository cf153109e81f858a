"""Find and mask secrets in texts: fixed patterns, and a trained model for the rest.

Three patterns find secrets of known form.  Whatever they leave of a run of key
characters is a candidate if it mixes letters and digits, and the model decides on
it together with the text around it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmat.llm.secret_model import AROUND, Finding, SecretModel, labelled_findings, train

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
_DIGIT, _KEY_RUN, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z0-9+/_.=-]*"), re.compile(r"[A-Za-z]")
#: Shorter runs than this are not candidates.
_SHORTEST = 16

Span = tuple[int, int, int]


def _pattern_spans(text: str) -> list[Span]:
    """(start, place of the kind, end) of what the patterns find."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _candidates(text: str, taken: list[Span]) -> list[tuple[int, int]]:
    """Runs of key characters with letters and digits, without the parts that the patterns found."""
    found, at, taken, next_ = [], 0, sorted(taken), 0
    near: list[Span] = []
    while digit := _DIGIT.search(text, at):
        start, at = digit.start(), _KEY_RUN.match(text, digit.start()).end()
        while start and text[start - 1] in _KEY_CHARACTERS:
            start -= 1
        if at - start < _SHORTEST:
            continue
        # Both go from left to right, so each span is looked at only while runs are near it.
        near = [span for span in near if start < span[2]]
        while next_ < len(taken) and taken[next_][0] < at:
            if start < taken[next_][2]:
                near.append(taken[next_])
            next_ += 1
        for a, _, b in [*near, (at, 0, at)]:
            if a - start >= _SHORTEST and _LETTER.search(text, start, a) and _DIGIT.search(text, start, a):
                found.append((start, a))
            start = max(start, b)
    return found


def scan(texts: list[str], model: SecretModel) -> list[list[Span]]:
    """All findings of each text, by start and then kind."""
    spans = [_pattern_spans(text) for text in texts]
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in _candidates(text, spans[i])]
    findings = [Finding(texts[i][max(0, a - AROUND) : a], texts[i][a:b], texts[i][b : b + AROUND]) for i, a, b in places]
    for (i, a, b), secret in zip(places, model.is_secret(findings)):
        if secret:
            spans[i].append((a, 3, b))
    return [sorted(one) for one in spans]


@lru_cache(maxsize=1)
def default_model() -> SecretModel:
    """A model trained on invented findings; always the same."""
    return train(*labelled_findings())


def find_secrets(text: Column, model: SecretModel | None = None) -> Column:
    """array<struct<kind, start, end>>: code points, end exclusive; a null text has none."""
    trained = model or default_model()

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = scan([t or "" for t in texts.to_pylist()], trained)
        rows = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in one] for one in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(text)


def mask_secrets(text: Column, mask: str = "[SECRET]", model: SecretModel | None = None) -> Column:
    """The text with every finding replaced; overlapping ones become one mask.  Null stays null."""
    trained = model or default_model()

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        return pa.array([t and _masked(t, spans, mask) for t, spans in zip(rows, scan([t or "" for t in rows], trained))], pa.string())

    return masked(text)


def _masked(text: str, spans: list[Span], mask: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_report(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """The secrets of every document: doc_id, the number of findings of each pattern,
    a digest of those findings, and all findings as ``kind:start:end``, comma-joined."""
    found = docs.select("doc_id", find_secrets(F.col("text"), model).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
