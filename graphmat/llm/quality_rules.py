"""Rule-based quality filtering with a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule; a policy is a named set of rules and only masks
those bits, so trying another policy or leaving a rule out never reads a text
again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_echoes")
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WINDOW = 8


def _repeated_words(words: list[bytes], window: int = _WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, len(words))
    # A run's number is exact: pairs, fours and eights of words are numbered in turn.
    step = 1
    while step < window:
        pairs = (ids[:-step] << np.uint64(32)) | ids[step:]
        ids = np.unique(pairs, return_inverse=True)[1].astype(np.uint64)
        step *= 2
    repeated = np.bincount(ids.astype(np.int64))[ids.astype(np.int64)] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if not line.isspace() and line]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, _SPACE))),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, _CAPITALS)),
        sum(map(eq, words, islice(words, 1, None))),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(texts: pa.Array) -> pa.Array:
    """The measurements of a text; a null text has none of anything."""
    table = np.array([_measure(text) for text in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], MEASURES)


@dataclass(frozen=True)
class Rule:
    """``fails`` gives a boolean column over the measurements: true rejects."""

    name: str
    fails: Callable[[], Column]


#: The position of a rule is its bit.  Append new rules; never reorder.
RULES = (
    Rule("too few words", lambda: F.col("n_words") < 20),
    Rule("repeated passages", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    Rule("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule("repeated lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    Rule("mostly capitals", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    Rule("very long words", lambda: F.col("word_chars") > 40 * F.col("n_words")),
    Rule("words said over and over", lambda: 10 * F.col("n_echoes") > 3 * F.col("n_words")),
)
#: Policy name and version -> rules that reject.
POLICIES = {
    "base-1": ("too few words", "repeated passages"),
    "prose-1": tuple(rule.name for rule in RULES),
}


def policy_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The failure bits of the named rules; an unknown name raises KeyError."""
    bit = {rule.name: 1 << i for i, rule in enumerate(rules)}
    return sum(bit[name] for name in dict.fromkeys(names))


def failures(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed`` to a table of measurements: bit i is set if rule i fails."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", bits)


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """(key, measurements, failed): one row per document."""
    return failures(docs.select(key, measure(F.col(text)).alias("m")).select(key, "m.*"), rules)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(rule, n_failed, n_only): for each rule of a policy, the documents that fail
    it, and those that fail no other, which leaving the rule out would let in.

    Works on counts per distinct bit pattern, of which there are few."""
    mask = policy_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    chosen = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(rules) if mask >> i & 1))
    each = patterns.select("bits", "n", F.explode(chosen).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy("r.rule").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
    )
