"""Context-triggered piecewise hashing: fingerprints that survive local edits.

A rolling hash over the last seven bytes decides where a chunk ends: where it is
the greatest within half a block on either side.  An edit moves only the boundaries
next to it, and boundaries are more than half a block apart even in a text whose
passages recur, so a signature spans the whole text in even detail.  Each chunk
gives one character of the signature.  A fingerprint holds the signatures at two
neighbouring block sizes, because two versions of a text may differ enough in length
to pick different ones; fingerprints are compared where their block sizes agree.
"""

from __future__ import annotations

import string
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Chunk hashes are written as one of these 64 characters.
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
#: A text has at most this many blocks.  A chunk is about a block long and never less than
#: half of one, but for the last, so a signature has at most twice as many characters.
_BLOCKS = 64
_CONTEXT, _SMALLEST_BLOCK = 7, 4


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the last seven bytes at every position (fewer at the start)."""
    out = np.zeros(len(data), np.uint32)
    for back in range(min(_CONTEXT, len(data))):
        out[back:] += data[: len(data) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x2C1B3C6D)
    return out ^ (out >> np.uint32(13))


def _peaks(rolled: np.ndarray, highest: np.ndarray, reach: int) -> list[int]:
    """The positions after each hash that is the greatest within ``reach`` on either side.

    ``highest`` has the maxima of all stretches of ``reach`` hashes, the first of
    which ends before the text.  Of equal hashes within reach, as in a recurring
    passage, the first counts, and then the next one out of its reach."""
    n = len(rolled)
    ends = (np.flatnonzero((rolled >= highest[:n]) & (rolled >= highest[reach + 1 : reach + 1 + n])) + 1).tolist()
    if all(b - a > reach for a, b in zip(ends, ends[1:])):
        return ends
    kept, at = [], 0
    while at < len(ends):
        kept.append(ends[at])
        at = bisect_right(ends, ends[at] + reach, at)
    return kept


def _signature(data: bytes, ends: list[int]) -> str:
    """One character per chunk; ``ends`` are the positions after each boundary."""
    cuts = [0, *ends]
    if cuts[-1] < len(data):
        cuts.append(len(data))
    return "".join(_ALPHABET[zlib.crc32(data[a:b]) & 63] for a, b in zip(cuts, cuts[1:]))


def fingerprint_text(text: str) -> str:
    """``block:signature:signature at twice the block``; equal texts give equal fingerprints."""
    data = text.encode()
    rolled = _rolling(np.frombuffer(data, np.uint8).astype(np.uint32))
    block = _SMALLEST_BLOCK
    while block * _BLOCKS < len(data):
        block *= 2
    # Maxima of stretches of 1, 2, 4 ... hashes, with room for a whole stretch before and after the text.
    highest, span, signatures = np.zeros(len(data) + 2 * block + 1, np.uint32), 1, []
    highest[block : block + len(data)] = rolled
    for reach in (block // 2, block):
        while span < reach:
            np.maximum(highest[:-span], highest[span:], out=highest[:-span])
            span *= 2
        signatures.append(_signature(data, _peaks(rolled, highest[block - reach :], reach)))
    return ":".join([str(block), *signatures])


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text; a null text counts as empty."""
    return pa.array([fingerprint_text(text or "") for text in texts.to_pylist()], pa.string())


def _closeness(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, 1.0).otherwise(1.0 - F.levenshtein(a, b) / longest)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: how alike two fingerprints are; 0 if their block sizes are too far apart.

    One minus the edit distance of the signatures, relative to the longer one, at
    the block size they share; the better of two if they share both."""
    one, two = F.split(a, ":"), F.split(b, ":")
    block_a, block_b = one[0].cast("long"), two[0].cast("long")
    return (
        F.when(a == b, 1.0)
        .when(block_a == block_b, F.greatest(_closeness(one[1], two[1]), _closeness(one[2], two[2])))
        .when(block_a == 2 * block_b, _closeness(one[1], two[2]))
        .when(2 * block_a == block_b, _closeness(one[2], two[1]))
        .otherwise(0.0)
    )


def compare_versions(texts: DataFrame) -> DataFrame:
    """Fingerprint texts and their edited versions, and tell how alike they stay.

    ``texts`` has doc_id, text, edited_text and next_text (another document, for
    contrast).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Null texts are empty."""
    prints = texts.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited_text").alias("edited_fingerprint"),
        fingerprint("next_text").alias("_next"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )
