"""Byte-level byte-pair encoding and decoding of text columns.

A text is split by the vocabulary's pattern.  Within each match, neighbouring
tokens are merged in order of rank, the leftmost first among equals.  A segment
tree over the byte positions holds the rank of the pair that starts at each
live token; its root is the next merge, and a merge changes three leaves, so a
match of n bytes takes O(n log n) steps however long it is.  Words new to a
worker are merged many at a time, each with a tree of its own in the rows of numpy
arrays; only matches of over 64 bytes are merged one by one.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from graphmat.llm.pieces import SPLIT_PATTERN, PieceEncoder, splitter

#: Children of a tree node; bits that hold a position; a number above every pair's.
_FAN, _SHIFT = 32, 36
_POSITION, _NO_PAIR = (1 << _SHIFT) - 1, 1 << 62


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token -> rank from lines of base64 token, space, rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def pair_numbers(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """Each token's rank, moved up to leave room for a position below it."""
    return {token: rank << _SHIFT for token, rank in ranks.items() if len(token) > 1}


def merge_pairs(piece: bytes, ranks: dict[bytes, int], numbers: dict[bytes, int], longest: int) -> list[int]:
    """Token ids of one match of the split pattern.

    ``numbers`` are the ``pair_numbers`` of ``ranks``; ``longest`` is the length of
    the vocabulary's longest token.  A piece that is itself a token is that token;
    an empty piece has no ids.

    A pair is one number, its rank above its position, so the least number is the
    leftmost pair of least rank.  Each node of the segment tree is the minimum of
    up to 32 below it; most words fit under the root."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    number = numbers.get
    leaves = [number(piece[i : i + 2], _NO_PAIR) | i for i in range(n)]
    levels = [leaves]
    while len(levels[-1]) > _FAN:
        below = levels[-1]
        levels.append([min(below[i : i + _FAN]) for i in range(0, len(below), _FAN)])
    top, deep = levels[-1], len(levels) > 1
    end, before = list(range(1, n + 2)), list(range(-1, n))
    while n and (lowest := min(top)) < _NO_PAIR:
        start = lowest & _POSITION
        right = end[start]
        stop = end[start] = end[right]
        before[stop] = start
        leaves[right] = _NO_PAIR
        # A pair that ends beyond the text, or is longer than any token, has no number.
        leaves[start] = number(piece[start : min(end[stop], start + longest + 1)], _NO_PAIR) | start if stop < n else _NO_PAIR
        left = before[start]
        if left >= 0:
            leaves[left] = number(piece[left : min(stop, left + longest + 1)], _NO_PAIR) | left
        if deep:
            for depth in range(1, len(levels)):
                below, level = levels[depth - 1], levels[depth]
                right, start, left = right // _FAN, start // _FAN, left // _FAN
                for node in {right, start, max(left, 0)}:
                    level[node] = min(below[node * _FAN : (node + 1) * _FAN])
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class WordMerger:
    """Merges many short words at once, by the same rule as ``merge_pairs``.

    A word is a row.  Its leaves hold the number of the pair that starts at each
    byte; each inner node is the least of eight leaves, and the root the least of
    these.  In a round every unfinished word merges one pair, which changes three
    leaves and the nodes above them."""

    #: Leaves below a node, the most bytes of a word, bits that hold a position, and a number above every pair's.
    NODE, LONGEST, SHIFT, NONE = 8, 64, 8, np.int32(2**31 - 1)

    def __init__(self, ranks: dict[bytes, int]):
        self._byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        self._span = np.int64(max(ranks.values()) + 1)
        pairs = [
            (ranks[token[:i]] * int(self._span) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        # The last key is larger than any pair's, so that every search ends on a key.
        self._pairs, self._ranks = np.array(sorted([*pairs, (_NO_PAIR, 0)]), np.int64).T.copy()

    def _number(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The pair's rank above its position; tokens below 0 form no pair."""
        pair = left * self._span + right
        pair[(left < 0) | (right < 0)] = -1
        found = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[found] == pair, self._ranks[found] << self.SHIFT | at, self.NONE).astype(np.int32)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of words of 1 to ``LONGEST`` bytes."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for shorter, width in ((0, 8), (8, 16), (16, 32), (32, self.LONGEST)):
            chosen = np.flatnonzero((shorter < lengths) & (lengths <= width))
            if len(chosen):
                places = chosen.tolist()
                tokens = self._merge_rows([words[i] for i in places], lengths[chosen], width)
                live = tokens >= 0
                packed, stops = tokens[live].astype("<i4").tobytes(), np.cumsum(live.sum(axis=1) * 4).tolist()
                for i, start, stop in zip(places, [0, *stops], stops):
                    out[i] = packed[start:stop]
        return out

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, width: int) -> np.ndarray:
        """Token ids at the position where each token starts, -1 elsewhere."""
        n, place = len(words), np.arange(width)
        data = np.frombuffer(b"".join([word.ljust(width, b"\0") for word in words]), np.uint8).reshape(n, width)
        # One column more on the right stands for the end, and for what is before the start.
        tokens = np.full((n, width + 1), -1, np.int32)
        tokens[:, :width] = np.where(place < lengths[:, None], self._byte[data], -1)
        after = np.tile(np.arange(1, width + 2, dtype=np.int16), (n, 1))
        before = np.tile(np.arange(-1, width, dtype=np.int16), (n, 1))
        leaves = np.full((n, width + self.NODE), self.NONE)
        leaves[:, :width] = self._number(tokens[:, :-1], tokens[:, 1:], place)
        leaves = leaves.reshape(n, -1, self.NODE)
        nodes = leaves.min(axis=2)
        rows = np.arange(n)
        while len(rows):
            least = nodes[rows].min(axis=1)
            open_ = least < self.NONE
            rows, least = rows[open_], least[open_]
            start, merged = least & ((1 << self.SHIFT) - 1), least >> self.SHIFT
            right = after[rows, start]
            stop, left = after[rows, right], before[rows, start]
            tokens[rows, start], tokens[rows, right] = merged, -1
            after[rows, start], before[rows, stop] = stop, start
            leaves[rows, right // self.NODE, right % self.NODE] = self.NONE
            leaves[rows, start // self.NODE, start % self.NODE] = self._number(merged, tokens[rows, stop], start)
            # The first token has the spare column on its left, which forms no pair.
            left[left < 0] = width
            leaves[rows, left // self.NODE, left % self.NODE] = self._number(tokens[rows, left], merged, left)
            for at in (right, start, left):
                nodes[rows, at // self.NODE] = leaves[rows, at // self.NODE].min(axis=1)
        return tokens[:, :width]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> PieceEncoder:
    """One encoder per worker process, so that its memory of pieces outlives a task."""
    ranks = read_ranks(rank_file)
    longest = max(map(len, ranks))
    numbers, merger = pair_numbers(ranks), WordMerger(ranks)

    def encode(matches: list[str]) -> list[bytes]:
        words = [match.encode() for match in matches]
        many = [word for word in words if word not in ranks and len(word) <= merger.LONGEST]
        merged = iter(merger.merge(many))
        return [
            next(merged) if word not in ranks and len(word) <= merger.LONGEST
            else np.array(merge_pairs(word, ranks, numbers, longest), "<i4").tobytes()
            for word in words
        ]

    return PieceEncoder(splitter(pattern), encode)


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each id's start and how many they are."""
    tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
    row = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    lengths = np.array([len(token) for token in row])
    return np.frombuffer(b"".join(row), np.uint8), np.cumsum(lengths) - lengths, lengths


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """array<int>: the token ids of a text; a null text has none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        # A batch may hold long texts, so neither they nor their ids are held twice.
        ids, offsets = bytearray(), [0]
        for packed in _encoder(rank_file, pattern).encode_texts(t.as_py() or "" for t in texts):
            ids += packed
            offsets.append(len(ids) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(ids, "<i4")))

    return token_ids(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """binary: the bytes that token ids stand for; null ids give no bytes.

    An id outside the vocabulary raises an error."""

    @F.arrow_udf("binary")
    def text_bytes(lists: pa.Array) -> pa.Array:
        data, starts, lengths = _tokens(rank_file)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        out, offsets, first = bytearray(), [0], 0
        for count in counts.tolist():
            ids = flat[first : first + count]
            if count and not (0 <= ids.min() and ids.max() < len(lengths) and lengths[ids].all()):
                raise ValueError("a token id that is not in the vocabulary")
            n = lengths[ids]
            # Byte k of the text is as far into the vocabulary's row as into its own token.
            out += data[np.arange(n.sum()) + np.repeat(starts[ids] - (np.cumsum(n) - n), n)].tobytes()
            offsets.append(len(out))
            first += count
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(out)])

    # Given the result of ``encode`` itself, Spark would run that inside this function, and again for the ids.
    return text_bytes(F.coalesce(ids, F.array().cast("array<int>")))
