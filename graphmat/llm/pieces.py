"""Encode texts part by part, remembering the ids of parts seen before.

Byte-level tokenizers cut a text by a pattern and encode every part on its own.
Natural text repeats its words, so most parts come from memory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import regex

#: The published split pattern of the byte-level vocabularies that this package reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are split at a time.
_GROUP_CHARS = 1_000_000
#: Bytes that a memory may fill, and what an entry takes beside its contents.
_MEMORY_BYTES, _ENTRY_BYTES = 128 << 20, 200


@cache
def _frequent_pattern() -> re.Pattern:
    """``SPLIT_PATTERN`` for the standard library, with its classes written out up to U+FFFF.

    It matches the same there in less than half the time."""
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letter, number, space = (
        "".join([f"{run[0]}-{run[-1]}" for run in regex.findall(f"{kind}+", plane)]) for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the matches of ``pattern`` in a text."""
    any_text = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return any_text
    frequent = _frequent_pattern().findall

    def split(text: str) -> list[str]:
        # Only characters above U+FFFF take two units.
        return frequent(text) if text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text) else any_text(text)

    return split


class Memory:
    """Numbers strings, and holds the ids that ``encode`` returned for each.

    ``numbers`` gives a new string the next number; ``learn`` then finds its ids."""

    def __init__(self):
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.size = 0
        self._ids, self._stops = np.zeros(0, "<i4"), np.zeros(1, np.int64)

    def learn(self, encode: Callable[[list[str]], list[bytes]], older: Memory) -> None:
        """Find the ids of all strings numbered since the last call, those in ``older`` without ``encode``."""
        n_new = len(self.numbers) - len(self._stops) + 1
        if not n_new:
            return
        strings = list(islice(reversed(self.numbers), n_new))[::-1]
        packed = [older.packed(s) for s in strings]
        encoded = iter(encode([s for s, ids in zip(strings, packed) if ids is None]))
        packed = [next(encoded) if ids is None else ids for ids in packed]
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(packed), "<i4")])
        lengths = np.fromiter(map(len, packed), np.int64, n_new) // 4
        self._stops = np.concatenate([self._stops, self._stops[-1] + np.cumsum(lengths)])
        self.size += sum(map(len, strings)) + 4 * int(lengths.sum()) + _ENTRY_BYTES * n_new

    def packed(self, string: str) -> bytes | None:
        number = self.numbers.get(string)
        return None if number is None else self._ids[self._stops[number] : self._stops[number + 1]].tobytes()

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered strings in a row, and where each string's end."""
        starts = self._stops[numbers]
        lengths = self._stops[numbers + 1] - starts
        stops = np.cumsum(lengths)
        return self._ids[np.arange(lengths.sum()) + np.repeat(starts - stops + lengths, lengths)], stops


class PieceEncoder:
    """Turns texts into token ids, packed as little-endian 32-bit integers.

    ``split`` cuts a text into the parts that the tokenizer treats separately;
    ``encode`` takes a list of parts and returns the packed ids of each.

    Parts are remembered in two generations.  When the newer one fills half of
    ``most_bytes``, it becomes the older one, and what is not used again before the
    next change is forgotten."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]], most_bytes: int = _MEMORY_BYTES):
        self._split, self._encode, self._most = split, encode, most_bytes // 2
        self._newer, self._older = Memory(), Memory()

    def encode_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        group, chars = [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= _GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        if group:
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        memory = self._newer
        # A text's parts are dropped at once; only their numbers stay.
        parts = [np.array(list(map(memory.numbers.__getitem__, self._split(text))), np.int64) for text in texts]
        memory.learn(self._encode, self._older)
        ids, part_stops = memory.ids(np.concatenate(parts))
        stops = np.concatenate([[0], part_stops])[np.cumsum([len(p) for p in parts])].tolist()
        if memory.size > self._most:
            self._older, self._newer = memory, Memory()
        return [ids[start:stop].tobytes() for start, stop in zip([0, *stops], stops)]
