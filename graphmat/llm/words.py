"""Words of a text as 64-bit hashes, for operators that compare or count word runs.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes do not depend on the process or machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

#: Words hashed together, which bounds the memory of a batch.
_GROUP_WORDS = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    z = values ^ (values >> np.uint64(30))
    z = z * np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by the position of its first word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n])
    return out


def word_hashes(texts: list[str | None], lower: bool = True) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order; ``lower`` folds A-Z first."""
    group: list[list[bytes]] = []
    held = 0
    for text in texts:
        data = (text or "").encode()
        group.append((data.lower() if lower else data).split())
        held += len(group[-1])
        if held >= _GROUP_WORDS:
            yield from _hash_group(group)
            group, held = [], 0
    yield from _hash_group(group)


def _hash_group(group: list[list[bytes]]) -> Iterator[np.ndarray]:
    known = {word: xxhash.xxh64_intdigest(word) for word in set().union(*group)}
    for words in group:
        yield np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
