"""Minimal perfect hashing of 64-bit keys with numpy.

Keys pick a bit each; a bit that only one key picked is that key's place, and the
other keys try again on a smaller level.  A key's number is the rank of its bit, so
n keys get the numbers 0 to n - 1.  The bits take about four per key.
"""

from __future__ import annotations

import numpy as np

from graphmat.llm.words import mix


def _picked(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    return (mix(keys.astype(np.uint64) + step) % np.uint64(size)).astype(np.int64)


class MinimalHash:
    """Numbers a fixed set of keys; other keys get some number too, or -1."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self._rank = np.cumsum(bits, dtype=np.int64) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> MinimalHash:
        """The hash of distinct integers."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys must be distinct")
        levels = [np.zeros(0, bool)]
        while len(keys):
            size = 2 * len(keys)
            at = _picked(keys, len(levels) - 1, size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels[1:]], np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        out, open_, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + _picked(keys[open_], level, size)
            found = self.bits[at]
            out[open_[found]] = self._rank[at[found]]
            open_, start = open_[~found], start + size
        return out
