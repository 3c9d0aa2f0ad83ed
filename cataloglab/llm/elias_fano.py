"""Elias-Fano sequences: sorted integers in little more than their information."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(values: np.ndarray, low_bits: int) -> dict[str, np.ndarray]:
    """Arrays of a sorted sequence. ``low_bits`` (0 or 32) are stored as they
    are; what is above is written in unary, one set bit for each value."""
    high = (values.astype(np.uint64) >> np.uint64(low_bits)).astype(np.int64)
    size = len(values) + (int(high[-1]) if len(high) else 0) + 1
    bits = np.zeros(-(-size // 64) * 64, bool)
    bits[high + np.arange(len(high))] = True
    words = np.packbits(bits, bitorder="little").view("<u8")
    ranks = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.uint32))).astype("<u4")
    low = values.astype(np.uint32) if low_bits else np.zeros(0, "<u4")
    return {"low": low, "bits": words, "ranks": ranks}


class EliasFano:
    """Queries on the arrays of ``encode``, many at a time."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.low, self.bits, self.ranks = arrays["low"], arrays["bits"], arrays["ranks"]
        self.zeros = 64 * np.arange(len(self.ranks)) - self.ranks.astype(np.int64)

    def __len__(self) -> int:
        return int(self.ranks[-1])

    def _select(self, ranks: np.ndarray, k: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Position of the k-th bit counted by ``ranks`` that is set in ``words``."""
        block = np.searchsorted(ranks, k, side="right") - 1
        rest = (k - ranks[block]).astype(np.int64)
        word, place = words[block], block * 64
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = rest >= below
            rest -= below * beyond
            word = word >> (beyond * width).astype(np.uint64)
            place = place + beyond * width
        return place

    def get(self, i: np.ndarray) -> np.ndarray:
        """The i-th values of a sequence without low bits."""
        return self._select(self.ranks, i, self.bits) - i

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, -1 where the sequence lacks it."""
        if not len(self):
            return np.full(len(values), -1)
        high = (values >> np.uint64(32)).astype(np.int64)
        inside = high < self.zeros[-1]
        high = np.where(inside, high, 0)
        end = self._select(self.zeros, high, ~self.bits) - high
        start = np.where(high > 0, self._select(self.zeros, np.maximum(high - 1, 0), ~self.bits) - high + 1, 0)
        return np.where(inside, successor(self.low, start, end, values.astype(np.uint32)), -1)


def successor(codes: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search for ``wanted`` among ``codes[start:end]``, each query in its own range."""
    if not len(codes):
        return np.full(len(start), -1)
    low, high = start.astype(np.int64), end.astype(np.int64)
    # Most ranges are short, so only the queries still open are looked at.
    rows = np.flatnonzero(low < high)
    while len(rows):
        below, above = low[rows], high[rows]
        middle = (below + above) >> 1
        less = codes[middle] < wanted[rows]
        low[rows] = below = np.where(less, middle + 1, below)
        high[rows] = above = np.where(less, above, middle)
        rows = rows[below < above]
    found = (low < end) & (codes[np.minimum(low, len(codes) - 1)] == wanted)
    return np.where(found, low, -1)
