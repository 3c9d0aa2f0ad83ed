"""A compressed full-text index of word sequences.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix: one bit
vector for each bit of a word number. Backward search narrows a pattern's
range of suffixes word by word, from its last word to its first.
"""

from __future__ import annotations

import numpy as np

QUERIES = 1 << 13       # looked up together, so that they stay in the processor's cache


class WaveletMatrix:
    """How often a symbol occurs before a position, for many queries at once."""

    def __init__(self, symbols: np.ndarray):
        self.depth = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for bit in range(self.depth - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((words.view("<i8"), before, len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the occurrences of each symbol from ``at`` on begin, at the last level."""
        # Neighbours in this order look at neighbouring bits on every level.
        order = np.argsort(symbols << 32 | at)
        found = np.empty(len(at), np.int64)
        for i in range(0, len(at), QUERIES):
            some = order[i:i + QUERIES]
            found[some] = self._place(symbols[some], at[some])
        return found

    def _place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (words, before, zeros) in enumerate(self.levels):
            block = at >> 6
            below = (1 << (at & 63)) - 1
            ones = before[block] + np.bitwise_count(words[block] & below)
            # Arithmetic instead of a choice per query, which processors guess wrong half the time.
            one = symbols >> (self.depth - 1 - level) & 1
            at = at - ones
            at += one * (ones + zeros - at)
        return at


class FMIndex:
    """Index of ``text`` (word numbers from 1; 0 ends a sequence) for patterns of
    up to ``length`` words, by which alone its suffixes are sorted."""

    def __init__(self, text: np.ndarray, length: int):
        # Suffixes with the same first words may come in any order.
        rank, step = text.astype(np.int64), 1
        order = np.argsort(rank)
        while step < length:
            later = np.concatenate((rank[step:], np.zeros(min(step, len(rank)), np.int64)))
            key = rank * (int(rank.max(initial=0)) + 1) + later
            order = np.argsort(key)
            key = key[order]
            new = np.concatenate(([0], key[1:] != key[:-1])).astype(np.int64)
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(new)
            step *= 2
        self.suffixes = order
        self.words = WaveletMatrix(text[order - 1])
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        every = np.arange(len(self.before) - 1)
        self.zero = self.words.place(every, np.zeros(len(every), np.int64))

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Suffix ranges after putting a word before each pattern."""
        base = self.before[words] - self.zero[words]
        return base + self.words.place(words, low), base + self.words.place(words, high)
