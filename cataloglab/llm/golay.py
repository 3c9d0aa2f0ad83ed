"""The binary Golay code as a fuzzy hash of 23-bit words.

Every 23-bit word lies within distance 3 of exactly one of the 4096
codewords. ``own`` gives that codeword's 12-bit index; ``nearby`` gives the
indices of all codewords within distance 4 (one to six). If two words differ
in at most one bit, the own codeword of either is near the other.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH, CHECKS = 23, 11
GENERATOR = 0b101011100011     # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
NEARBY = 6


def _remainder(word: int) -> int:
    """The word as a polynomial, modulo the generator: zero for codewords."""
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECKS)
    return word


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of all 12-bit message parts, and the error patterns of each syndrome.

    A word's syndrome tells which error patterns lead to codewords: one of at
    most 3 bits, and five of 4 bits when that one has exactly 3.
    """
    high = np.array([_remainder(m << CHECKS) for m in range(1 << (LENGTH - CHECKS))], np.uint32)
    single = [_remainder(1 << b) for b in range(LENGTH)]
    errors = np.zeros((1 << CHECKS, NEARBY), np.uint32)
    count = np.zeros(1 << CHECKS, np.int64)
    for size in range(5):
        for bits in combinations(range(LENGTH), size):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            errors[syndrome, count[syndrome]] = sum(1 << b for b in bits)
            count[syndrome] += 1
    return high, errors, count


def nearby(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices within distance 4: (n, 6) indices, own codeword first,
    and how many of the six each word has."""
    high, errors, count = tables()
    words = words.astype(np.uint32)
    syndrome = high[words >> np.uint32(CHECKS)] ^ (words & np.uint32((1 << CHECKS) - 1))
    return (words[:, None] ^ errors[syndrome]) >> np.uint32(CHECKS), count[syndrome]
