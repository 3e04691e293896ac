"""Codewords of the binary Golay code near a 23-bit word.

The code is perfect: each word lies within three bits of exactly one codeword. A word at distance
three has five more codewords at distance four; a nearer word has none there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


_LOW = np.array([_remainder(w) for w in range(1 << 12)], np.int64)
_HIGH = np.array([_remainder(w << 12) for w in range(1 << 11)], np.int64)


def _patterns() -> np.ndarray:
    """Changes that lead from a word with a given remainder to its codewords within four bits; 0 where there are fewer than six."""
    found: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    units = [_remainder(1 << b) for b in range(LENGTH)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            rest = 0
            for b in bits:
                rest ^= units[b]
            found[rest].append(sum(1 << b for b in bits))
    return np.array([row + [0] * (6 - len(row)) for row in found], np.int64)


_CHANGES = _patterns()


def nearby(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Six columns of 12-bit codeword numbers for every word, the nearest first, and which of them exist."""
    changes = _CHANGES[_LOW[words & 4095] ^ _HIGH[words >> 12]]
    exists = changes != 0
    exists[:, 0] = True
    return (words[:, None] ^ changes) >> CHECK_BITS, exists
