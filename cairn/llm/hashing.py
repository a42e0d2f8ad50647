"""Vectorised hashing of the words of a text.

A word is a run of bytes other than ASCII white space.  Its hash is a polynomial
over its bytes, taken from prefix sums of the whole text, so a text costs a few
numpy passes whatever its number of words.  Everything wraps modulo 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# One fixed pseudo-random value per byte.
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1), kept between calls."""
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 2 * len(known)), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (splitmix64's finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """H with n + 1 entries; ``span_hash(H, i, j)`` is the hash of values[i:j]."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return total


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal content has equal hashes wherever it stands."""
    return mix((prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(prefix))[start])


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    data = np.frombuffer(text, np.uint8)
    start, end = word_bounds(data)
    return span_hash(prefix_hash(BYTE_VALUES[data]), start, end)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The distinct hashes of n consecutive words; with fewer words, of all of them together."""
    if not len(words):
        return words
    size = min(n, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(total))
