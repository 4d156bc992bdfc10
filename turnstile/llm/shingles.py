"""Word sequences as 64-bit hashes, computed for whole texts with numpy.

Words are the runs between ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Hashes depend only on the words, so every
executor and every run gives the same ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Odd multipliers: the base of the polynomial over a word's bytes, and those of
# the finalising mix.
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of each 64-bit value over all its bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * _MIX[0]
        values = (values ^ (values >> np.uint64(33))) * _MIX[1]
        return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, built by doubling."""
    powers = np.ones(size, dtype=np.uint64)
    done = 1
    with np.errstate(over="ignore"):
        while done < size:
            more = min(done, size - done)
            powers[done:done + more] = powers[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
    return powers


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order (empty without words)."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    size = 1 << max(12, len(data).bit_length())
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size, _BASE)[:len(data)], out=sums[1:])
        # Dividing by base**start makes the hash the same wherever the word stands.
        inverse = _powers(size, pow(_BASE, -1, 1 << 64))
        return mix64((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words (empty when there are fewer)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    powers = _powers(4096, _BASE) if size < 4096 else _powers(1 << (size + 1).bit_length(), _BASE)
    inverse = _powers(1 << max(12, len(words).bit_length()), pow(_BASE, -1, 1 << 64))
    with np.errstate(over="ignore"):
        if size <= 8:
            total = np.zeros(count, dtype=np.uint64)
            for offset in range(size):
                total += words[offset:offset + count] * powers[offset]
            return mix64(total + np.uint64(size))
        scaled = _powers(1 << max(12, len(words).bit_length()), _BASE)[:len(words)]
        sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * scaled, out=sums[1:])
        return mix64((sums[size:] - sums[:count]) * inverse[:count] + np.uint64(size))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a text as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(size, len(words))))
