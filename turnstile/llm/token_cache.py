"""Encoding texts by their distinct parts, each encoded once."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from itertools import chain, islice

import numpy as np


class _Numbering(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key: Hashable) -> int:
        self[key] = number = len(self)
        return number


class PartEncoder:
    """Token ids of texts given as lists of parts that encode independently.

    ``encode`` turns a list of new parts into their ids, joined, and the number
    of ids of each. Parts are remembered until there are more than ``limit``
    of them or ``limit`` times 16 characters, which bounds the memory of a
    worker; forgotten parts are simply encoded again.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 100_000):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._numbers, self._characters = _Numbering(), 0
        self._ids = np.empty(0, np.int32)
        self._starts = self._sizes = np.empty(0, np.int64)

    def __call__(self, texts: list[list]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, sizes = self.joined(texts)
        return np.split(ids, np.cumsum(sizes)[:-1])

    def joined(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and the number of ids of each."""
        return self.placed(list(chain.from_iterable(texts)), slice(None), np.array([len(parts) for parts in texts], dtype=np.int64))

    def placed(self, listed: list, places: np.ndarray | slice, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`joined` for texts whose parts, ``counts`` of them in each, are given by their places in ``listed``."""
        if len(self._numbers) > self._limit or self._characters > 16 * self._limit:
            self._clear()
        known = len(self._numbers)
        parts = np.fromiter(map(self._numbers.__getitem__, listed), np.int64, len(listed))[places]
        if len(self._numbers) > known:
            new = list(islice(self._numbers, known, None))
            self._characters += sum(map(len, new))
            ids, sizes = self._encode(new)
            self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(sizes) - sizes))
            self._sizes = np.concatenate((self._sizes, sizes))
            self._ids = np.concatenate((self._ids, ids.astype(np.int32)))
        sizes = self._sizes[parts]
        ends = np.append(0, np.cumsum(sizes))
        found = np.repeat(self._starts[parts] - ends[:-1], sizes) + np.arange(ends[-1])
        return self._ids[found], np.diff(ends[np.append(0, np.cumsum(counts))])
