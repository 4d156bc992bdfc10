"""A wavelet matrix: token ids as bit planes that answer questions without being unpacked.

Plane k holds bit k (the highest first) of every id, after a stable sort by the
planes before it. Counts of ones up to each byte give rank in constant time;
select searches them. See Claude, Navarro and Ordóñez, "The wavelet matrix", 2015.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


# Bytes of a plane between two counts.
STEP = 64


def _narrow(bits: int) -> type:
    """The smaller the numbers, the faster they are sorted."""
    return np.uint16 if bits <= 16 else np.uint32


@dataclass(frozen=True)
class WaveletMatrix:
    size: int
    planes: np.ndarray  # one row of packed bits per plane
    counts: np.ndarray  # ones of each plane before every STEP bytes, and all of them

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """From non-negative ids below 2**bits."""
        planes = np.zeros((bits, (len(ids) + 7) // 8), dtype=np.uint8)
        ids = ids.astype(_narrow(bits))
        for plane in range(bits):
            ones = (ids & ids.dtype.type(1 << (bits - 1 - plane))) != 0
            planes[plane] = np.packbits(ones)
            ids = ids[np.concatenate((np.flatnonzero(~ones), np.flatnonzero(ones)))]  # faster than with masks
        padded = np.pad(np.bitwise_count(planes), ((0, 0), (0, -planes.shape[1] % STEP)))
        sums = padded.reshape(bits, padded.shape[1] // STEP, STEP).sum(axis=2, dtype=np.uint32)
        return cls(len(ids), planes, np.pad(np.cumsum(sums, axis=1, dtype=np.uint32), ((0, 0), (1, 0))))

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> WaveletMatrix:
        """What :meth:`to_bytes` returned, for a matrix of this size. Nothing is unpacked or counted."""
        width = (size + 7) // 8
        steps = -(-width // STEP) + 1
        bits = len(data) // (width + 4 * steps)
        return cls(size, np.frombuffer(data, np.uint8, bits * width).reshape(bits, width),
                   np.frombuffer(data, "<u4", bits * steps, bits * width).reshape(bits, steps))

    def to_bytes(self) -> bytes:
        return self.planes.tobytes() + self.counts.astype("<u4").tobytes()

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the sorts from the last plane up."""
        values = np.zeros(self.size, dtype=_narrow(len(self.planes)))
        for shift, plane in enumerate(self.planes[::-1]):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            zeros = self.size - int(np.count_nonzero(ones))
            before = np.empty_like(values)
            before[np.flatnonzero(~ones)] = values[:zeros]
            before[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << shift)
            values = before
        return values

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        byte, rest = divmod(place, 8)
        step = byte // STEP
        part = int(self.planes[plane, byte]) >> (8 - rest) if rest else 0
        return (int(self.counts[plane, step]) + int(np.bitwise_count(self.planes[plane, step * STEP:byte]).sum(dtype=np.int64))
                + part.bit_count())

    def _zeros(self, plane: int) -> int:
        return self.size - int(self.counts[plane, -1])

    def _descend(self, plane: int, place: int, one: int) -> int:
        ones = self._rank(plane, place)
        return self._zeros(plane) + ones if one else place - ones

    def access(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for plane in range(len(self.planes)):
            one = int(self.planes[plane, place // 8]) >> (7 - place % 8) & 1
            value = value << 1 | one
            place = self._descend(plane, place, one)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand below the last plane."""
        start, bits = 0, len(self.planes)
        if token >> bits:
            return 0, 0
        for plane in range(bits):
            one = token >> (bits - 1 - plane) & 1
            start, end = self._descend(plane, start, one), self._descend(plane, end, one)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end`` (everywhere without one)."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def locate(self, token: int, number: int) -> int:
        """Place of the occurrence of a token with this number, counted from 0."""
        start, stop = self._range(token, self.size)
        if not 0 <= number < stop - start:
            raise IndexError(number)
        place = start + number
        for plane in range(len(self.planes) - 1, -1, -1):
            ones, zeros = self.counts[plane].astype(np.int64), self._zeros(plane)
            if place >= zeros:
                wanted, before, bit = place - zeros, ones, 1
            else:
                wanted, before, bit = place, np.arange(len(ones)) * 8 * STEP - ones, 0
            step = int(np.searchsorted(before[:-1], wanted, side="right")) - 1
            same = np.flatnonzero(np.unpackbits(self.planes[plane, step * STEP:(step + 1) * STEP]) == bit)
            place = 8 * STEP * step + int(same[wanted - int(before[step])])
        return place
