"""Stretches of text that repeat with a period, such as looped boilerplate or model output.

A run is a longest stretch of words in which words one period apart are equal.
It is found by internal pattern matching: a suffix array sorts the suffixes of
each text by their words, so all copies of a block of 2**k words are neighbours
in it. A run with a period from 2**k to 2**(k+1) holds such a block, placed at a
multiple of its size, whose copy starts one period later. A wavelet tree over
the suffix array gives the first, second and last copy in that range. Three or
more copies there form a progression, and of its many distances only two can be
the period: those that line up the ends of the progression's own repetition.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.tables import map_texts

# A run has at least this many words, and at least REPEATS periods.
LEAST_WORDS = 24
REPEATS = 3

# The smallest block: a run of LEAST_WORDS words holds one with its next copy for every shorter period.
_BLOCK = 8

BATCH_BYTES = 2_000_000


class SuccessorTree:
    """A wavelet tree over numbers: the neighbours of a value among those in a range of places, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self._zeros = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1 > 0
            self._zeros.append((bit, np.append(0, np.cumsum(~ones))))
            values = np.concatenate((values[~ones], values[ones]))

    def _below(self, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many values of each range are smaller."""
        found = np.where(value >> len(self._zeros) > 0, end - start, 0)
        for bit, zeros in self._zeros:
            one = (value >> bit) & 1 > 0
            low, high = zeros[start], zeros[end]
            found += np.where(one & (value >> len(self._zeros) == 0), high - low, 0)
            start, end = np.where(one, zeros[-1] + start - low, low), np.where(one, zeros[-1] + end - high, high)
        return found

    def _smallest(self, start: np.ndarray, end: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The value with this number, from 0, in the order of each range's values."""
        value = np.zeros(len(start), dtype=np.int64)
        for bit, zeros in self._zeros:
            low, high = zeros[start], zeros[end]
            one = number >= high - low
            value += one.astype(np.int64) << bit
            number = np.where(one, number - (high - low), number)
            start, end = np.where(one, zeros[-1] + start - low, low), np.where(one, zeros[-1] + end - high, high)
        return value

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of each range from ``least`` on; -1 without one."""
        below = self._below(start, end, least)
        return np.where(below < end - start, self._smallest(start, end, np.minimum(below, end - start - 1)), -1)

    def predecessor(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The greatest value of each range below ``limit``; -1 without one."""
        below = self._below(start, end, limit)
        return np.where(below > 0, self._smallest(start, end, np.maximum(below - 1, 0)), -1)


def repeated_blocks(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again in their text, and the part of the suffix array that holds their copies.

    ``words`` are the numbers of all texts' words, joined, and ``sizes`` the words
    of each text. A block has a row: place, size, and start and end of its copies.
    The suffix array is sorted by prefix doubling; suffixes that differ already
    are left alone.
    """
    total = len(words)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = starts + np.repeat(sizes, sizes)
    key = np.repeat(np.arange(len(sizes)), sizes) * (int(words.max(initial=0)) + 1) + words
    suffixes = np.argsort(key, kind="stable")
    rank = np.empty(total, dtype=np.int64)  # the first place of a suffix's equals
    slots, length, blocks, held = np.arange(total), 1, [], None
    key = key[suffixes]
    while True:
        # ``slots`` are the open places of the suffix array, ``key`` what their suffixes were sorted by.
        own = suffixes[slots]
        new = np.append(True, key[1:] != key[:-1])[:len(slots)]
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank[own] = slots[first][group]
        members = np.diff(np.append(first, len(slots)))[group]
        still = members > 1
        slots, own, members = slots[still], own[still], members[still]
        if length == _BLOCK:
            held = slots
        if length >= _BLOCK:
            aligned = (own - starts[own]) % length == 0
            place = own[aligned]
            low = np.searchsorted(held, rank[place])
            blocks.append(np.stack([place, np.full(len(place), length), low, low + members[aligned]]))
        if not len(slots) or length >= _BLOCK and 2 * length * REPEATS > sizes.max():
            break
        after = own + length
        key = rank[own] * (total + 1) + np.where(after < ends[own], rank[np.minimum(after, total - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        suffixes[slots], key = own[order], key[order]
        length *= 2
    return np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64), suffixes[held if held is not None else slots]


class _Stretches:
    """Longest stretches of one text in which words ``period`` apart are equal."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._last: dict[int, tuple[int, int]] = {}

    def around(self, place: int, period: int) -> tuple[int, int]:
        """Start and end of the stretch through ``place`` and the word one period later, which must be equal."""
        start, end = self._last.get(period, (0, 0))
        if not start <= place < end - period:
            start = place - self._equal(self._words[:place][::-1], self._words[:place + period][::-1])
            end = place + period + self._equal(self._words[place:], self._words[place + period:])
            self._last[period] = start, end
        return start, end

    @staticmethod
    def _equal(one: np.ndarray, other: np.ndarray) -> int:
        """How many first words are equal."""
        done, step, size = 0, 32, min(len(one), len(other))
        while done < size:
            differs = one[done:min(done + step, size)] != other[done:min(done + step, size)]
            if differs.any():
                return done + int(differs.argmax())
            done, step = done + step, 2 * step
        return size


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Start, length and smallest period of each text's runs, in this order."""
    (place, size, low, high), suffixes = repeated_blocks(words, sizes)
    tree = SuccessorTree(suffixes)
    first = tree.successor(low, high, place + size)
    last = tree.predecessor(low, high, place + 2 * size)
    first = np.where(first < place + 2 * size, first, -1)
    second = np.where(first >= 0, tree.successor(low, high, first + 1), -1)
    # Copies that overlap the block: the nearest shows the block's own period.
    near = np.where(size == _BLOCK, tree.successor(low, high, place + 1), -1)
    near = np.where(near < place + size, near, -1)

    found: list[dict[tuple[int, int], int]] = [{} for _ in sizes]
    starts = np.cumsum(sizes) - sizes
    some = np.flatnonzero((first >= 0) | (near >= 0))
    text = np.searchsorted(starts, place[some], side="right") - 1
    stretches: dict[int, _Stretches] = {}
    columns = [column[some].tolist() for column in (place, first, second, last, near)]
    for number, at, one, two, end, close in zip(text.tolist(), *columns, strict=True):
        start = int(starts[number])
        if number not in stretches:  # each size of block starts again at the first text
            stretches[number] = _Stretches(words[start:start + int(sizes[number])])
        around, block = stretches[number].around, at - start
        periods = [close - at] if close >= 0 else []
        if one >= 0:
            if one == end or two == end:
                periods += {one - at, end - at}
            else:
                own, copy = around(block, two - one), around(one - start, two - one)
                periods += {copy[0] - own[0], copy[1] - own[1]}
        for period in periods:
            if 0 < period < sizes[number] - block and words[at] == words[at + period]:
                begin, stop = around(block, period)
                if stop - begin >= max(LEAST_WORDS, REPEATS * period):
                    found[number][begin, stop] = min(period, found[number].get((begin, stop), period))
    return [sorted((begin, stop - begin, period) for (begin, stop), period in runs.items()) for runs in found]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, runs (array of start, length, period; by start, then period) and text.

    Words are the runs between ASCII white space, numbered from 0. ``text`` keeps
    the words outside runs and the first period of each run, unless another run
    repeats them, with one space between words. NULL texts count as empty, which
    have no runs. Repeated rows are kept, and other columns are ignored.
    """
    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(text or "").encode("utf-8", "replace").split() for text in batch.column(1).to_pylist()]
        sizes = np.array([len(own) for own in texts], dtype=np.int64)
        numbers = defaultdict(count().__next__)
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
        runs = find_runs(words, sizes)
        kept = []
        for own, found in zip(texts, runs, strict=True):
            if found:
                repeated = np.zeros(len(own), dtype=bool)
                for start, length, period in found:
                    repeated[start + period:start + length] = True
                own = [own[place] for place in np.flatnonzero(~repeated).tolist()]
            kept.append(b" ".join(own).decode())
        rows = [[{"start": start, "length": length, "period": period} for start, length, period in found] for found in runs]
        return pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(rows, run_type), pa.array(kept, pa.string())],
                                          ["doc_id", "runs", "text"])

    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return map_texts(docs, ["doc_id", "text"], "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string",
                     search, batch_bytes=BATCH_BYTES)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_runs, the run with the most periods and digests of all runs and of the kept text.

    Of equal runs the first counts, then the one with the shorter period; start,
    length, period and exponent_milli (periods in thousandths) are NULL without a run.
    """
    # Quotients of texts with less than 2**26 words are equal as doubles only if they are equal.
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("exponent"), (-run.start).alias("start"), (-run.period).alias("period"), run.length.alias("length"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return (periodic_runs(docs).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
                    F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
                    F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
