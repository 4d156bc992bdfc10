"""Runs equal those found by comparing every text with itself at every distance."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.conftest import data_dir
from turnstile.llm.periodic_runs import SuccessorTree, find_runs, periodic_runs, run_digests


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def fibonacci(size):
    one, two = "a", "ab"
    while len(two) < size:
        one, two = two, two + one
    return list(two[:size])


def made_up_texts(seed, number=400):
    """Texts with planted repetitions, nested and with errors, made up for the test."""
    rng = random.Random(seed)
    texts = [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 500, list("ab" * 11 + "a"), list("ab" * 12), fibonacci(400), fibonacci(401)[1:]]
    for _ in range(number):
        letters = "abcdefghijklmnop"[:rng.choice((1, 2, 2, 3, 16))]
        text = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice(letters) for _ in range(rng.choice((1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 40)))]
            if rng.random() < 0.4:
                unit = unit[:3] * rng.randint(1, 8) + unit
            text += (unit * 12)[:rng.randint(1, min(len(unit) * 12, 300))]
            text += [rng.choice(letters + "xyz") for _ in range(rng.choice((0, 0, 1, 5)))]
        if rng.random() < 0.3:
            text[rng.randrange(len(text))] = "!"
        texts.append(text)
    return texts


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_brute_force(seed):
    texts = made_up_texts(seed)
    words = np.array([ord(word) for text in texts for word in text])
    for text, runs in zip(texts, find_runs(words, np.array([len(text) for text in texts])), strict=True):
        assert runs == brute_force(text), "".join(text)


def test_neighbours_in_ranges():
    rng = np.random.default_rng(1)
    values = rng.permutation(77)
    tree = SuccessorTree(values)
    start = rng.integers(0, 70, 500)
    end, value = start + rng.integers(1, 7, 500), rng.integers(0, 140, 500)
    after, before = tree.successor(start, end, value), tree.predecessor(start, end, value)
    for s, e, v, a, b in zip(start, end, value, after, before, strict=True):
        own = values[s:e]
        assert a == min(own[own >= v], default=-1) and b == max(own[own < v], default=-1)


def expected(text):
    words = (text or "").encode().split()
    runs = brute_force(words)
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    gone = {place for start, length, period in runs for place in range(start + period, start + length)}
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    kept = b" ".join(word for place, word in enumerate(words) if place not in gone)
    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())


def test_digests_of_odd_texts(spark):
    texts = [" ".join(text) for text in made_up_texts(9, 150)]
    texts += [None, "", " \t\n", "é\tü\n" * 40, "a b\xa0 " * 40, "word " * 100_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    long = len(texts) - 1
    rows = {row.doc_id: tuple(row)[1:] for row in run_digests(docs.repartition(3)).collect()}
    assert rows.pop(long)[:5] == (1, 0, 100_000, 1, 100_000_000)
    assert rows == {i: expected(text) for i, text in enumerate(texts[:-1])}


def test_documents_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert {row.doc_id: tuple(row)[1:] for row in run_digests(docs).collect()} == {i: expected(t) for i, t in texts.items()}


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    assert [(row.text, len(row.runs)) for row in periodic_runs(docs).collect()] == [("a b", 1)] * 3
    assert run_digests(docs.limit(0)).collect() == []
