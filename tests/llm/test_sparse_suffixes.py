"""Shared passages are those that looking up every window finds."""

from __future__ import annotations

import random

from tests.conftest import data_dir
from tests.llm.test_repeated_passages import WINDOW, made_up_rows
from turnstile.llm.sparse_suffixes import document_passages, shared_passages


def brute_force(rows):
    """Per document, the words inside windows that another document has."""
    words = {i: (t or "").encode().split() for i, t in rows}
    having = {}
    for i, own in words.items():
        for k in range(len(own) - WINDOW + 1):
            having.setdefault(tuple(own[k:k + WINDOW]), set()).add(i)
    found = {}
    for i, own in words.items():
        for k in range(len(own) - WINDOW + 1):
            if len(having[tuple(own[k:k + WINDOW])]) > 1:
                found.setdefault(i, set()).update(range(k, k + WINDOW))
    return found


def covered(rows):
    found = {}
    for r in rows:
        assert r.end_word - r.start_word >= WINDOW
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    return found


def assert_found(got, want):
    assert got == want


def test_passages_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place long")
    assert_found(covered(shared_passages(docs.repartition(4)).collect()), brute_force(rows))


def test_texts_of_frequent_lines(spark):
    """Documents that share less than a window stand between those that share a passage."""
    rng = random.Random(3)
    # Lines of random words, made up for the test.
    lines = [" ".join(str(rng.randrange(10_000)) for _ in range(rng.randint(12, 20))) for _ in range(30)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(12))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert_found(covered(shared_passages(docs).collect()), brute_force(rows))


def test_documents_table(spark):
    base = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    assert_found(covered(document_passages(spark, base).collect()), brute_force(rows))


def test_empty_table_and_repeated_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text)], "doc_id long, text string")
    assert shared_passages(docs).collect() == [] and shared_passages(docs.limit(0)).collect() == []
