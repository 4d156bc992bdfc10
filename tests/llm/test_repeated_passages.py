"""Words removed as repeats equal those found by looking up every window."""

from __future__ import annotations

import hashlib
import random

from tests.conftest import data_dir
from turnstile.llm.repeated_passages import document_repeats, remove_repeats

WINDOW = 50


def brute_force(rows):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - WINDOW + 1):
            first.setdefault(tuple(words[i][k:k + WINDOW]), i)
    found = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - WINDOW + 1):
            if first[tuple(own[k:k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        found[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    return found


def made_up_rows():
    """Random words, passages and copies made up for the test."""
    rng = random.Random(9)
    text = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnopqrst") for _ in range(n)]
    passages = [text(n) for n in (49, 50, 51, 75, 120, 400)]
    rows = []
    for i in range(120):
        words = text(rng.randint(0, 90))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            words += passage[rng.choice((0, 0, 1, 7)):] + text(rng.randint(0, 30))
        rows.append((i * 7 % 121, " ".join(words)))
    rows += [(200 + k, rows[k][1]) for k in range(0, 40, 3)]
    rows += [(300, None), (301, ""), (302, "x " * 40), (303, "x " * 30_000), (304, "x\ty " * 25), (305, "x y\n" * 25)]
    return rows


def test_removed_words_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start long")
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs.repartition(4)).collect()}
    assert got == brute_force(rows)


def test_documents_table(spark):
    base = data_dir("sf0.01")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    assert {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, base).collect()} == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (7, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (5, 0), (5, 0), (7, 60)]
    assert remove_repeats(docs.limit(0)).collect() == []
