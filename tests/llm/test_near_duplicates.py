"""Near-duplicate groups equal those of comparing every pair of texts."""

from __future__ import annotations

import random

from turnstile.llm.near_duplicates import least_matches, linked_groups, near_duplicates
from turnstile.llm.shingles import shingle_set

PERCENT = 85


def _sets(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def brute_force(rows):
    """Component by comparing every pair, for rows of (doc_id, text)."""
    sets = {i: _sets(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= PERCENT * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a] = label[b]
                    changed = True
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_rows():
    """Chains of edited copies, exact copies and odd texts, made up for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    rows, doc_id = [], 40
    for _ in range(12):
        words = [word() for _ in range(rng.randint(30, 160))]
        for _ in range(rng.randint(1, 7)):
            rows.append((doc_id, " ".join(words)))
            doc_id += rng.choice((-1, 3, 5)) if doc_id > 60 else 7
            words = words[:]
            for _ in range(rng.choice((0, 1, 1, 2, 3))):
                words[rng.randrange(len(words))] = word()
    rows = list({i: (i, t) for i, t in rows}.values())
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three four five"),
             (7, "é É x y z"), (8, "É É x y z"), (9, "one\x0btwo"), (10, "w " * 30_000)]
    return rows


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, band long, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    twice = spark.createDataFrame([(3, "a b c d e f")] * 2 + [(None, "a b c d e f")], "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in near_duplicates(twice).orderBy("doc_id").collect()] == [
        (None, 3), (3, 3), (3, 3)]


def test_blocks_of_one_cluster_join_up():
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(200)]
    sets = [shingle_set(" ".join(words[:k] + ["new"] + words[k + 1:]).encode(), 5) for k in range(0, 200, 20)]
    import numpy as np
    assert set(linked_groups(sets, np.zeros(len(sets), int), PERCENT)) == {0}
    between = linked_groups(sets, np.arange(len(sets)) % 2, PERCENT)
    assert set(between) == {0}


def test_signature_bound_keeps_likely_pairs():
    # At the wanted similarity, 27 of 32 equal values are expected.
    assert 12 <= least_matches(32, PERCENT) <= 20
    assert least_matches(224, PERCENT) > 150
