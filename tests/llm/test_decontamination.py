"""Benchmark passages found equal those of trying every window."""

from __future__ import annotations

import random
import re

from turnstile.llm.decontamination import benchmark_passages


def _words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def _runs(tokens, size):
    return {" ".join(tokens[i:i + size]) for i in range(len(tokens) - size + 1)}


def brute_force(docs, items):
    found = set()
    for doc_id, text in docs:
        tokens = _words(text)
        for item_id, item in items:
            wanted = _words(item)
            size = min(5, len(wanted))
            runs = _runs(wanted, size) if wanted else set()
            for start in range(len(tokens) if runs else 0):
                shared = runs & _runs(tokens[start:start + len(wanted)], size)
                if sum(map(len, shared)) >= 0.8 * sum(map(len, runs)):
                    found.add((doc_id, item_id))
    return found


def test_reordered_and_edited_passages(spark):
    """Halves and thirds swapped, words inserted, left out and replaced; all words are made up for the test."""
    rng = random.Random(12)
    text = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]
    items = [(i, " ".join(text(rng.randint(9, 70)))) for i in range(40)]
    items += [(50 + i, f"{items[0][1]} {' '.join(text(3))}") for i in range(20)]  # items with a common beginning
    docs = []
    for i in range(240):
        part = items[i % 60][1].split()
        cut = rng.randrange(1, len(part))
        edit = i // 60
        if edit == 0:
            part = part[cut:] + part[:cut]
        elif edit == 1:
            part[cut:cut] = text(rng.randint(1, 4))
        elif edit == 2:
            del part[cut:cut + rng.randint(1, 4)]
        else:
            part = part[int(len(part) * rng.choice((0.1, 0.15, 0.2, 0.25))):]
        docs.append((i, " ".join(text(rng.randint(0, 40)) + part + text(rng.randint(0, 40)))))
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = brute_force(docs, items)
    assert len(expected) > 100 and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_passages_equal_every_window(spark):
    # Random words made up for the test; some texts hold whole, edited or half items.
    rng = random.Random(2)
    text = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]
    items = [(i, " ".join(text(rng.randint(12, 50)))) for i in range(15)]
    items += [(20, "Two words"), (21, None), (22, "..."), items[0], (None, " ".join(text(20)))]
    docs = []
    for i in range(60):
        own = text(rng.randint(0, 120))
        part = items[i % 15][1].split()
        if i % 3 == 0:
            part[len(part) // 2] = "changed"
        if i % 5 == 0:
            part = part[:len(part) // 2]
        docs.append((i, " ".join(own + (part if i % 4 else []) + text(30)).upper()))
    docs += [(100, "just two\nwords here"), (101, None), (102, ""), (103, "!"), docs[1], (104, items[3][1]),
             (105, "x " * 20_000 + items[4][1])]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, start int, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_passages(table, bench).collect()
    assert len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    assert {(r.doc_id, r.item_id) for r in rows} == brute_force(docs[:-1], items) | {(105, 4)}
    assert next(r.start_word for r in rows if r.doc_id == 105) == 20_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert benchmark_passages(docs, bench.limit(0)).collect() == []
    assert benchmark_passages(docs.limit(0), bench).collect() == []
