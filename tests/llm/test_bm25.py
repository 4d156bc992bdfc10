"""Search results equal those of scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from turnstile.llm.bm25 import Queries, Shard, search, terms


def brute_force(docs, queries, top):
    words = {i: re.findall(r"[^\W_]+", (t or "").lower()) for i, t in docs}
    mean = sum(map(len, words.values())) / len(words)
    having = Counter(w for own in words.values() for w in set(own))
    found = []
    for query_id, text in queries:
        scores = {}
        for i, own in words.items():
            counts, total = Counter(own), 0.0
            for w in set(re.findall(r"[^\W_]+", (text or "").lower())):
                if counts[w]:
                    idf = math.log(1 + (len(words) - having[w] + 0.5) / (having[w] + 0.5))
                    total += idf * counts[w] * 2.2 / (counts[w] + 1.2 * (0.25 + 0.75 * len(own) / mean))
            if total:
                scores[i] = round(total, 6)
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:top]
        found += [(query_id, rank, i, score) for rank, (i, score) in enumerate(best, 1)]
    return sorted(found)


def test_results_equal_full_scores(spark):
    # Random words made up for the test, some far more frequent than others.
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, "Éa é, W1! " * 9000)]
    queries = [(i, text(rng.randint(1, 60))) for i in range(40)] + [(50, docs[5][1]), (51, None), (52, "nowhere"), (53, "w1 éa")]
    queries += [(60 + i, text(rng.randint(1, 60))) for i in range(400)]
    found = search(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, term long").repartition(3),
                   spark.createDataFrame(queries + queries[::7], "query_id long, text string"), 10)
    got = sorted(tuple(r) for r in found.collect())
    want = brute_force(docs, queries, 10)
    assert [(g[0], g[1], g[2]) for g in got] == [(w[0], w[1], w[2]) for w in want]
    assert all(abs(g[3] - w[3]) < 2e-6 for g, w in zip(got, want, strict=True))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert search(docs, queries.limit(0)).collect() == [] and search(docs.limit(0), queries).collect() == []


def test_blocks_that_cannot_win_are_skipped():
    texts = ["rare word"] * 70 + ["common"] * 6000
    rows = pd.DataFrame({"query_id": [1, 1], "term": terms("rare common"), "documents": [70, 6000]})
    shard = Shard(texts, Queries.build(rows, len(texts), 6140))
    query, found, score = shard.best(Queries.build(rows, len(texts), 6140), 0, 1, np.array([0.5]), 10)
    assert set(found) == set(range(70)) and len(set(query)) == 1 and (score > 0.5).all()


def test_repeated_documents_are_found_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(9, "a"), (9, "a")], "query_id long, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, queries).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, 2)]
