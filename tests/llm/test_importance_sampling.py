"""Weights, scores and ranks equal those computed text by text in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tests.conftest import data_dir
from turnstile.llm.importance_sampling import benchmark_like_documents, importance_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, target, percent=5, least=20):
    """Expected rows for (doc_id, text) pairs and target texts."""
    def buckets(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), Counter(crc32(run.encode()) % 10_000 for run in runs)

    own = [(doc_id, *buckets(text)) for doc_id, text in docs]
    s, t = Counter(), Counter()
    for _, _, found in own:
        s += found
    for text in target:
        t += buckets(text)[1]
    all_s, all_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, n_words, found in own:
        weight = sum(gain[b] * n for b, n in found.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, found.total(), weight, score, None, n_words >= least])
    drawn = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(drawn[:len(drawn) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_odd_texts(spark):
    rng = random.Random(5)
    pieces = ["a", "B", "Éa", "é", "x1", "it's", "a-b", "\t", "\n\n", "中文", "\xa0", "c\x85d", "_", "…", "w" * 300, ".", "\x1c"]
    docs = [(i, " ".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "a " * 50_000), (None, "a b " * 30), (7, docs[7][1]), (503, "!!! ...")]
    target = ["a b a b", None, "", "中文 x1 " * 20]
    frame = spark.createDataFrame([(i, t, 0, "b") for i, t in docs], "doc_id long, text string, score int, bucket string")
    other = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 100):
        got = importance_sample(frame.repartition(6), other, percent).collect()
        assert sorted((tuple(r) for r in got), key=str) == brute_force(docs, target, percent)


def test_documents_table(spark):
    base = data_dir("sf0.01")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    assert sorted((tuple(r) for r in benchmark_like_documents(spark, base).collect()), key=str) == brute_force(docs, target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    none = docs.limit(0)
    assert importance_sample(none, docs).collect() == []
    assert [tuple(r) for r in importance_sample(docs, none, 100).collect()] == brute_force([(1, "a b " * 20)], [], 100)
