"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Texts are compared as sets of word shingles (ASCII letters in lower case).

1. Documents with equal sets are folded into the one with the smallest id.
2. MinHash signatures are cut into bands; documents sharing a band are
   candidates. The number of bands follows from the similarity and the
   accepted chance of missing a pair.
3. Candidates form clusters. Each is compared inside Spark tasks, in blocks of
   bounded size, so a cluster of any size is spread over many tasks. A pair's
   signatures are compared batch by batch (Satuluri and Parthasarathy, 2012):
   it is dropped once the posterior chance of reaching the similarity falls
   below ``MISS``. Survivors are confirmed on their full shingle sets.
4. A task returns at most one link per document, to the first document of the
   group that it found linked; components of all links give the result.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.components import connected_components
from turnstile.llm.shingles import mix64, shingle_set
from turnstile.llm.tables import map_texts, stored
from turnstile.sources.parquet import read_table

SHINGLE_WORDS = 5
PERCENT = 85

# MinHash values per band, and the accepted chance that a pair of exactly the
# wanted similarity shares no band, or is dropped at a signature comparison.
BAND_ROWS = 8
MISS = 1e-4
# Signature values compared before each decision.
BATCH = 32

# Most documents and shingles of a block of a cluster; a task holds two blocks.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 500_000


def band_count(percent: int, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands needed to miss a pair at ``percent`` similarity with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** rows)))


@lru_cache(maxsize=4)
def _hash_family(size: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32)
    return numbers[:size, None] | np.uint32(1), numbers[size:, None]


def minhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values of a non-empty shingle set."""
    factor, shift = _hash_family(size)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    with np.errstate(over="ignore"):
        parts = [(values[at:at + 2048] * factor + shift).min(axis=1) for at in range(0, len(values), 2048)]
    return np.minimum.reduce(parts)


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values, different between bands."""
    bands = signature.reshape(-1, rows).astype(np.uint64)
    key = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for column in range(rows):
        key = mix64(key ^ bands[:, column])
    return key


def _lowered(text: str | None) -> bytes:
    """UTF-8 with A-Z in lower case; other letters stay."""
    return (text or "").encode("utf-8", "replace").lower()


def profiles(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of its shingle set and its band keys."""
    bands = band_count(percent)

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, keys = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(_lowered(text.as_py()), size)
            counts.append(len(shingles))
            mixed = mix64(shingles + np.uint64(1))
            digests.append((int(np.add.reduce(mixed)), int(np.bitwise_xor.reduce(mixed))))
            if len(shingles):
                keys.append(band_keys(minhash(shingles, bands * BAND_ROWS)))
        filled = np.array(counts) > 0
        offsets = np.concatenate(([0], np.cumsum(filled * bands))).astype(np.int32)
        digest = np.array(digests, dtype=np.uint64).astype(np.int64)
        values = np.concatenate(keys).astype(np.int64) if keys else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digest[:, 0]),
             pa.array(digest[:, 1]), pa.ListArray.from_arrays(offsets, values)],
            ["doc_id", "n_shingles", "digest_sum", "digest_xor", "bands"])

    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, n_shingles long, digest_sum long, digest_xor long, bands array<long>", profile)


def least_matches(seen: int, percent: int, miss: float = MISS) -> int:
    """Fewest equal values among ``seen`` at which the similarity may still be reached.

    With a uniform prior the chance of a similarity of at least t after m
    matches is the binomial sum over i <= m of C(n+1, i) t^i (1-t)^(n+1-i).
    """
    t, chance = percent / 100, 0.0
    for matches in range(seen + 1):
        chance += math.comb(seen + 1, matches) * t ** matches * (1 - t) ** (seen + 1 - matches)
        if chance >= miss:
            return matches
    return seen


def _candidates(signatures: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Pairs of rows (i < j) that share a band; only pairs between the blocks if there are two."""
    keys = np.stack([band_keys(s) for s in signatures])
    shared = np.zeros((len(keys), len(keys)), dtype=bool)
    for band in keys.T:
        shared |= band[:, None] == band[None, :]
    if own.min() != own.max():
        shared &= own[:, None] != own[None, :]
    return np.argwhere(np.triu(shared, 1))


def _surviving(pairs: np.ndarray, signatures: np.ndarray, percent: int) -> np.ndarray:
    """Pairs left after all signature batches, the most similar first."""
    kept, scores = [], []
    for at in range(0, len(pairs), 50_000):
        part = pairs[at:at + 50_000]
        matches = np.zeros(len(part), dtype=np.int64)
        for start in range(0, signatures.shape[1], BATCH):
            batch = signatures[:, start:start + BATCH]
            matches += (batch[part[:, 0]] == batch[part[:, 1]]).sum(axis=1)
            enough = matches >= least_matches(min(start + BATCH, signatures.shape[1]), percent)
            part, matches = part[enough], matches[enough]
        kept.append(part)
        scores.append(matches)
    if not kept:
        return pairs
    return np.concatenate(kept)[np.argsort(-np.concatenate(scores), kind="stable")]


def linked_groups(sets: list[np.ndarray], own: np.ndarray, percent: int) -> list[int]:
    """For each shingle set, the first set that links lead to, itself included."""
    signatures = np.stack([minhash(s, band_count(percent) * BAND_ROWS) for s in sets])
    first = list(range(len(sets)))

    def find(node: int) -> int:
        while first[node] != node:
            first[node] = first[first[node]]
            node = first[node]
        return node

    members = [set(s.tolist()) for s in sets]
    for i, j in _surviving(_candidates(signatures, own), signatures, percent).tolist():
        a, b = find(i), find(j)
        if a == b:
            continue
        common = len(members[i] & members[j])
        if 100 * common >= percent * (len(members[i]) + len(members[j]) - common):
            first[max(a, b)] = min(a, b)
    return [find(node) for node in range(len(sets))]


def _cluster_blocks(clusters: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each document with the pairs of blocks of its cluster that it takes part in.

    Columns: doc_id, component, own (its block), low and high (the pair).
    """
    counted = clusters.join(sizes, clusters.node == sizes.doc_id).select("doc_id", "component", "n_shingles")
    blocks = counted.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = counted.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    return (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("doc_id", "component", "own", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least ``percent``.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns
    one row per input row: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links) and kept (whether that is the document itself).
    Texts with fewer than ``size`` words are one shingle; NULL, empty and
    blank texts have none and stand alone. Rows repeated with the same doc_id
    get the same component.
    """
    table = stored(profiles(docs, percent, size), "shingle-profiles")
    digest = ["digest_sum", "digest_xor", "n_shingles"]
    firsts = table.filter("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    firsts = stored(firsts, "distinct-sets")
    distinct = table.join(firsts.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi")

    bands = stored(distinct.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = (bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("band", "first"))
    clusters = connected_components(bands.join(shared, "band"), "doc_id", "first")

    blocks = _cluster_blocks(clusters, firsts.select(F.col("first_id").alias("doc_id"), "n_shingles"))
    texts = docs.select("doc_id", "text").join(blocks, "doc_id")

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        sets = [shingle_set(_lowered(text), size) for text in group["text"]]
        ids = group["doc_id"].to_numpy()
        links = pd.DataFrame({"doc_id": ids, "linked_id": ids[linked_groups(sets, group["own"].to_numpy(), percent)]})
        return links[links["doc_id"] != links["linked_id"]]

    links = texts.groupBy("component", "low", "high").applyInPandas(verify, "doc_id long, linked_id long")
    components = connected_components(links, "doc_id", "linked_id").withColumnRenamed("node", "first_id")

    grouped = firsts.join(components, "first_id", "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id"))
    return (table.select("doc_id", *digest).join(grouped, digest, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """:func:`near_duplicates` over the whole ``documents`` table of ``base``."""
    return near_duplicates(read_table(spark, base, "documents"))
