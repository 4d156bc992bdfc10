"""Passages of ``WINDOW`` words that an earlier document has too, found by fixed-block anchors.

Every text is cut into blocks of half a window, its reference blocks, and any
window holds a whole one. All rolling windows of block length probe the blocks;
a block that is met a second time is an anchor. Around a document's anchors,
and only there, hashes of full windows are compared across documents. Windows
that repeat one after another make up the maximal exact repeats.

The probes are by far the most data. They are sent as packed 32-bit values in
buckets of even size, not as rows; a chance hit only adds windows to compare.
Documents with the same words throughout count as one until the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.shingles import window_hashes, word_hashes
from turnstile.llm.tables import map_texts, stored, stored_with
from turnstile.sources.parquet import read_table

WINDOW = 50

# Probes that one task compares at once.
BUCKET_PROBES = 4_000_000


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _scan(docs: DataFrame, block: int) -> DataFrame:
    """Per document: doc_id, n_words, words_sha256 of all its words, and its block hashes."""
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, blocks = [], [], []
        for value in batch.column(1):
            text = _encoded(value.as_py())
            words = word_hashes(text)
            counts.append(len(words))
            digests.append(_digest(text.split()))
            blocks.append(window_hashes(words, block)[::block].astype(np.int64))
        offsets = np.cumsum([0, *map(len, blocks)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(offsets, np.concatenate(blocks))],
            ["doc_id", "n_words", "words_sha256", "blocks"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_words long, words_sha256 string, blocks array<long>", scan)


def _bucket(value: Column, buckets: int) -> Column:
    return (F.shiftrightunsigned(value, 33) % buckets).cast("int")


def _anchors(docs: DataFrame, block: int, buckets: int) -> DataFrame:
    """Reference blocks that some rolling window repeats, as (bucket, low): a part of their hash."""
    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        rolling = [window_hashes(word_hashes(_encoded(text.as_py())), block) for text in batch.column(0)]
        own = np.concatenate([np.arange(len(r)) % block == 0 for r in rolling])
        hashes = np.concatenate(rolling)
        place = ((hashes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(buckets + 1))
        low, own = hashes.astype(np.uint32)[order], own[order]
        parts = [(low[a:b], own[a:b]) for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets, dtype=np.int32)), pa.array([p.tobytes() for p, _ in parts], pa.binary()),
             pa.array([p[o].tobytes() for p, o in parts], pa.binary())], ["bucket", "probes", "blocks"])

    def repeated(group: pd.DataFrame) -> pd.DataFrame:
        probes = np.sort(np.frombuffer(b"".join(group["probes"]), dtype=np.uint32))
        twice = np.unique(probes[1:][probes[1:] == probes[:-1]])
        blocks = np.unique(np.frombuffer(b"".join(group["blocks"]), dtype=np.uint32))
        found = np.intersect1d(twice, blocks, assume_unique=True)
        return pd.DataFrame({"bucket": group["bucket"].iloc[0], "low": found.astype(np.int64)})

    packed = map_texts(docs, ["text"], "bucket int, probes binary, blocks binary", probe)
    return packed.groupBy("bucket").applyInPandas(repeated, "bucket int, low long")


def _windows(texts: DataFrame, window: int, block: int) -> DataFrame:
    """Hash, doc_id and start of every window that holds one of the document's anchors."""
    def near(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, ids, starts = [], [], []
        for doc_id, anchors, text in zip(*(batch.column(k) for k in range(3)), strict=True):
            every = window_hashes(word_hashes(_encoded(text.as_py())), window)
            at = np.array(anchors.as_py(), dtype=np.int64)[:, None] * block - np.arange(window - block + 1)
            at = np.unique(at[(at >= 0) & (at < len(every))])
            hashes.append(every[at].astype(np.int64))
            starts.append(at)
            ids.append(np.full(len(at), doc_id.as_py(), dtype=np.int64))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (hashes, ids, starts)],
                                          ["window", "doc_id", "start"])

    return map_texts(texts, ["doc_id", "anchors", "text"], "window long, doc_id long, start long", near)


def _without_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Per document with repeated windows: doc_id, n_removed and kept_sha256."""
    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        removed, digests = [], []
        for starts, text in zip(batch.column(1), batch.column(2), strict=True):
            words = _encoded(text.as_py()).split()
            steps = np.zeros(len(words) + 1, dtype=np.int64)
            starts = np.array(starts.as_py(), dtype=np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + window, -1)
            covered = np.cumsum(steps[:-1]) > 0
            removed.append(int(covered.sum()))
            digests.append(_digest([w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                          ["doc_id", "n_removed", "kept_sha256"])

    return map_texts(texts, ["doc_id", "starts", "text"], "doc_id long, n_removed long, kept_sha256 string", remove)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller doc_id.

    Words are runs without ASCII white space, compared exactly. Windows are
    judged on the input, not on what is left. Returns one row per document:
    doc_id, n_words, n_removed and kept_sha256 (kept words joined by one
    blank). NULL, empty and short texts have no window and lose nothing, nor
    do rows without a doc_id. Rows with the same doc_id never repeat each other.
    """
    block = window // 2
    table, seen = stored_with(_scan(docs, block), "text-blocks", words=F.sum("n_words"))
    buckets = (seen["words"] or 0) // BUCKET_PROBES + 1
    anchors = stored(_anchors(docs, block, buckets), "anchors")

    firsts = stored(table.filter(F.col("n_words") >= window).groupBy("words_sha256")
                    .agg(F.min("doc_id").alias("first_id")), "distinct-texts")
    own = (table.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
           .select("doc_id", F.posexplode("blocks").alias("number", "hash"))
           .select("doc_id", "number", _bucket(F.col("hash"), buckets).alias("bucket"),
                   F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low")))
    held = own.join(anchors, ["bucket", "low"]).groupBy("doc_id").agg(F.collect_set("number").alias("anchors"))
    texts = stored(docs.select("doc_id", "text").join(held, "doc_id"), "anchored-texts")

    windows = stored(_windows(texts, window, block), "windows")
    shared = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").select("window", "first"))
    repeated = (windows.join(shared, "window").filter(F.col("doc_id") > F.col("first"))
                .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))
    changed = _without_repeats(texts.select("doc_id", "text").dropDuplicates(["doc_id"]).join(repeated, "doc_id"), window)

    whole = F.col("first_id") < F.col("doc_id")
    return (table.join(firsts, "words_sha256", "left").join(changed, "doc_id", "left")
            .select("doc_id", "n_words",
                    F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
                    F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256")))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """:func:`remove_repeats` over the whole ``documents`` table of ``base``."""
    return remove_repeats(read_table(spark, base, "documents"))
