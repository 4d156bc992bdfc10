"""Documents resampled towards the words of a target corpus.

Every text becomes a bag of hashed word n-grams. Where an n-gram's bucket is
more frequent in the target than in the documents, it raises a document's
weight, otherwise it lowers it (Xie et al., 2023, "Data selection for language
models via importance resampling"). Adding Gumbel noise to the weights and
taking the highest scores draws documents without replacement in proportion to
their importance.

Words come from the tokenizers library's untrained Split pre-tokenizer over
text with A-Z in lower case.
"""

from __future__ import annotations

from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from turnstile.llm.tables import map_texts, stored
from turnstile.sources.parquet import read_table

# Runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000

# Drawn share of the documents that have at least LEAST_WORDS words, in per cent.
SHARE_PERCENT = 5
LEAST_WORDS = 20
SEED = 42

BATCH_BYTES = 4_000_000
# Distinct pieces of text whose words a task remembers.
REMEMBERED = 300_000


class Words:
    """The words of texts as lines with one space between words.

    Words never cross ASCII white space, so each distinct piece between it is
    cut by the library once and remembered for later texts.
    """

    def __init__(self):
        self._split = Split(Regex(WORD_PATTERN), "removed", invert=True)
        self._lines: dict[bytes, bytes] = {}

    def _cut(self, pieces: list[bytes]) -> None:
        joined = b" ".join(pieces).decode()
        last = 0
        words: list[list[str]] = [[]]
        for word, (start, end) in self._split.pre_tokenize_str(joined):
            # Pieces ended between this word and the one before it.
            words += [[] for _ in range(joined.count(" ", last, start))]
            words[-1].append(word)
            last = end
        lines = [" ".join(own).encode() for own in words]
        self._lines.update(zip(pieces, lines + [b""] * (len(pieces) - len(lines)), strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self._lines) > REMEMBERED:
            self._lines = {}
        pieces = [text.encode("utf-8", "replace").lower().split() for text in texts]
        if new := set(chain.from_iterable(pieces)) - self._lines.keys():
            self._cut(list(new))
        return [b" ".join(filter(None, map(self._lines.__getitem__, own))) for own in pieces]


def feature_buckets(line: bytes) -> tuple[int, np.ndarray]:
    """Words of a line, and the bucket of every run of one to LONGEST_RUN consecutive words with their spaces."""
    if not line:
        return 0, np.empty(0, "<u2")
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(line)]
    sums = [crc32(line[start:end]) for size in range(LONGEST_RUN) for start, end in zip(starts, ends[size:])]
    return len(starts), (np.array(sums, dtype=np.int64) % BUCKETS).astype("<u2")


def features(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words and buckets, two bytes for each feature."""
    def hashed(batch: pa.RecordBatch, words: Words) -> pa.RecordBatch:
        found = [feature_buckets(line) for line in words([text or "" for text in batch.column(1).to_pylist()])]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array([count for count, _ in found], pa.int64()),
             pa.array([buckets.tobytes() for _, buckets in found], pa.binary())], ["doc_id", "n_words", "buckets"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_words long, buckets binary", hashed, Words, BATCH_BYTES)


def bucket_counts(hashed: DataFrame) -> DataFrame:
    """Per bucket that occurs: bucket and n, its features in all rows of :func:`features`."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=BUCKETS)
        own = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(counts[own], pa.int64())], ["bucket", "n"])

    return (map_texts(hashed, ["buckets"], "bucket long, n long", count, batch_bytes=BATCH_BYTES)
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(source: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of each bucket, in thousandths of the natural logarithm of its frequency in the
    target over that in the source, with one more feature counted in every bucket."""
    s, t = [0] * BUCKETS, [0] * BUCKETS
    for counts, found in ((s, source), (t, target)):
        for row in found.collect():  # at most one per bucket
            counts[row.bucket] = row.n
    all_s, all_t = sum(s) + BUCKETS, sum(t) + BUCKETS
    return np.array([floor(1000 * log((own_t + 1) * all_s / ((own_s + 1) * all_t))) for own_s, own_t in zip(s, t)], np.int64)


def _scored(hashed: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """Weight and noisy score of each row of :func:`features`."""
    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets = [np.frombuffer(own, "<u2") for own in batch.column(2).to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(own) for own in buckets], pa.int64()),
             pa.array([int(gains[own].sum()) for own in buckets], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    weighted = map_texts(hashed, ["doc_id", "n_words", "buckets"], "doc_id long, n_words long, n_features long, weight long", weigh)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
                      seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words towards ``target``'s texts.

    Returns per row of ``docs``: doc_id, n_features, weight, score and rank (1 for
    the highest score; NULL for rows that aren't drawn). Equal scores go to the
    smaller doc_id, NULL first. A text that is NULL or has no word has no
    features and weight 0. Repeated rows are drawn each by itself. Other columns
    than doc_id and text are ignored. The noise depends on seed and doc_id alone.
    """
    hashed = stored(features(docs), "word-features")
    # A target without ids is as good: only its texts count.
    target_counts = bucket_counts(features(target.select(F.lit(None).cast("long").alias("doc_id"), "text")))
    scored = _scored(hashed, bucket_gains(bucket_counts(hashed), target_counts), seed)

    # Ranks over all rows without one task that holds them: each partition of the
    # sorted rows is numbered by itself, after the rows of the partitions before it.
    eligible = F.col("n_words") >= least_words
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    parts = stored(scored.withColumn("eligible", eligible).repartitionByRange(*order)
                   .withColumn("part", F.spark_partition_id()), "ranked-documents")
    sizes = parts.groupBy("part").agg(F.count_if("eligible").alias("own"))  # one row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = sizes.select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"),
                         F.floor(F.sum("own").over(everything) * percent / 100).alias("drawn"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (parts.join(F.broadcast(sizes), "part").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score",
                    F.when(F.col("eligible") & (F.col("place") <= F.col("drawn")), F.col("place")).alias("rank")))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents of ``base`` drawn towards the texts of its ``benchmark`` table."""
    return importance_sample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
