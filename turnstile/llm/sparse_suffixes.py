"""Passages that documents share, found with a sparse suffix array.

Only the suffixes that start at minimisers are kept: of every ``WINDOW`` words
in a row, the run of ``GRAM`` words with the smallest hash. Equal passages
select equal places, so each shared passage of ``WINDOW`` words has a kept
suffix at the same place in all its copies. Suffixes whose first words occur in
one document only are dropped. The others are sorted twice, by the words that
follow and by those that go before, and neighbours are compared in both
directions. In texts made of frequent lines, documents that share less may stand
between two that share a passage, so the windows of ``WINDOW`` words around the
kept suffixes are also looked up by their hash: every one that two documents
have belongs to a passage. Documents with the same words are one document for all
of this: they share the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.shingles import window_hashes, word_hashes
from turnstile.llm.tables import map_texts, stored
from turnstile.sources.parquet import read_table

WINDOW = 50
GRAM = 10


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "replace"))


def minimisers(words: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest gram (the first of equals) of each window, and the hashes of these grams."""
    hashes = window_hashes(words, gram)
    span = window - gram + 1
    if len(hashes) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1)
    places = np.unique(smallest + np.arange(len(smallest)))
    return places, hashes[places]


def _profiles(docs: DataFrame, window: int) -> DataFrame:
    """Per document: doc_id, n_words, a digest of its words, and the kept suffixes (gram and place)."""
    def select(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, grams, places = [], [], [], []
        for text in batch.column(1):
            words = _words(text.as_py())
            place, gram = minimisers(words, window)
            counts.append(len(words))
            digests.append(blake2b(b" ".join((text.as_py() or "").encode("utf-8", "replace").split()), digest_size=16).digest())
            grams.append(gram)
            places.append(place)
        offsets = np.cumsum([0, *map(len, grams)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(offsets, np.concatenate(grams).view(np.int64)),
             pa.ListArray.from_arrays(offsets, np.concatenate(places).astype(np.int32))],
            ["doc_id", "n_words", "digest", "grams", "places"])

    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, n_words long, digest binary, grams array<long>, places array<int>", select)


def _suffixes(texts: DataFrame, window: int) -> DataFrame:
    """The next ``window`` words of each kept suffix and as many before it, nearest first, as 32-bit hashes.

    Places outside the text are filled with numbers that no other suffix has there.
    ``windows`` has the hashes of the windows that hold the suffix's gram and
    start after the kept place before it, the first of them at word ``first``.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, places, after, before, firsts, sizes, windows = [], [], [], [], [], [], []
        for doc_id, kept, text in zip(*(batch.column(k) for k in range(3)), strict=True):
            hashes = _words(text.as_py())
            words = (hashes >> np.uint64(32)).astype(np.uint32)
            kept = np.sort(np.array(kept.as_py(), dtype=np.int64))
            every = window_hashes(hashes, window)
            first = np.maximum(np.append(0, kept[:-1] + 1), kept - (window - GRAM))
            size = np.maximum(np.minimum(kept + 1, len(every)) - first, 0)
            firsts.append(first)
            sizes.append(size)
            windows.append(every[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())])
            own = np.uint32((doc_id.as_py() * 2654435761) % (1 << 32))
            padded = np.concatenate((np.full(window, own), words, np.full(window, ~own))).astype(">u4")
            rows = padded[kept[:, None] + np.arange(2 * window)]
            ids += [doc_id.as_py()] * len(kept)
            places += kept.tolist()
            after += [r.tobytes() for r in rows[:, window:]]
            before += [r.tobytes() for r in rows[:, window - 1::-1]]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(after, pa.binary()),
             pa.array(before, pa.binary()), pa.array(np.concatenate(firsts)),
             pa.ListArray.from_arrays(np.cumsum([0, *np.concatenate(sizes)]).astype(np.int32),
                                      np.concatenate(windows).view(np.int64))],
            ["doc_id", "place", "after", "before", "first", "windows"])

    return map_texts(texts, ["doc_id", "places", "text"],
                     "doc_id long, place int, after binary, before binary, first long, windows array<long>", cut)


def _equal(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many leading values two rows share."""
    return np.cumprod(first == second, axis=1, dtype=np.int32).sum(axis=1)


def neighbour_matches(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Passages that sorted suffixes share with the nearest suffix before them from another document.

    Each match is returned for both documents: doc_id, start and end in words.
    """
    ids, places = rows["doc_id"].to_numpy(), rows["place"].to_numpy().astype(np.int64)
    changes = np.append(0, np.flatnonzero(ids[1:] != ids[:-1]) + 1)
    other = changes[np.searchsorted(changes, np.arange(len(ids)), side="right") - 1] - 1
    own = np.flatnonzero(other >= 0)
    # And the nearest one after: the first row of the next document's run.
    later = np.append(changes, len(ids))[np.searchsorted(changes, np.arange(len(ids)), side="right")]
    more = np.flatnonzero(later < len(ids))
    left, right = np.concatenate((own, more)), np.concatenate((other[own], later[more]))
    after = np.frombuffer(b"".join(rows["after"]), ">u4").reshape(-1, window)
    before = np.frombuffer(b"".join(rows["before"]), ">u4").reshape(-1, window)
    ahead, back = _equal(after[left], after[right]), _equal(before[left], before[right])
    long = ahead + back >= window
    left, ahead, back = left[long], ahead[long], back[long]
    return pd.DataFrame({"doc_id": ids[left], "start": places[left] - back, "end": places[left] + ahead})


def _compare(sorted_suffixes: DataFrame, window: int) -> DataFrame:
    """Matches of neighbours within each partition; its first and last rows come along, marked by ``part``."""
    columns = ["doc_id", "place", "after", "before"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last = TaskContext.get().partitionId(), None
        for rows in batches:
            if not len(rows):
                continue
            edges = [rows.iloc[:1]] if last is None else []
            joined = rows if last is None else pd.concat([last, rows], ignore_index=True)
            matches = neighbour_matches(joined, window)
            # Keep the last rows of two documents, so that the next batch finds another one.
            ends = joined.drop_duplicates("doc_id", keep="last").tail(2)
            last = ends
            yield pd.concat([matches, *edges]).assign(part=part).reindex(columns=[*_MATCH, "part"])
        if last is not None:
            yield last.assign(part=part).reindex(columns=[*_MATCH, "part"])

    return sorted_suffixes.select(*columns).mapInPandas(
        compare, "doc_id long, start double, end double, place double, after binary, before binary, part int")


_MATCH = ["doc_id", "start", "end", "place", "after", "before"]


def _sorted_matches(suffixes: DataFrame, order: list[str], window: int) -> DataFrame:
    """Matches of neighbours in one order of all suffixes: doc_id, start and end."""
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(_compare(ordered, window), "suffix-matches")

    # The ends of neighbouring partitions, three rows of each at most, meet in one task.
    edges = found.filter(F.col("after").isNotNull()).select(
        "doc_id", F.col("place").cast("int").alias("place"), "after", "before", F.lit(0).alias("all"))

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        return neighbour_matches(rows.sort_values(order, ignore_index=True), window)

    between = edges.groupBy("all").applyInPandas(across, "doc_id long, start long, end long")
    within = found.filter(F.col("start").isNotNull())
    return within.select("doc_id", F.col("start").cast("long"), F.col("end").cast("long")).unionByName(between)


def _shared_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Every window around kept suffixes that another document has too: doc_id, start and end."""
    windows = (suffixes.select("doc_id", "first", F.posexplode("windows").alias("step", "hash"))
               .select("hash", "doc_id", (F.col("first") + F.col("step")).alias("start")))
    shared = (windows.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .filter("least < most").select("hash"))
    return windows.join(shared, "hash").select("doc_id", "start", (F.col("start") + window).alias("end"))


def shared_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Maximal passages of at least ``window`` words that another document has too.

    Words are runs without ASCII white space, compared exactly. Returns one row
    per passage and document that holds it: doc_id, start_word and end_word
    (excluded); overlapping matches are merged. NULL, empty and shorter texts
    have none, nor have rows without a doc_id. Rows that share a doc_id count
    as one document, of which one text is read.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    profiles = stored(_profiles(docs, window).filter(F.col("n_words") >= window), "minimisers")
    # Of equal texts only the first document is compared; its copies are found with it.
    equal = stored(profiles.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "equal-texts")
    copies = (profiles.join(equal.filter("first < last").select("digest"), "digest", "left_semi")
              .select("doc_id", F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    grams = (profiles.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
             .select("doc_id", F.inline(F.arrays_zip(F.col("grams").alias("gram"), F.col("places").alias("place")))))
    grams = stored(grams.toDF("doc_id", "gram", "place"), "minimisers")
    shared = grams.groupBy("gram").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    places = (grams.join(shared.select("gram"), "gram").groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    texts = docs.join(places, "doc_id").dropDuplicates(["doc_id"])
    suffixes = stored(_suffixes(texts, window), "suffixes")

    matches = (_sorted_matches(suffixes, ["after", "before", "doc_id"], window)
               .unionByName(_sorted_matches(suffixes, ["before", "after", "doc_id"], window)))

    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("start", "end")
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    found = matches.distinct().unionByName(_shared_windows(suffixes, window)).unionByName(copies)
    return (found.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(upto))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
            .drop("passage"))


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """:func:`shared_passages` of the whole ``documents`` table of ``base``."""
    return shared_passages(read_table(spark, base, "documents"))
