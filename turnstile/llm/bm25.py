"""Exact top-k search by BM25, with queries run on every shard of an inverted index.

Term and length statistics are counted over all documents first, so scores do
not depend on the shards. Each task indexes its documents shard by shard and
answers many queries at once. As in block-max WAND, the highest impact of each
term in each block of documents bounds what a block can score; blocks that
can't reach the k best found so far are skipped for good. What is left is
scored in full, so the result equals that of scoring everything. Rare terms are
added up from their postings; for the terms that very many documents have, the
bounds and the scores of all queries come from a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.shingles import word_hashes
from turnstile.llm.tables import map_texts, stored, text_parts
from turnstile.sources.parquet import read_table

TOP = 10
K1, B = 1.2, 0.75

# Queries that one pass over the documents answers.
QUERY_BLOCK = 4096
# Queries scored together, and text of a shard.
TOGETHER = 256
SHARD_BYTES = 8_000_000
# Documents of a block with one bound per frequent term.
BLOCK = 64
# Terms in more than this share of a shard's documents are frequent.
FREQUENT = 1 / 16

RESULT = "query_id long, doc_id long, score double"

# ASCII characters other than letters and digits separate words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> np.ndarray:
    """One hash per word of a text, in lower case."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES)).view(np.int64)


def term_statistics(docs: DataFrame) -> DataFrame:
    """Per term: in how many documents it is. The row without a term has the number of documents and of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, documents, words = np.empty(0, np.int64), np.empty(0, np.int64), 0, 0
        for batch in batches:
            for part in text_parts(batch):
                found = [terms(text.as_py()) for text in part.column(0)]
                documents, words = documents + len(found), words + sum(map(len, found))
                own, times = np.unique(np.concatenate([np.unique(f) for f in found]), return_counts=True)
                merged, place = np.unique(np.concatenate((known, own)), return_inverse=True)
                counts = np.bincount(place, np.concatenate((counts, times)), len(merged)).astype(np.int64)
                known = merged
        for at in range(0, len(known), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(known[some]), pa.array(counts[some]),
                                              pa.array(np.zeros(len(known[some]), np.int64))], ["term", "documents", "words"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([documents]), pa.array([words])],
                                         ["term", "documents", "words"])

    return (docs.select("text").mapInArrow(count, "term long, documents long, words long").groupBy("term")
            .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")))


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query: query_id and term."""
    def distinct(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(terms(text.as_py())) for text in batch.column(1)]
        ids = np.repeat(batch.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False), [len(f) for f in found])
        return pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(np.concatenate(found))],
                                          ["query_id", "term"])

    return map_texts(queries.filter(F.col("query_id").isNotNull()), ["query_id", "text"],
                     "query_id long, term long", distinct).distinct()


@dataclass(frozen=True)
class Queries:
    ids: np.ndarray
    starts: np.ndarray  # of each query in places
    places: np.ndarray  # of its terms in known
    known: np.ndarray  # all terms, ascending
    weights: np.ndarray  # inverse document frequency of each
    mean_words: float

    @classmethod
    def build(cls, rows: pd.DataFrame, documents: int, words: int) -> Queries:
        """From rows of query_id, term and documents (with the term)."""
        rows = rows.sort_values(["query_id", "term"])
        known, first, places = np.unique(rows["term"].to_numpy(), return_index=True, return_inverse=True)
        having = rows["documents"].to_numpy()[first]
        ids, starts = np.unique(rows["query_id"].to_numpy(), return_index=True)
        return cls(ids, np.append(starts, len(rows)), places.astype(np.int32), known,
                   np.log1p((documents - having + 0.5) / (having + 0.5)), words / max(documents, 1))


class Shard:
    """Postings of some documents for the terms that queries ask for."""

    def __init__(self, texts: list[str | None], queries: Queries):
        found = [np.unique(terms(text), return_counts=True) + (k,) for k, text in enumerate(texts)]
        words = np.array([counts.sum() for _, counts, _ in found])
        term = np.concatenate([t for t, _, _ in found])
        times = np.concatenate([c for _, c, _ in found]).astype(np.float64)
        document = np.repeat(np.arange(len(found)), [len(t) for t, _, _ in found])
        place = np.minimum(np.searchsorted(queries.known, term), len(queries.known) - 1)
        asked = queries.known[place] == term
        place, times, document = place[asked], times[asked], document[asked]
        impact = times * (K1 + 1) / (times + K1 * (1 - B + B * words[document] / max(queries.mean_words, 1e-9)))
        order = np.argsort(place, kind="stable")
        self.size = len(texts)
        self.documents, self.impacts = document[order], impact[order] * queries.weights[place[order]]
        counts = np.bincount(place, minlength=len(queries.known))
        self.starts = np.append(0, np.cumsum(counts))
        frequent = np.flatnonzero(counts > FREQUENT * self.size)
        self.row = np.full(len(queries.known), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(frequent), -(-self.size // BLOCK) * BLOCK))
        held = self.row[place[order]]
        self.dense[held[held >= 0], self.documents[held >= 0]] = self.impacts[held >= 0]
        self.bounds = self.dense.reshape(len(frequent), -1, BLOCK).max(axis=2)

    def best(self, queries: Queries, first: int, last: int, least: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
        """Query, document and score of all that may be among the ``top`` best, for the queries from ``first`` to before ``last``.

        ``least`` is the score that a document must reach for each of them.
        """
        number = last - first
        places = queries.places[queries.starts[first]:queries.starts[last]]
        query = np.repeat(np.arange(number), np.diff(queries.starts[first:last + 1]))
        frequent = self.row[places] >= 0
        wanted = np.zeros((number, len(self.dense)))
        wanted[query[frequent], self.row[places[frequent]]] = 1

        rare, query = places[~frequent], query[~frequent]
        counts = self.starts[rare + 1] - self.starts[rare]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[rare] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        width = self.dense.shape[1]
        scores = np.bincount(np.repeat(query * width, counts) + self.documents[at], self.impacts[at], number * width)
        scores = scores.reshape(number, width)

        # Rounding must not lose a document that equals the bound.
        least = least - 1e-6
        bounds = scores.reshape(number, -1, BLOCK).max(axis=2) + wanted @ self.bounds
        reached = (bounds >= least[:, None]) & (bounds > 0)
        asking, blocks = np.flatnonzero(reached.any(axis=1)), np.flatnonzero(reached.any(axis=0))
        documents = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        scores = scores[np.ix_(asking, documents)] + wanted[asking] @ self.dense[:, documents]
        least = np.maximum(least[asking], 1e-9)
        if len(documents) > top:
            least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top] - 1e-6)
        own, found = np.nonzero(scores >= least[:, None])
        return first + asking[own], documents[found], scores[own, found]


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: query_id, rank (from 1), doc_id and score.

    ``docs`` needs doc_id and text, ``queries`` query_id and text; a query is
    its distinct words. Only documents with a word of the query are returned.
    Scores are rounded to six decimals, and equal ones ranked by doc_id. NULL
    and wordless texts neither find nor are found.
    """
    statistics = stored(term_statistics(docs), "term-statistics")
    totals = statistics.filter("term IS NULL").first()
    asked = stored(query_terms(queries), "query-terms")
    number = asked.select("query_id").distinct().count() if totals else 0
    blocks = -(-number // QUERY_BLOCK)
    asked = stored(asked.join(statistics.select("term", "documents"), "term")
                   .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1)))), "query-terms")
    found = docs.sparkSession.createDataFrame([], RESULT)
    for block in range(blocks):
        # One block's terms at a time are sent to the driver and on to the tasks.
        own = asked.filter(F.col("block") == block).drop("block").toArrow().to_pandas()
        found = found.unionByName(stored(_search_block(docs, Queries.build(own, totals.documents, totals.words), top), "found-documents"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query_id", "rank", "doc_id", "score"))


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each task's share for each query."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        number = len(asked.ids)
        scores = np.full((number, top), -1.0)
        ids = np.full((number, top), np.iinfo(np.int64).max)
        for batch in batches:
            for part in text_parts(batch, SHARD_BYTES):
                shard = Shard(part.column(1).to_pylist(), asked)
                documents = part.column(0).cast(pa.int64()).to_numpy()
                for first in range(0, number, TOGETHER):
                    last = min(first + TOGETHER, number)
                    query, place, score = shard.best(asked, first, last, scores[first:last, -1], top)
                    # The best so far and the new ones in order, of which each query keeps the first.
                    query = np.concatenate((np.repeat(np.arange(first, last), top), query))
                    score = np.concatenate((scores[first:last].ravel(), np.round(score, 6)))
                    own = np.concatenate((ids[first:last].ravel(), documents[place]))
                    order = np.lexsort((own, -score, query))
                    starts = np.searchsorted(query[order], np.arange(first, last))
                    chosen = order[starts[:, None] + np.arange(top)]
                    scores[first:last], ids[first:last] = score[chosen], own[chosen]
        query, place = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(asked.ids[query]), pa.array(ids[query, place]),
                                          pa.array(scores[query, place])], ["query_id", "doc_id", "score"])

    rows = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return rows.mapInArrow(run, RESULT)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every hundredth document of ``base``, by doc_id, the documents that match its words best."""
    docs = read_table(spark, base, "documents")
    return search(docs, docs.filter(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text"))
