"""From raw documents to token ids: a corpus prepared in five stages.

Each stage takes the documents that the one before it kept. Its result is
written to the shared work folder and read back, so a lost executor costs no
earlier stage. The documents have the columns doc_id, text, lang, source and
n_chars, and may have others, which stay. A document is told from others by its
doc_id and text together, so documents without a doc_id, and different ones that
share it, are each treated by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import byte_bpe, decontamination, language_id, near_duplicates, personal_data
from turnstile.llm.tables import stored
from turnstile.sources.parquet import read_table

# Shared five-word shingles, in per cent, from which documents count as copies.
COPY_PERCENT = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with its text and a doc_id made of its id and text."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with ``lang`` set to the one their text shows."""
    found = docs.select(F.struct("*").alias("row"), language_id.predicted_language(language_id.learn(docs)).alias("found"))
    return (found.filter(F.col("found.lang_pred") != language_id.UNDETERMINED)
            .select(F.col("row").withField("lang", F.col("found.lang_pred")).alias("row")).select("row.*"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicates(keyed, COPY_PERCENT).select("doc_id", "component_id")
    ids = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")
    kept = (ids.join(groups.withColumnRenamed("doc_id", "key"), "key").groupBy("component_id").agg(first)
            .select(F.col("first.key").alias("doc_id")))
    return keyed.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("row.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table of ``sf_dir``."""
    keyed = _keyed(docs)
    found = decontamination.benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark"))
    return keyed.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the bytes that they decode to."""
    return byte_bpe.encode_texts(docs)


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
