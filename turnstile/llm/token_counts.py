"""Token counts without token ids: each distinct pre-token is counted once.

A byte-level tokenizer cuts a text into pre-tokens and encodes each by itself,
so a text's tokens are the sum, over its distinct pre-tokens, of how often each
occurs times how many pieces it has. The pieces of all distinct pre-tokens are
counted once and joined to the frequencies. The commonest pre-tokens, which
would all meet in a few tasks of a join, are looked up where the texts are read.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm.byte_bpe import SPLIT_PATTERN
from turnstile.llm.tables import map_texts, stored
from turnstile.sources.parquet import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# At most this many pre-tokens are common: those that make up at least one in
# COMMON of all distinct pre-tokens of texts, and no longer than COMMON_CHARACTERS.
COMMON = 500_000
COMMON_CHARACTERS = 40

BATCH_BYTES = 4_000_000


class PreTokenizer:
    """Pre-tokens of texts as a byte-level tokenizer's library cuts them, and their pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        split, added = settings["pre_tokenizer"], settings["added_tokens"]
        if (settings["normalizer"], split["type"], split["add_prefix_space"], split["use_regex"]) != (None, "ByteLevel", False, True) \
                or any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self._tokenizer = Tokenizer.from_file(path)
        self._added = {token["content"] for token in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cut = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if added else None
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: set[str] = set()

    def _agreed(self, text: str) -> bool:
        """Whether all characters are old enough for every library's Unicode tables to agree on them."""
        if text.isascii():
            return True
        new = set(text) - self._known
        if any(unicodedata.category(character) == "Cn" for character in new):
            return False
        self._known |= new
        return True

    def _plain(self, text: str) -> list[str]:
        if self._agreed(text):
            return self._split(text)
        return [text[start:end] for _, (start, end) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __call__(self, text: str) -> list[str]:
        """The pre-tokens in order; a special token's string is one of them."""
        if not self._cut or not any(token in text for token in self._added):
            return self._plain(text)
        found = []
        for number, part in enumerate(self._cut(text)):
            found += [part] if number % 2 else self._plain(part)
        return found

    def pieces(self, pre_token: str) -> int:
        """Tokens of one pre-token."""
        if pre_token in self._added:
            return 1
        return sum(len(self._tokenizer.model.tokenize(characters))
                   for characters, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(pre_token))


@lru_cache(maxsize=1)
def _pre_tokenizer(path: str) -> PreTokenizer:
    return PreTokenizer(path)


def _texts(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def piece_counts(docs: DataFrame, path: str) -> DataFrame:
    """Per distinct pre-token of all texts: pre_token, texts (how many have it) and pieces."""
    def distinct(batch: pa.RecordBatch) -> pa.RecordBatch:
        cut, seen = _pre_tokenizer(path), Counter()
        for text in _texts(batch.column(0)):
            seen.update(set(cut(text)))
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                          ["pre_token", "texts"])

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = [_pre_tokenizer(path).pieces(pre_token) for pre_token in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(pieces, pa.int64())],
                                          ["pre_token", "texts", "pieces"])

    vocabulary = (map_texts(docs, ["text"], "pre_token string, texts long", distinct, batch_bytes=BATCH_BYTES)
                  .groupBy("pre_token").agg(F.sum("texts").alias("texts")))
    return map_texts(vocabulary, ["texts", "pre_token"], "pre_token string, texts long, pieces long", count)


def _common(vocabulary: DataFrame, most: int) -> dict[str, int]:
    """Pieces of the pre-tokens that at least one in ``most`` entries of the texts' lists is; so at most ``most``."""
    entries = vocabulary.agg(F.sum("texts")).first()[0] or 0
    rows = vocabulary.filter((F.col("texts") * most >= entries) & (F.length("pre_token") <= COMMON_CHARACTERS))
    return {row.pre_token: row.pieces for row in rows.select("pre_token", "pieces").collect()}


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT, common: int = COMMON) -> DataFrame:
    """Per row: doc_id, n_bytes (of the text as UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    NULL texts count as empty: no bytes, no tokens. Rows with a NULL or repeated
    doc_id keep their own counts, and columns other than doc_id and text are
    ignored. Strings of special tokens in a text count as one token each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = stored(piece_counts(docs, path), "piece-counts")
    known = docs.sparkSession.sparkContext.broadcast(_common(vocabulary, common))

    def add_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        cut, pieces = _pre_tokenizer(path), known.value
        sizes, sums, rest = [], [], []
        for text in _texts(batch.column(2)):
            total, rare = 0, {}
            for pre_token, times in Counter(cut(text)).items():
                if pre_token in pieces:
                    total += times * pieces[pre_token]
                else:
                    rare[pre_token] = times
            sizes.append(len(text.encode()))
            sums.append(total)
            rest.append(list(rare.items()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
             pa.array(rest, pa.map_(pa.string(), pa.int64()))], ["row", "doc_id", "n_bytes", "common_tokens", "rare"])

    # The row number is written with the row, so it stays the same for all later steps.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    texts = stored(map_texts(numbered, ["row", "doc_id", "text"],
                             "row long, doc_id long, n_bytes long, common_tokens long, rare map<string, long>", add_up,
                             batch_bytes=BATCH_BYTES), "pre-token-frequencies")
    rare = (texts.select("row", F.explode("rare").alias("pre_token", "times")).join(vocabulary, "pre_token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("rare_tokens")))
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return (texts.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """:func:`count_tokens` of the whole ``documents`` table of ``base``."""
    return count_tokens(read_table(spark, base, "documents"))
