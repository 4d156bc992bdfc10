"""A corpus as files of token ids in document order, kept as wavelet matrices.

Each file holds one range of doc_ids, so the files in order of their ``shard``
number give the whole corpus. A row of a file is a block of whole documents:
their ids and sizes, the block's place in the shard and its wavelet matrix,
from which single tokens, counts and occurrences can be read without decoding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile import workspace
from turnstile.llm.tables import text_parts
from turnstile.llm.token_cache import PartEncoder
from turnstile.llm.wavelet import WaveletMatrix
from turnstile.sources.parquet import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# A block is closed at this many tokens; a longer document has its own.
BLOCK_TOKENS = 250_000

# Text encoded at once.
BATCH_BYTES = 4_000_000

# Distinct pieces and words whose ids a worker remembers.
REMEMBERED = 500_000

# The tokenizer's own words, for text in lower case.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
# Below this character, case and composition have one form in all libraries.
_FIRST_UNSURE = "\u0130"
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = dict(zip(sorted(set(range(256)) - set(_PRINTABLE)), range(256, 324), strict=True))

SCHEMA = ("shard int, block int, start long, n_tokens long, bits int, doc_ids array<long>, sizes array<long>, "
          "planes binary")


class WordTokenizer:
    """Ids of texts by a tokenizer that never joins words across white space.

    Texts are cut at ASCII white space, and each distinct piece is encoded once.
    Pieces of letters that every Unicode version treats alike are split into
    words here, and each distinct word goes to the tokenizer's model; all other
    pieces go through the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.bits = max(self._tokenizer.get_vocab_size() - 1, END_ID).bit_length()
        self._pieces = PartEncoder(self._encode_pieces, REMEMBERED)
        self._words = PartEncoder(self._encode_words, REMEMBERED)

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b" ".join(pieces).decode()
        added = [token for token in self._added if token in joined]

        def words(text: str) -> list[str]:
            if not (text.isascii() or max(text) < _FIRST_UNSURE) or added and any(token in text for token in added):
                return [f" {text}"]  # the blank in front marks a piece that isn't split here
            text = text.lower()
            return [text] if text.isalpha() else _WORDS(text)

        return self._words.joined(list(map(words, joined.split(" "))))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        whole = iter(self._tokenizer.encode_batch_fast([w[1:] for w in words if w[0] == " "], add_special_tokens=False))
        ids = [next(whole).ids if w[0] == " " else
               [token.id for token in self._model.tokenize(
                   w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(_BYTE_CHARACTERS))]
               for w in words]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.array([len(i) for i in ids], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = pa.array([text.encode("utf-8", "replace") for text in texts], pa.large_binary()).cast(pa.large_string())
        pieces = pc.ascii_split_whitespace(whole)
        # Arrow finds the distinct pieces of the batch, so that only those are looked up one by one.
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids, sizes = self._pieces.placed(distinct, coded.indices.to_numpy(), pc.list_value_length(pieces).to_numpy())
        return np.split(ids, np.cumsum(sizes)[:-1])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text and write the files to the new ``folder``, in ascending doc_id order.

    ``end_id`` follows each document; a NULL or empty text is only that. Rows
    without a doc_id come first. Columns other than doc_id and text are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(path)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        waiting: list[tuple[int | None, np.ndarray]] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in waiting])
            planes = WaveletMatrix.build(ids, words.bits).to_bytes()
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "start": start, "n_tokens": len(ids), "bits": words.bits,
                "doc_ids": [d for d, _ in waiting], "sizes": [len(i) for _, i in waiting], "planes": planes}], schema)

        schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                            ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                            ("planes", pa.binary())])
        for batch in batches:
            for part in text_parts(batch, BATCH_BYTES):
                encoded = words.encode([text or "" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded, strict=True):
                    waiting.append((doc_id, np.append(ids, end_id).astype(np.uint32)))
                    held += len(ids) + 1
                    if held >= BLOCK_TOKENS:
                        yield close()
                        block, start, held = block + 1, start + held, 0
                        waiting.clear()
        if waiting:
            yield close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(folder)


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all files, with ``corpus_start``, the ids before each block in the whole corpus."""
    blocks = spark.read.schema(SCHEMA).parquet(folder)
    # One row per file, so a single task can add them up, and every task can have them.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("corpus_start", F.col("shard_start") + F.col("start")).drop("shard_start")


def _asked(blocks: DataFrame, schema: str, answer: Callable[[WaveletMatrix, dict], list[tuple]]) -> DataFrame:
    """Rows that ``answer`` reads from the matrix of each block."""
    columns = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                found = answer(WaveletMatrix.from_bytes(block["planes"], block["n_tokens"]), block)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(columns),
                                                 columns)

    return blocks.mapInArrow(run, schema)


def tokens_at(spark: SparkSession, folder: str, places: list[int]) -> DataFrame:
    """The ids at these places of the corpus, counted from 0: place and token. Places beyond its end have no row."""
    wanted = np.unique(np.array(places, dtype=np.int64))

    def read(matrix: WaveletMatrix, block: dict) -> list[tuple]:
        first, last = np.searchsorted(wanted, [block["corpus_start"], block["corpus_start"] + block["n_tokens"]])
        return [(place, matrix.access(place - block["corpus_start"])) for place in wanted[first:last].tolist()]

    return _asked(_blocks(spark, folder), "place long, token long", read)


def count_token(spark: SparkSession, folder: str, token: int) -> int:
    """How often an id occurs in the corpus."""
    counts = _asked(spark.read.schema(SCHEMA).parquet(folder), "n long", lambda matrix, block: [(matrix.count(token),)])
    return counts.agg(F.sum("n")).first()[0] or 0


def token_places(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Every occurrence of an id: doc_id, place in the corpus and place_in_document."""
    def locate(matrix: WaveletMatrix, block: dict) -> list[tuple]:
        ends = np.cumsum(block["sizes"])
        places = [matrix.locate(token, number) for number in range(matrix.count(token))]
        documents = np.searchsorted(ends, places, side="right").tolist()
        return [(block["doc_ids"][d], block["corpus_start"] + place, place - int(ends[d]) + block["sizes"][d])
                for place, d in zip(places, documents, strict=True)]

    return _asked(_blocks(spark, folder), "doc_id long, place long, place_in_document long", locate)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens
    and ids_crc32, the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = WaveletMatrix.from_bytes(block["planes"], block["n_tokens"]).ids().astype("<u4")
                ends = np.cumsum(block["sizes"])
                starts = ends - block["sizes"]
                checks = [zlib.crc32(ids[s:e]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["corpus_start"]),
                     pa.array(block["sizes"], pa.int64()), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _blocks(spark, folder).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the whole ``documents`` table of ``base`` as token files and read them back."""
    folder = workspace.new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder)
    return read_token_files(spark, folder)
