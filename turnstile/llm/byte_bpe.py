"""Byte-level BPE encoding by replaying the merges over all distinct words at once.

The words of a batch of texts form a small corpus. An inverted index leads from
each mergeable pair of tokens to the places where it stands. Merges are applied
in rank order, each at all its places in one step, and only the pairs around a
merged place are looked up again. Ids equal those of encoding each word alone.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from turnstile.llm.tables import map_texts
from turnstile.llm.token_cache import PartEncoder
from turnstile.sources.parquet import read_table

# Words of a text for the GPT-2 family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

_NONE = np.iinfo(np.int64).max

# Text whose new words are merged together: each merge then serves more places.
BATCH_BYTES = 4_000_000
# Distinct words whose ids a task remembers.
REMEMBERED = 300_000


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class MergeReplay:
    """Encodes words by the ranks of a vocabulary; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        self.vocabulary = [b""] * size
        for token, rank in ranks.items():
            self.vocabulary[rank] = token
        self._of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._size = size
        pairs = [(ranks[token[:k]] * size + ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        table = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2)
        self._keys, self._merged = np.append(table[:, 0], _NONE), np.append(table[:, 1], _NONE)
        # Tokens that can join a neighbour at a lower rank than their own: after
        # such a merge, the word may have to merge elsewhere first.
        self._early = np.zeros(size, dtype=bool)
        for side in (table[:, 0] // size, table[:, 0] % size):
            self._early[side[table[:, 1] < side]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._merged[at], _NONE)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and the number of ids of each word."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        tokens = self._of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
        count = len(tokens)
        word = np.repeat(np.arange(len(words)), lengths)
        # Place ``count`` stands for "no neighbour"; its token is never read as a pair.
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        last = np.cumsum(lengths[lengths > 0]) - 1
        after[last] = count
        before[np.append(0, last + 1)] = count
        tokens = np.append(tokens, 0)
        pair = np.full(count + 1, _NONE)
        inner = np.flatnonzero(after[:-1] < count)
        pair[inner] = self._rank(tokens[inner], tokens[after[inner]])

        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = pair[places]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(places)], strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(places[start:end])

        mergeable = inner[pair[inner] < _NONE]
        if len(mergeable):
            add(mergeable)
        alive = np.ones(count, dtype=bool)
        while waiting:
            rank = heapq.heappop(waiting)
            found = index.pop(rank)
            places = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            places = places[pair[places] == rank]
            if not len(places):
                continue
            if self._early[rank]:
                first = np.append(True, word[places[1:]] != word[places[:-1]])
                if not first.all():
                    add(places[~first])
                places = places[first]
            elif len(places) > 1:
                # In a run of overlapping pairs every second one is merged, from the left.
                chained = np.append(False, after[places[:-1]] == places[1:])
                if chained.any():
                    step = np.arange(len(places))
                    places = places[(step - np.maximum.accumulate(np.where(chained, 0, step))) % 2 == 0]
            right = after[places]
            beyond = after[right]
            tokens[places], alive[right], pair[right] = rank, False, _NONE
            after[places], before[beyond] = beyond, places
            left = before[places]
            inside, led = beyond < count, left < count
            pair[places] = _NONE
            pair[places[inside]] = self._rank(tokens[places[inside]], tokens[beyond[inside]])
            pair[left[led]] = self._rank(tokens[left[led]], tokens[places[led]])
            touched = np.concatenate((places[inside], left[led]))
            touched = np.unique(touched[pair[touched] < _NONE])
            if len(touched):
                add(touched)
        return tokens[:-1][alive], np.bincount(word[alive], minlength=len(words))


@lru_cache(maxsize=1)
def load_merges(path: str) -> MergeReplay:
    """From a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        return MergeReplay({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class ByteBpe:
    """Whole texts to ids and back."""

    def __init__(self, path: str):
        self._replay = load_merges(path)
        self.size = len(self._replay.vocabulary)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words = PartEncoder(lambda words: self._replay.encode([w.encode("utf-8", "replace") for w in words]),
                                  REMEMBERED)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self._words([self._split(text) for text in texts])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._replay.vocabulary.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per row: doc_id, n_tokens, ids (array of int) and decoded (binary, from the ids).

    NULL texts count as empty and have no ids. Unpaired surrogates, which no
    valid text holds, become question marks.
    """
    path = ranks or default_ranks()

    def encode(batch: pa.RecordBatch, tokenizer: ByteBpe) -> pa.RecordBatch:
        ids = tokenizer.encode([text or "" for text in batch.column(1).to_pylist()])
        offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(np.diff(offsets).astype(np.int64)),
             pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
             pa.array([tokenizer.decode(i) for i in ids], pa.binary())],
            ["doc_id", "n_tokens", "ids", "decoded"])

    return map_texts(docs, ["doc_id", "text"], "doc_id long, n_tokens long, ids array<int>, decoded binary", encode,
                     lambda: ByteBpe(path), BATCH_BYTES)


def token_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per row: doc_id, n_tokens and the SHA-256 of its ids (decimal, joined by blanks) and of its decoded bytes."""
    path = ranks or default_ranks()

    def digest(batch: pa.RecordBatch, tokenizer: ByteBpe) -> pa.RecordBatch:
        decimal = _decimals(tokenizer.size)
        counts, ids_sha, decoded_sha = [], [], []
        for ids in tokenizer.encode([text or "" for text in batch.column(1).to_pylist()]):
            counts.append(len(ids))
            ids_sha.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
            decoded_sha.append(hashlib.sha256(tokenizer.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(decoded_sha)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_texts(docs, ["doc_id", "text"],
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest,
                     lambda: ByteBpe(path), BATCH_BYTES)


@lru_cache(maxsize=1)
def _decimals(size: int) -> list[str]:
    return [str(number) for number in range(size)]


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """:func:`token_digests` of the whole ``documents`` table of ``base``."""
    return token_digests(read_table(spark, base, "documents"))
