"""Ids equal those of the tiktoken library, and decode to the text."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import tiktoken

from tests.conftest import data_dir
from turnstile.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, default_ranks, document_tokens, encode_texts


@pytest.fixture(scope="module")
def library():
    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts(library):
    rng = random.Random(3)
    letters = "aaabbeeett  hhinrs'\n\t\xa0\x1c.,0123éßñ中😀́<|>-_"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["", " ", "  a", "a ", "a\n b", "a  b", "it's we'll", "a" * 3000, "ab" * 2000, "the " * 9999, "<|endoftext|>",
              "　x y", "x\x85 y", "=" * 500 + " " * 500 + "x", "!?" * 700]
    tokenizer = ByteBpe(default_ranks())
    for text, ids in zip(texts, tokenizer.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), text
        assert tokenizer.decode(ids) == text.encode()


def test_documents(spark, library):
    base = data_dir("sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = document_tokens(spark, base).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_missing_values_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "a b", 2), (1, "", 3), (1, "", 3)], "doc_id long, text string, ids int")
    rows = [(r.doc_id, r.n_tokens, bytes(r.decoded)) for r in encode_texts(docs).collect()]
    assert sorted(rows, key=str) == [(1, 0, b"")] * 3 + [(None, 2, b"a b")]
    assert encode_texts(docs.limit(0)).collect() == []
