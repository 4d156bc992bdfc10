"""Token counts equal the number of ids that the tokenizers library gives."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.conftest import data_dir
from turnstile.llm.token_counts import TOKENIZER_FILE, PreTokenizer, count_tokens, document_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def odd_texts():
    """Texts of odd characters, made up for the test; some characters are newer than some Unicode tables."""
    rng = random.Random(4)
    letters = "aaabbeeett  hhinrs'\n\t\xa0\x1c\x85.,0123éßñ中😀́<|>-_\U000323b0౜꟱"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(1500)]
    return texts + ["", " ", "a\n b  c", "a" * 5000, "word " * 50_000, "<|endoftext|>", " <|endoftext|> a<|endoftext|><|endoftext|",
                    "a  <|endoftext|>  b", "it's we'll"]


@pytest.mark.parametrize("common", [1, 300, 500_000])
def test_odd_texts(spark, library, common):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row long")
    rows = count_tokens(docs.repartition(3), common=common).collect()
    assert sorted(tuple(r) for r in rows) == [
        (i, len(t.encode()), library(t), library(t) > 512) for i, t in enumerate(texts)]


def test_pre_tokens_join_to_the_text():
    cut = PreTokenizer(PATH)
    assert all("".join(cut(text)) == text for text in odd_texts())


def test_documents_table(spark, library):
    base = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    found = {r.doc_id: r.n_tokens for r in document_token_counts(spark, base).collect()}
    assert found == {doc_id: library(text) for doc_id, text in texts.items()}


def test_missing_values_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, "a b"), (2, "a b"), (2, "c")], "doc_id long, text string")
    assert sorted(((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, common=1).collect())) == [
        (0, 3, 2), (1, 0, 0), (2, 1, 1), (2, 3, 2), (2, 3, 2)]
    assert count_tokens(docs.limit(0)).collect() == []
