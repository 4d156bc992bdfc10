"""Token files give back the ids of the tokenizers library, in document order."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from turnstile.llm.token_files import (
    END_ID, TOKENIZER_FILE, WordTokenizer, count_token, read_token_files, token_places, tokens_at, write_token_files,
)
from turnstile.llm.wavelet import WaveletMatrix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_wavelet_matrix_answers():
    rng = np.random.default_rng(0)
    for size in (0, 1, 7, 8, 511, 512, 513, 4000):
        ids = rng.integers(0, 40, size)
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, 6).to_bytes(), size)
        assert matrix.ids().tolist() == ids.tolist()
        assert [matrix.access(i) for i in range(size)] == ids.tolist()
        for token in range(41):
            places = np.flatnonzero(ids == token).tolist()
            if size:
                assert matrix.count(token) == len(places) and matrix.count(token, size // 2) == sum(p < size // 2 for p in places)
                assert [matrix.locate(token, k) for k in range(len(places))] == places


def test_ids_equal_library():
    rng = random.Random(6)
    letters = "aAbßİΣéÉ́ \t\n\x1c\xa0\x85'st,.0123中😀<|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)] + ["", "it's <|endoftext|>"]
    texts += [f"{start}{chr(code)}b" for code in range(1, 0x250) for start in ("", "a", "<|endoftext|>")]
    library = Tokenizer.from_file(PATH)
    for text, ids in zip(texts, WordTokenizer(PATH).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_repeated_pieces_are_looked_up_once(monkeypatch):
    words, library, asked = WordTokenizer(PATH), Tokenizer.from_file(PATH), []
    placed = words._pieces.placed
    monkeypatch.setattr(words._pieces, "placed", lambda listed, *rest: asked.extend(listed) or placed(listed, *rest))
    texts = [" one two\tone ", "", "two  one", " \n", "one"] * 50
    found = [ids.tolist() for ids in words.encode(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(filter(None, asked)) == [b"one", b"two"]


def test_files_round_trip(spark, scratch):
    rng = random.Random(7)
    rows = [(i * 3, " ".join(rng.choice(("one", "Two", "three,")) for _ in range(rng.randint(0, 30))), i) for i in range(300)]
    rows += [(1, None, 0), (2, "", 0), (4, "word " * 300_000, 0)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    write_token_files(docs.repartition(5), os.path.join(scratch, "files"))
    library, start = Tokenizer.from_file(PATH), 0
    found = read_token_files(spark, os.path.join(scratch, "files")).orderBy("doc_id").collect()
    for got, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert tuple(got) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, os.path.join(scratch, "files"))
    assert read_token_files(spark, os.path.join(scratch, "files")).collect() == []


def test_questions_over_several_files(spark, scratch):
    """Answers from the files equal those of a plain array; NULL and repeated ids keep their texts."""
    rng = random.Random(8)
    rows = [(i // 2 if i else None, " ".join(rng.choice(("one", "two", "three")) for _ in range(rng.randint(0, 40)))) for i in range(90)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), f"{scratch}/files")
    found = read_token_files(spark, f"{scratch}/files").collect()
    assert sorted((r.doc_id is not None, r.doc_id or 0) for r in found) == sorted((i is not None, i or 0) for i, _ in rows)
    size = sum(r.n_tokens for r in found)
    ids = {r.place: r.token for r in tokens_at(spark, f"{scratch}/files", list(range(size + 5))).collect()}
    assert sorted(ids) == list(range(size))
    owner = {place: (r.doc_id, place - r.start) for r in found for place in range(r.start, r.start + r.n_tokens)}
    for r in found:
        own = np.array([ids[place] for place in range(r.start, r.start + r.n_tokens)], "<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32
    for token in {*ids.values(), 40_000}:
        places = sorted(place for place, own in ids.items() if own == token)
        assert count_token(spark, f"{scratch}/files", token) == len(places)
        got = sorted((r.place, r.doc_id, r.place_in_document) for r in token_places(spark, f"{scratch}/files", token).collect())
        assert got == [(place, *owner[place]) for place in places]
