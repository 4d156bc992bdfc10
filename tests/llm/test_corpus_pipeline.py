"""Each stage takes effect on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_take_effect(spark):
    base = data_dir("sf0.001")
    original = spark.read.parquet(f"{base}/documents.parquet")
    item = next(r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect() if len(r.text.split()) > 20)
    sample = [r.text for r in original.filter("lang = 'en' AND n_chars > 500").limit(3).collect()]
    # Rows made up for the test: a copy, a benchmark passage, an address, and texts without a letter.
    extra = [(900_001, sample[0] + " end", "en", "s", 1), (900_002, f"{sample[1][:200]} {item} some more", "en", "s", 1),
             (900_003, " ".join(reversed(sample[2].split())) + " write to some.one@mail.example", None, None, None),
             (900_004, "123 456", "en", "s", 1), (900_005, None, None, None, None)]
    docs = original.unionByName(spark.createDataFrame(extra, original.schema))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "test-stage")
        if stage is not corpus_pipeline.encode:
            assert docs.dtypes == original.dtypes, name
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert {900_001, 900_002, 900_003} <= seen[0] and not {900_004, 900_005} & seen[0]
    assert 900_001 not in seen[1] and 900_003 in seen[1]
    assert 900_002 in seen[1] and 900_002 not in seen[2]
    assert seen[2] == seen[3] == seen[4]
    text = next(r for r in docs.collect() if r.doc_id == 900_003)
    assert bytes(text.decoded).decode().endswith("write to <email>") and text.n_tokens == len(text.ids)


def test_documents_without_or_with_shared_ids(spark):
    """Such rows, made up for the test, are kept unless they are copies; other columns stay."""
    base = data_dir("sf0.001")
    texts = [r.text for r in spark.read.parquet(f"{base}/documents.parquet").filter("lang = 'en' AND n_chars > 500").orderBy("doc_id").limit(4).collect()]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, texts[0]), (7, texts[3] + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, n, n) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, _found int, key int")
    kept = corpus_pipeline.drop_copies(spark, docs, base)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[0])])
    left = corpus_pipeline.drop_benchmarks(spark, docs, base)
    assert left.columns == docs.columns and left.count() == len(rows)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).collect() == [], name
