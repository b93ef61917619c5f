"""The pipeline over a small folder of tables: each stage's decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline


def test_copies_with_four_fifths_in_common_go(spark):
    """Made-up words; of the 5-word shingles of a pair, 100 of 122 (0.82) or 100 of 130 (0.77) are shared."""
    rows = []
    for i in range(20):
        words = [f"w{i}x{k}" for k in range(134)]
        rows += [(10 * i, " ".join(words[:104])), (10 * i + 1, " ".join(words[:126 if i % 2 else 134]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert kept == {10 * i for i in range(20)} | {10 * i + 1 for i in range(0, 20, 2)}


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "benchmark_leaks", "personal_data", "tokens"]
    result = corpus_pipeline.run(spark, folder)
    kept = [r.doc_id for r in result.collect()]
    assert len(kept) == len(set(kept)) and 0.5 * docs.count() < len(kept) < docs.count()
    assert result.where("text like '%@mail%'").count() == 0
    assert docs.where("text rlike 'token = .[0-9a-f]{40}'").count() >= result.where("text like '%<secret>%'").count()
    assert result.where("text rlike '(?i)token = .[0-9a-f]{40}'").count() == 0


def test_odd_rows(spark, data_root):
    result = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert result.where("n_tokens is null").count() == 0 and result.count() > 0
