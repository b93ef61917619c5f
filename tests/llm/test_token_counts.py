"""Counts equal the library's, and a second run encodes nothing that the cache has."""

from __future__ import annotations

import os

import pytest

from riverbed import fs
from riverbed.llm.queries import document_token_counts
from riverbed.llm.token_counts import count_tokens
from riverbed.session import checkpoint_root, scratch_dir

TEXTS = ["one two", None, "", "one two", "<s> é\n\n  x" * 900, "new text", "</s>"]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_and_cache(spark, name):
    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], name), scratch_dir(spark, "counts")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "one two", None)],
                                 "doc_id long, text string, digest string")
    if name.endswith(".model"):
        import sentencepiece
        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    else:
        import tokenizers
        count = lambda t: len(tokenizers.Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    assert count_tokens(docs.limit(0), path, cache).collect() == []
    count_tokens(docs.where("doc_id < 4"), path, cache)
    got = {r.doc_id: r for r in count_tokens(docs, path, cache).collect()}
    for i, t in [*enumerate(TEXTS), (None, "one two")]:
        assert got[i].n_tokens == count(t or "") and got[i].n_bytes == len((t or "").encode())
        assert got[i].over_limit == (count(t or "") > 4096)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_second_run_appends_nothing(spark, data_root):
    folder, cache = os.path.join(data_root, "sf0.001"), f"{checkpoint_root(spark)}/riverbed/token-counts"
    first = {tuple(r) for r in document_token_counts(spark, folder).collect()}
    files = [f for f in fs.file_sizes(spark, cache) if f.endswith(".parquet")]
    assert files and {tuple(r) for r in document_token_counts(spark, folder).collect()} == first
    assert [f for f in fs.file_sizes(spark, cache) if f.endswith(".parquet")] == files
