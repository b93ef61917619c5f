"""Wavelet matrices answer as the plain token list does, and shards survive a round trip."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from riverbed.llm.tree_bpe import TreeEncoder
from riverbed.llm.wavelet import WaveletMatrix, count_token, document_index, write_shards
from riverbed.session import scratch_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_queries_on_planes(n):
    tokens = (np.random.default_rng(n).zipf(1.3, n) % 1000).astype(np.uint32)
    m = WaveletMatrix.build(tokens, 10)
    assert (m.tokens() == tokens).all()
    for at in range(0, n, max(1, n // 50)):
        assert m.access(at) == tokens[at]
        assert m.rank(int(tokens[at]), at) == (tokens[:at] == tokens[at]).sum()
        places = np.flatnonzero(tokens == tokens[at])
        assert m.select(int(tokens[at]), len(places) - 1) == places[-1]
    assert m.rank(1001) == m.rank(5000) == 0
    with pytest.raises(IndexError):
        m.select(1001, 0)


def test_round_trip(spark):
    texts = ["the cat", None, "", "a " * 3000, "the the", "Ünï 12"]
    rows = [(10 - i, t, 1) for i, t in enumerate(texts)] + [(7, "twin", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    path = scratch_dir(spark, "shards")
    write_shards(docs, path, PATH, end_id=2, shard_tokens=50)
    got = document_index(spark, path).orderBy("start").collect()
    encode = TreeEncoder(PATH).tokenizer.encode
    start, ids = 0, {(d, t): encode(t or "", add_special_tokens=False).ids + [2] for d, t, _ in rows}
    assert [r.doc_id for r in got] == sorted([r[0] for r in rows], key=lambda x: (x is not None, x))
    for r in got:
        assert r.start == start
        start += r.n_tokens
        assert (r.n_tokens, r.ids_crc32) in [(len(x), zlib.crc32(np.array(x, "<u4").tobytes()))
                                             for (d, _), x in ids.items() if d == r.doc_id]
    assert count_token(spark, path, 2).groupBy().sum("occurrences").first()[0] == len(rows)
    empty = scratch_dir(spark, "shards")
    write_shards(docs.limit(0), empty, PATH, end_id=2)
    assert document_index(spark, empty).collect() == []
