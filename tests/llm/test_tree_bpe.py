"""Tree concatenation gives the ids and texts of the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riverbed.llm.tree_bpe import TreeEncoder, decode_documents, encode_documents, round_trip_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, "  \t\n ", "The cat's 12 hats, aren't they?", "é é İstanbul ẞ \x1c x\x85y  z", "a" * 999 + "b",
         "<|ENDOFTEXT|> <|endoftext|> x<|startoftext|>y" + "q" * 300, "́x ​", "日本語" * 200, "the" * 500 + "'s" * 300, "🙂" * 150]


@pytest.fixture(scope="module")
def tokens():
    return TreeEncoder(PATH, piece_chars=8)


def library(tokens, text):
    return tokens.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_known_texts(tokens):
    for text, ids in zip(TEXTS, tokens.encode(TEXTS)):
        want = library(tokens, text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert tokens.decode(ids) == tokens.tokenizer.decode(want, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aaabthein'slrd1,!é́ß中🙂"), min_size=9, max_size=120))
def test_halved_runs_equal_the_whole(tokens, run):
    assert np.frombuffer(tokens.encode_text(run), "<u4").tolist() == library(tokens, run)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["the", "hats", "'s", "'", "!!", " ", "  ", "\n", "é", "e\u0301", "\u0323", "\u1112", "\u1161", "12", "中",
                                 "<|endoftext|>", "<|ENDOFTEXT|>", "internationally", ".", "\x1c", "\x85"]), max_size=40).map("".join))
def test_halved_texts_equal_the_whole(tokens, text):
    assert np.frombuffer(tokens.encode_text(text), "<u4").tolist() == library(tokens, text)


def test_ordinary_documents_are_joined_from_halves(data_root, monkeypatch):
    joints, join = [], TreeEncoder._join
    monkeypatch.setattr(TreeEncoder, "_join", lambda self, text, left, right: joints.append(left[1]) or join(self, text, left, right))
    whole = TreeEncoder(PATH)
    texts = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"])["text"].to_pylist()
    for text in texts:
        assert np.frombuffer(whole.encode_text(text or ""), "<u4").tolist() == library(whole, text)
    assert len(joints) > len(texts) / 2


def test_very_long_text_in_threads(tokens, monkeypatch):
    monkeypatch.setattr("riverbed.llm.tree_bpe.LONG", 5_000)
    text = "Some words, " * 300 + "abcdefgh" * 900 + " the end's near" * 200
    assert np.frombuffer(tokens.encode_text(text), "<u4").tolist() == library(tokens, text)
    assert tokens.encode([text, "x"]) == [tokens.encode_text(text), tokens.encode_text("x")]


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text(tokens, text):
    assert np.frombuffer(tokens.encode([text])[0], "<u4").tolist() == library(tokens, text)


def test_tables(spark, tokens):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", None), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_documents(docs, PATH)
    assert encoded.count() == len(rows)
    texts = {r.doc_id: r.text for r in decode_documents(encoded, PATH).collect()}
    for r in round_trip_digests(docs, PATH).collect():
        if r.doc_id is None:
            continue
        ids = library(tokens, TEXTS[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert round_trip_digests(docs.limit(0), PATH).collect() == []
