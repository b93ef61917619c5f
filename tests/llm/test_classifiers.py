"""Held-out accuracy of both classifiers on made-up texts, and odd rows."""

from __future__ import annotations

import random
import zlib

import pytest

from riverbed.llm.quality import score_quality, train_quality
from riverbed.llm.toxicity import score_toxicity, train_toxicity, without_toxic

SYLLABLES = ["an", "er", "th", "on", "li", "mo", "ka", "ru", "se", "to"]


def corpus(spark, spoil, column):
    """Made-up prose; ``spoil`` changes the words of every fourth text, which gets label 1."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 200))]
        spoilt = i % 4 == 0
        rows.append((i, " ".join(spoil(rng, words) if spoilt else words), "x"))
        labels.append((i, int(spoilt)))
    odd = [(5000, None, "x"), (5001, "", "x"), (None, "an er", None), (1, rows[1][1], "x"), (5002, "an er " * 20000, "x")]
    return (spark.createDataFrame(rows + odd, "doc_id long, text string, score string"),
            spark.createDataFrame(labels + [(7, None), (None, 1), (0, 1)], f"doc_id long, {column} int"), dict(labels))


def insult(rng, words):
    words[rng.randrange(len(words))] = rng.choice(["Blockhead", "nitwits!"])
    return words


def shout(rng, words):
    return [w.upper() + "!!" for w in words]


@pytest.mark.parametrize("train, score, spoil, column", [(train_toxicity, score_toxicity, insult, "toxic"),
                                                         (train_quality, score_quality, shout, "quality")])
def test_held_out_accuracy(spark, train, score, spoil, column):
    docs, labels, truth = corpus(spark, spoil, column)
    got = score(docs, train(docs, labels)).collect()
    assert len(got) == docs.count()
    assert all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got if r.doc_id is not None)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 150
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.97


def test_without_labels_or_rows(spark):
    docs, labels, _ = corpus(spark, insult, "toxic")
    model = train_toxicity(docs, labels.limit(0))
    assert len({r.score for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).collect() == []
    quality = train_quality(docs.limit(0), labels.withColumnRenamed("toxic", "quality"))
    assert len({r.score for r in score_quality(docs, quality).collect()}) == 1


def test_toxic_rows_go(spark):
    docs, labels, truth = corpus(spark, insult, "toxic")
    left = without_toxic(docs, train_toxicity(docs, labels))
    assert left.columns == docs.columns
    kept = {r.doc_id for r in left.collect()}
    assert {5000, 5001, None, 1} <= kept and sum(truth.get(i, 0) for i in kept) <= 3 and len(kept) > 660
