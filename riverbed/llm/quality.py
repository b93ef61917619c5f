"""Text quality by random-indexing word vectors and a small neural network.

Every word, and every word form (its kinds of characters, its length, whether
it repeats the word before it), has a fixed sparse random vector. A word's
meaning is the sum of the random vectors around it over the whole corpus.
Documents are the means of their words' and forms' vectors. A network with one
hidden layer learns quality from labelled documents, and a temperature fitted
on labelled documents kept apart turns its output into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.hashing import LOWER, NOT_SPACE, span_hashes, text_blocks, word_spans
from riverbed.llm.labels import held_out, training_texts

#: Buckets that words are hashed to, word forms, and the length of a vector.
WORDS, FORMS, SIZE = 1 << 13, 1 << 11, 24
#: Labelled texts of either kind that are learnt from, at most.
SAMPLE = 10_000
#: Units of the hidden layer, and steps of training.
HIDDEN, STEPS = 24, 600

_RANDOM = np.random.default_rng(1).choice([-1, 0, 0, 0, 0, 1], (WORDS + FORMS, SIZE)).astype(np.float32)
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4
#: Vectors are summed in pieces of so many words.
_PIECE = 1 << 10


def _words(column: pa.Array):
    """First row, buckets of words, buckets of forms and the index of each row's first word."""
    for at, data, offsets in text_blocks(column):
        starts, ends, first = word_spans(data, offsets, NOT_SPACE)
        hashes = span_hashes(LOWER[data], starts, ends)
        repeats = np.zeros(len(hashes), bool)
        repeats[1:] = hashes[1:] == hashes[:-1]
        repeats[first[first < len(hashes)]] = False
        kinds = [_KIND[data[i]] for i in (starts, ends - 1, np.maximum(starts, ends - 2))] if len(starts) else [hashes.astype(int)] * 3
        form = (kinds[0] * 25 + kinds[1] * 5 + kinds[2]) * 5 + np.minimum(ends - starts, 16) // 4 + 1024 * repeats
        yield at, (hashes % np.uint64(WORDS)).astype(np.int64), WORDS + form, first


def _contexts(batches):
    """Sums of the random vectors around every word and form of a partition, and how often each occurs."""
    total = np.zeros((WORDS + FORMS, SIZE + 1))
    for batch in batches:
        for _, word, form, first in _words(batch["text"]):
            own = _RANDOM[word] + _RANDOM[form]
            inside = np.ones((len(word), 1), np.float32)
            inside[first[first < len(word)]] = 0  # a text's first word has none before it
            near = np.zeros_like(own)
            near[1:] = own[:-1] * inside[1:]
            near[:-1] += own[1:] * inside[1:]
            for at in (word, form):
                for d in range(SIZE):
                    total[:, d] += np.bincount(at, near[:, d], len(total))
                total[:, SIZE] += np.bincount(at, minlength=len(total))
    for piece in range(0, len(total), _PIECE):
        yield pa.RecordBatch.from_arrays(
            [pa.array([piece], pa.int32()), pa.array([TaskContext.get().partitionId() % 64], pa.int32()),
             pa.array([total[piece:piece + _PIECE].astype(np.float32).tobytes()], pa.binary())], names=["piece", "salt", "sums"])


def _summed(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, sums in zip(batch["piece"].to_pylist(), batch["sums"]):
            total[piece] = total.get(piece, 0) + np.frombuffer(sums.as_py(), np.float32).astype(float)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([0] * len(total), pa.int32()),
         pa.array([x.astype(np.float32).tobytes() for x in total.values()], pa.binary())], names=["piece", "salt", "sums"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for every word bucket and form, from the contexts in all texts.

    Tasks hold one table of sums of fixed size each; the tables are added up in
    two steps, and the result (about 1 MB) is all that reaches the driver.
    """
    schema = "piece int, salt int, sums binary"
    sums = docs.select("text").mapInArrow(_contexts, schema).repartition("piece", "salt").mapInArrow(_summed, schema)
    total = np.zeros((WORDS + FORMS, SIZE + 1))
    for row in sums.repartition("piece").mapInArrow(_summed, schema).collect():
        part = np.frombuffer(row["sums"], np.float32).reshape(-1, SIZE + 1)
        total[row["piece"]:row["piece"] + len(part)] = part
    times = total[:, SIZE:]
    usual = total[:WORDS, :SIZE].sum(0) / max(1, times[:WORDS].sum())
    vectors = total[:, :SIZE] / (times + 5) - usual * times / (times + 5)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 0.1)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean vectors of each text's words and forms; zeros for a text without words."""
    out = np.zeros((len(texts), 2 * SIZE))
    for at, word, form, first in _words(texts):
        full = np.flatnonzero(np.diff(first))
        if len(full):
            n = np.diff(first)[full][:, None]
            for half, index in enumerate((word, form)):
                out[at + full, half * SIZE:(half + 1) * SIZE] = np.add.reduceat(vectors[index], first[full], dtype=float) / n
    return out


def _fit(x: np.ndarray, y: np.ndarray) -> tuple:
    """Mean and spread of the inputs, the network's weights, and the temperature."""
    rng = np.random.default_rng(5)
    middle, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    share = (1 + y.sum()) / (2 + len(y))
    weights = [rng.normal(size=(2 * SIZE, HIDDEN)) / 8, np.zeros(HIDDEN), rng.normal(size=HIDDEN) / 5, np.log(share / (1 - share))]
    if not 0 < y.sum() < len(y):
        weights[2] = np.zeros(HIDDEN)
        return middle, spread, weights, 1.0
    x = (x - middle) / spread
    apart = np.arange(len(x)) % 5 == 0
    learn = np.flatnonzero(~apart)
    step, size = [0.0] * 4, [0.0] * 4
    for _ in range(STEPS):
        at = rng.choice(learn, min(512, len(learn)))
        hidden = np.tanh(x[at] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[at]) / len(at)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [x[at].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
        for i, slope in enumerate(slopes):
            step[i], size[i] = 0.9 * step[i] + 0.1 * slope, 0.99 * size[i] + 0.01 * slope ** 2
            weights[i] = weights[i] - 0.01 * step[i] / (np.sqrt(size[i]) + 1e-8)
    raw = np.tanh(x[apart] @ weights[0] + weights[1]) @ weights[2] + weights[3]
    sign = np.where(y[apart] == 1, 1, -1)
    loss = {t: np.logaddexp(0, -sign * raw / t).mean() for t in (0.5, 0.7, 1, 1.4, 2, 2.8, 4, 5.6, 8)}
    return middle, spread, weights, min(loss, key=loss.get)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Broadcast:
    """Word vectors from all of ``docs``, and a network fitted on the ``quality`` column of ``labels``.

    The network learns from at most ``sample`` texts of either kind, none of them held out.
    Without labels of both kinds every text gets the same score.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs))

    def pooled(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label_id"], batch["label"], pa.array(list(_pooled(batch["text"], vectors.value)),
                                                                                         pa.list_(pa.float64()))],
                                             names=["label_id", "label", "input"])
    rows = (training_texts(docs, labels, "quality", sample).mapInArrow(pooled, "label_id long, label int, input array<double>")
            .dropDuplicates(["label_id"]).toArrow().sort_by("label_id"))
    inputs = np.array(rows["input"].to_pylist(), float).reshape(-1, 2 * SIZE)
    return context.broadcast((vectors.value, *_fit(inputs, rows["label"].to_numpy().astype(float))))


def score_quality(docs: DataFrame, model: Broadcast, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; ``predicted`` is 1 from ``threshold`` on.

    The score is the calibrated probability of good quality. A null or empty
    text is scored as one whose words have no meaning.
    """
    def run(batches):
        vectors, middle, spread, weights, temperature = model.value
        for batch in batches:
            x = (_pooled(batch["text"], vectors) - middle) / spread
            raw = (np.tanh(x @ weights[0] + weights[1]) @ weights[2] + weights[3]) / temperature
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))), pa.float64())],
                                             names=["doc_id", "score"])
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
