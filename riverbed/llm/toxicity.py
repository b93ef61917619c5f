"""Toxicity by a linear classifier over character n-grams with naive Bayes scaling.

A text's features are the n-grams it holds, each once. An n-gram's value is the
log ratio of its frequencies in toxic and other training texts, and a logistic
regression over these values learns the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.hashing import ALPHANUMERIC, mix, text_blocks
from riverbed.llm.labels import held_out, training_labels, training_texts
from riverbed.llm.staging import returning_memory, staged

#: Lengths of n-grams in UTF-8 bytes, and buckets that they are hashed to.
LENGTHS, BUCKETS = (5, 6, 7, 8), 1 << 22
#: Labelled texts of either kind that are learnt from, at most.
SAMPLE = 2000
#: N-grams in fewer training texts, or with a log ratio nearer to 0, are left out.
LEAST_TEXTS, LEAST_RATIO = 4, 2.0
#: Bytes of text whose n-grams a task holds at a time; they take about a thousand times as much memory.
BLOCK = 1 << 18
#: Parts that buckets are counted in.
SLICES = 64


def _buckets(data: np.ndarray, owner: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Row and bucket of every n-gram of ``data`` in one number, each once; ``owner`` is the row that a byte belongs to."""
    # anything between words counts as one kind of character, so that n-grams tell where a word begins
    data = mix(np.where(ALPHANUMERIC[data], data, 32).astype(np.uint64))
    found, value = [], np.zeros(len(data), np.uint64)
    for n in range(1, min(max(LENGTHS), len(data)) + 1):
        value = value[:len(data) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + data[n - 1:]
        if n in LENGTHS:
            bucket = (mix(value.copy()) % np.uint64(BUCKETS)).astype(np.int64)
            own = owner[:len(bucket)] == owner[n - 1:]
            if known is not None:
                own &= known[bucket]
            found.append(owner[:len(bucket)][own] * BUCKETS + bucket[own])
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _ngrams(column: pa.Array, known: np.ndarray | None = None):
    """First row, number of rows, and row and bucket of every distinct n-gram of a run of texts.

    Texts are taken ``BLOCK`` bytes at a time. A longer one is cut into pieces
    that overlap by all but one byte of the longest n-gram, so none is lost.
    """
    for at, data, offsets in text_blocks(pc.utf8_lower(column), BLOCK):
        rows = len(offsets) - 1
        owner = np.repeat(np.arange(rows), np.diff(offsets)) if rows > 1 else np.broadcast_to(np.int64(0), len(data))
        pieces = [slice(start, start + BLOCK + max(LENGTHS) - 1) for start in range(0, max(len(data), 1), BLOCK)]
        keys = _buckets(data[pieces[0]], owner[pieces[0]], known)
        for piece in pieces[1:]:
            keys = np.union1d(keys, _buckets(data[piece], owner[piece], known))
        yield at, rows, keys // BUCKETS, keys % BUCKETS


def _gram_counts(batches):
    """In how many of a task's texts each n-gram occurs, by label, in slices of buckets."""
    counts, labels = np.zeros((2, BUCKETS), np.int32), np.zeros(2, np.int64)
    for batch in batches:
        for at, rows, row, bucket in _ngrams(batch["text"]):
            label = batch["label"].slice(at, rows).to_numpy()
            labels += np.bincount(label, minlength=2)
            for kind in (0, 1):
                counts[kind] += np.bincount(bucket[label[row] == kind], minlength=BUCKETS).astype(np.int32)
    for part, cut in enumerate(np.split(counts, SLICES, 1) if labels.any() else []):
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "texts": [labels.tolist()], "counts": [cut.tobytes()]})


def _telling(batches):
    """The n-grams to learn from and the log ratio of their frequencies in toxic and other texts."""
    found: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            held = found.setdefault(row["part"], [np.zeros(2), np.zeros((2, BUCKETS // SLICES))])
            held[0] += row["texts"]
            held[1] += np.frombuffer(row["counts"], np.int32).reshape(2, -1)
    for part, (texts, counts) in found.items():
        ratio = np.log((1 + counts[1]) / (1 + texts[1])) - np.log((1 + counts[0]) / (1 + texts[0]))
        buckets = np.flatnonzero((counts.sum(0) >= LEAST_TEXTS) & (np.abs(ratio) > LEAST_RATIO))
        yield pa.RecordBatch.from_arrays([pa.array(buckets + part * (BUCKETS // SLICES)), pa.array(ratio[buckets])], names=["bucket", "ratio"])


def _training_features(telling: Broadcast):
    """Each text's telling n-grams, as their places in the sorted list of all."""
    def run(batches):
        buckets, _ = telling.value
        known = np.zeros(BUCKETS, bool)
        known[buckets] = True
        for batch in batches:
            for at, rows, row, bucket in _ngrams(batch["text"], known):
                cut = np.searchsorted(row, np.arange(rows + 1))
                part, place = batch.slice(at, rows), np.searchsorted(buckets, bucket).astype(np.int32)
                grams = [place[a:b].tobytes() for a, b in zip(cut, cut[1:])]
                yield pa.RecordBatch.from_arrays([part["label_id"], part["label"], pa.array(grams, pa.binary())],
                                                 names=["label_id", "label", "grams"])
    return run


def _fit(telling: Broadcast):
    """One row: the weights of the telling n-grams and the bias."""
    def run(batches):
        grams, labels = [], []
        for batch in batches:
            grams += [np.frombuffer(g, np.int32) for g in batch["grams"].to_pylist()]
            labels += batch["label"].to_pylist()
        y, ratio = np.array(labels, float), telling.value[1]
        row, gram = np.repeat(np.arange(len(y)), [len(g) for g in grams]), np.concatenate([*grams, np.zeros(0, int)])
        weight, bias = np.zeros(len(ratio)), float(np.log((1 + y.sum()) / (1 + len(y) - y.sum())))
        step, size = np.zeros(len(ratio)), np.zeros(len(ratio))
        for _ in range(150 if 0 < y.sum() < len(y) else 0):
            error = 1 / (1 + np.exp(-np.clip(np.bincount(row, (weight * ratio)[gram], len(y)) + bias, -30, 30))) - y
            slope = np.bincount(gram, error[row], len(ratio)) * ratio / len(y) + 1e-4 * weight
            step, size = 0.9 * step + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
            weight -= 0.02 * step / (np.sqrt(size) + 1e-8)
            bias -= 0.5 * error.mean()
        yield pa.RecordBatch.from_arrays([pa.array([weight * ratio], pa.list_(pa.float64())), pa.array([bias], pa.float64())],
                                         names=["weights", "bias"])
    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Broadcast:
    """Learn from the ``toxic`` column of ``labels``, on at most ``sample`` texts of either kind in one task.

    Held-out documents are never learnt from. Without labels of both kinds the
    model gives every text the same score, the share of toxic labels.
    """
    texts = staged(training_texts(docs, labels, "toxic", sample).dropDuplicates(["label_id"]), "toxicity-sample")
    counts = texts.mapInArrow(_gram_counts, "part int, texts array<long>, counts binary").repartition("part")
    found = counts.mapInArrow(_telling, "bucket long, ratio double").orderBy("bucket").toArrow()
    context = docs.sparkSession.sparkContext
    telling = context.broadcast((found["bucket"].to_numpy(), found["ratio"].to_numpy()))
    rows = texts.mapInArrow(_training_features(telling), "label_id long, label int, grams binary")
    fitted = (rows.repartition(1).sortWithinPartitions("label_id")
              .mapInArrow(_fit(telling), "weights array<double>, bias double").toArrow().to_pylist())
    model = fitted[0] if fitted else {"weights": [], "bias": 0.0}  # Spark starts no task without a labelled text
    # the sample may hold more toxic texts than their share of all labels: the bias goes back to that share
    shares = {r["label"]: 1 + r["count"] for r in training_labels(labels, "toxic").groupBy("label").count().collect()}
    toxic, other = shares.get(1, 1), shares.get(0, 1)
    bias = model["bias"] + np.log(toxic / other) - np.log(min(toxic, sample + 1) / min(other, sample + 1))
    return context.broadcast((telling.value[0], np.array(model["weights"], float), float(bias)))


def score_toxicity(docs: DataFrame, model: Broadcast, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; ``predicted`` is 1 from ``threshold`` on.

    The score lies between 0 and 1, higher for texts likelier to be toxic. A
    null or empty text gets the score of a text without a telling n-gram.
    """
    def run(batches):
        table = _weight_table(model.value)
        for batch in batches:
            score = _scores(batch["text"], *table)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score, pa.float64())], names=["doc_id", "score"])
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def _weight_table(model) -> tuple[np.ndarray, np.ndarray, float]:
    buckets, weights, bias = model
    table = np.zeros(BUCKETS, np.float32)
    table[buckets] = weights
    return table != 0, table, bias


def _scores(texts: pa.Array, known: np.ndarray, table: np.ndarray, bias: float) -> np.ndarray:
    out = [np.bincount(row, table[bucket], rows) + bias for _, rows, row, bucket in _ngrams(texts, known)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate([*out, np.zeros(0)]), -30, 30)))


def without_toxic(docs: DataFrame, model: Broadcast, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns of the others unchanged."""
    def run(batches):
        table = _weight_table(model.value)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], *table) < threshold))
    return docs.mapInArrow(returning_memory(run), docs.schema)
