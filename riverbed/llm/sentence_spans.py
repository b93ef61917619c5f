"""Removal of passages that occur more than once in a corpus, by sliding spans of sentences.

A sentence ends at a full stop, question or exclamation mark, or line break.
Long sentences also end behind words that a hash picks: of any eight words in a
row without an end, the one with the smallest hash. No sentence is longer than
eight words then, and the ends inside a passage are the same wherever it stands,
but for its first and last few words. So a passage of over 50 words has a whole
span of its own, also in the middle of another sentence. From every sentence a
span runs over several consecutive ones. Spans are hashed and matched over all
documents; the first document with a span keeps it, and sentences covered by
any later occurrence are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.filters import hash_filter, may_hold
from riverbed.llm.hashing import ALPHANUMERIC, LOWER, mix, sequence_hashes, span_hashes, text_blocks, word_spans
from riverbed.llm.staging import staged

_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True
#: Each step doubles the words in a row of which one ends a sentence.
_STEPS = (1, 2, 4)
_SPAN = "doc_id long, text_key long, hash long, more long, start int, stop int"


def _end_long_sentences(begins: np.ndarray, hashes: np.ndarray) -> None:
    """Mark the word behind the smallest hash (the last of equals) of every run of words in which no sentence ends."""
    least = np.arange(len(hashes))
    for step in _STEPS:
        here, later = least[:-step], least[step:]
        least = np.where(hashes[later] <= hashes[here], later, here)
    ends = np.concatenate([[0], np.cumsum(begins[1:])])
    size = 2 * _STEPS[-1]
    begins[least[ends[size:] == ends[:-size]] + 1] = True


def _spans(data: np.ndarray, offsets: np.ndarray, sentences: int, words: int):
    """Row, two hashes, and first and last byte (exclusive) of every span of a run of texts."""
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    hashes = span_hashes(LOWER[data], starts, ends)
    n = len(hashes)
    marks = np.concatenate([[0], np.cumsum(_END[data])])
    begins = np.zeros(n + 1, bool)
    begins[1:n] = marks[starts[1:]] > marks[ends[:-1]]
    begins[first] = True
    _end_long_sentences(begins, hashes)
    at = np.flatnonzero(begins)  # first word of each sentence, and the end
    row = np.searchsorted(first, at[:-1], "right") - 1
    i = np.arange(len(at) - 1)
    j = np.maximum(i + sentences, np.searchsorted(at, at[:-1] + words))
    whole = np.flatnonzero(j < len(at))
    whole = whole[at[j[whole]] <= first[row[whole] + 1]]
    a, b, row = at[whole], at[j[whole]], row[whole]
    after = np.append(starts, len(data))  # a sentence reaches up to the next one, or to the end of its text
    stop = np.where(b == first[row + 1], offsets[row + 1], after[b])
    return row, sequence_hashes(hashes, a, b), sequence_hashes(mix(hashes + np.uint64(1)), a, b), starts[a] - offsets[row], stop - offsets[row]


def _hashes(sentences: int, words: int):
    def run(batches):
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                found, times = np.unique(_spans(data, offsets, sentences, words)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["hash", "times"])
    return run


def _repeated(sentences: int, words: int, wanted):
    def run(batches):
        for batch in batches:
            ids, keys = batch["doc_id"], batch["text_key"]
            for at, data, offsets in text_blocks(batch["text"]):
                row, one, two, start, stop = _spans(data, offsets, sentences, words)
                keep = may_hold(wanted.value, one)
                row = pa.array(row[keep] + at)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), keys.take(row), pa.array(one[keep].view(np.int64)), pa.array(two[keep].view(np.int64)),
                     pa.array(start[keep].astype(np.int32)), pa.array(stop[keep].astype(np.int32))],
                    names=["doc_id", "text_key", "hash", "more", "start", "stop"])
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))


def repeated_spans(docs: DataFrame, sentences: int = 3, words: int = 16) -> DataFrame:
    """Every occurrence but the first of a span that occurs more than once.

    A span covers at least ``sentences`` sentences and ``words`` words. Returns
    ``doc_id``, ``text_key`` (hash of the text) and the span's place in the
    text's UTF-8 bytes, ``start`` and ``stop``. The first occurrence is the one
    with the smallest ``doc_id`` (null last), then by text and place. Case and
    punctuation between words don't count. Rows that repeat both id and text
    are one document.
    """
    docs = _keyed(docs)
    counts = (docs.select("text").mapInArrow(_hashes(sentences, words), "hash long, times long")
              .groupBy("hash").agg(F.sum("times").alias("times")).where("times > 1"))
    counts = staged(counts.select("hash"), "span-hashes")
    wanted = hash_filter(counts, "hash")
    spans = staged(docs.mapInArrow(_repeated(sentences, words, wanted), _SPAN), "spans")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), "text_key", "start")
    first = spans.groupBy("hash", "more").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return spans.join(first, ["hash", "more"]).where(place != F.col("first")).select("doc_id", "text_key", "start", "stop")


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    out, done, removed = [], 0, 0
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges):
        if stop > done:
            out.append(text[done:max(start, done)])
            removed += stop - max(start, done)
            done = stop
    return b"".join([*out, text[done:]]), removed


def remove_repeated_sentences(docs: DataFrame, sentences: int = 3, words: int = 16) -> DataFrame:
    """``doc_id``, the ``text`` left, ``n_spans`` repeated spans found and ``n_removed`` bytes taken out, for every row.

    A null or empty text stays as it is; texts without a repeated span stay
    unchanged to the byte. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    # a text has as many ranges as spans at most, so a list never outgrows its document
    found = repeated_spans(docs, sentences, words).distinct()
    found = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    found = staged(found.select(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_text"), "ranges"), "span-ranges")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    # most texts have no repeated span and needn't travel to meet their ranges
    texts = hash_filter(found, "of_text")

    def known(held: bool):
        def split(batches):
            for batch in batches:
                yield batch.filter(pa.array(may_hold(texts.value, batch["text_key"].to_numpy()) == held))
        return rows.mapInArrow(split, rows.schema)
    joined = known(True).join(found, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_text")), "left")

    def run(batches):
        for batch in batches:
            texts, spans, removed = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                ranges = ranges.as_py() or []
                left, n = (text.as_py(), 0) if not ranges else _cut(text.as_py().encode(), ranges)
                texts.append(left.decode() if n else text.as_py())
                spans.append(len(ranges))
                removed.append(n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(spans, pa.int64()),
                                              pa.array(removed, pa.int64())], names=["doc_id", "text", "n_spans", "n_removed"])
    cut = joined.select("doc_id", "text", "ranges").mapInArrow(run, "doc_id long, text string, n_spans long, n_removed long")
    none = F.lit(0).cast("long")
    return cut.unionByName(known(False).select("doc_id", "text", none.alias("n_spans"), none.alias("n_removed")))
