"""Test items in a corpus, found by greedy string tiling.

Runs of a few words that documents share with an item seed the comparison. For
each such pair the longest matching run of words not yet marked is marked in
both texts, again and again, until none of the least length is left. The share
of the item's words under these tiles tells a leak, also where its sentences
stand in another order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.filters import hash_filter, may_hold
from riverbed.llm.hashing import ALPHANUMERIC, run_hashes, span_hashes, text_blocks, word_spans
from riverbed.llm.staging import returning_memory, staged


def tiled_words(item: list[int], text: list[int], least: int) -> int:
    """Words of ``item`` that greedy tiles of at least ``least`` words cover.

    Windows of ``least`` words are looked up by a running Karp-Rabin hash and
    compared word by word from there.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    covered = 0
    while True:
        places: dict[int, list[int]] = {}
        for j, h in _running(text, free_text, least):
            places.setdefault(h, []).append(j)
        longest, tiles = least, []
        for i, h in _running(item, free_item, least):
            for j in places.get(h, ()):
                if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                    continue  # part of the match that begins one word earlier
                n = 0
                while (i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n]
                       and item[i + n] == text[j + n]):
                    n += 1
                if n > longest:
                    longest, tiles = n, [(i, j)]
                elif n == longest:
                    tiles.append((i, j))
        if not tiles:
            return covered
        for i, j in tiles:
            if all(free_item[i:i + longest]) and all(free_text[j:j + longest]):
                free_item[i:i + longest] = free_text[j:j + longest] = [False] * longest
                covered += longest


def _running(words: list[int], free: list[bool], size: int):
    """Position and hash of every window of ``size`` free words, each hash made from the one before."""
    base, modulus = 1_000_003, (1 << 61) - 1
    top, value, held = pow(base, size - 1, modulus), 0, 0
    for at, word in enumerate(words):
        if not free[at]:
            value = held = 0
            continue
        if held == size:
            value = (value - words[at - size] * top) % modulus
            held -= 1
        value = (value * base + word) % modulus
        held += 1
        if held == size:
            yield at - size + 1, value


def _words(column):
    """Word hashes of a run of texts, in lower case, and the index of each row's first word."""
    for at, data, offsets in text_blocks(pc.utf8_lower(column)):
        starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
        yield at, span_hashes(data, starts, ends), first


def _item_words(batches):
    for batch in batches:
        found = [words[a:b].tobytes() for _, words, first in _words(batch["text"]) for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, pa.binary())], names=["item_id", "item"])


def _item_seeds(least: int):
    def run(batches):
        for batch in batches:
            for row, item in enumerate(batch["item"]):
                words = np.frombuffer(item.as_py(), np.uint64)
                seeds, _ = run_hashes(words, np.array([0, len(words)]), least)
                yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array([row] * len(seeds), pa.int64())),
                                                  pa.array(seeds.view(np.int64))], names=["item_id", "seed"])
    return run


def _seeded(least: int, wanted):
    """Of each document, the words in windows that some item may share; a 0 stands where words are left out.

    No tile can touch any other word, so the tiles are those of the whole text.
    """
    def run(batches):
        for batch in batches:
            rows, texts, seeds = [], [], []
            for at, words, first in _words(batch["text"]):
                runs, places = run_hashes(words, first, least)
                hit = may_hold(wanted.value, runs)
                runs, places = runs[hit], places[hit]
                cut = np.searchsorted(places, first)
                for row in np.flatnonzero(np.diff(cut)):
                    own = places[cut[row]:cut[row + 1]]
                    groups = np.split(own, np.flatnonzero(np.diff(own) >= least) + 1)
                    part = [x for g in groups for x in (np.zeros(1, np.uint64), words[g[0]:g[-1] + least])]
                    rows.append(at + row)
                    texts.append(np.concatenate(part).tobytes())
                    seeds.append(np.unique(runs[cut[row]:cut[row + 1]]).view(np.int64))
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(texts, pa.binary()),
                                              pa.array(seeds, pa.list_(pa.int64()))],
                                             names=["doc_id", "text_key", "words", "seeds"])
    return run


def _tiled(least: int):
    def run(batches):
        for batch in batches:
            covered, size = [], []
            for item, words in zip(batch["item"], batch["words"]):
                item = np.frombuffer(item.as_py(), np.uint64).tolist()
                covered.append(tiled_words(item, np.frombuffer(words.as_py(), np.uint64).tolist(), least))
                size.append(len(item))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], batch["item_id"], pa.array(covered, pa.int64()),
                                              pa.array(np.divide(covered, size), pa.float64())],
                                             names=["doc_id", "text_key", "item_id", "n_words", "coverage"])
    return run


def leaked_items(docs: DataFrame, items: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """``(doc_id, text_key, item_id, n_words, coverage)`` of documents that hold a test item.

    ``items`` has ``item_id`` and ``text``. A tile has at least ``least`` words;
    ``n_words`` of the item's words lie under tiles, which is the share
    ``coverage``. Words are letters and digits in lower case. Items with fewer
    than ``least`` words, and null or empty texts, never match. ``text_key`` is
    a hash of the document's text; repeated documents or items give one row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    items = staged(items.mapInArrow(_item_words, "item_id long, item binary"), "items")
    seeds = staged(items.mapInArrow(_item_seeds(least), "item_id long, seed long").distinct(), "seeds")
    wanted = hash_filter(seeds.select("seed").distinct(), "seed")
    hits = staged(docs.mapInArrow(returning_memory(_seeded(least, wanted)), "doc_id long, text_key long, words binary, seeds array<long>"), "seeded")
    # texts with the same shared words are compared once, however many documents hold them
    hits = hits.withColumn("words_key", F.sha2("words", 256))
    texts = hits.groupBy("words_key").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds"))
    pairs = texts.select("words_key", F.explode("seeds").alias("seed")).join(seeds, "seed").select("words_key", "item_id").distinct()
    pairs = pairs.join(texts.select("words_key", "words"), "words_key").join(items, "item_id")
    tiled = pairs.select(F.lit(0).cast("long").alias("doc_id"), F.col("words_key").alias("text_key"), "item_id", "item", "words") \
        .mapInArrow(_tiled(least), "doc_id long, text_key string, item_id long, n_words long, coverage double") \
        .where(F.col("coverage") >= coverage).select(F.col("text_key").alias("words_key"), "item_id", "n_words", "coverage")
    return hits.select("doc_id", "text_key", "words_key").distinct().join(tiled, "words_key").groupBy(
        "doc_id", "text_key", "item_id").agg(F.max("n_words").alias("n_words"), F.max("coverage").alias("coverage"))


def without_leaks(docs: DataFrame, items: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns of the others unchanged."""
    leaks = leaked_items(docs, items, least, coverage).select(
        F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_text")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = keyed["doc_id"].eqNullSafe(leaks["_leak_id"]) & (keyed["_text_key"] == leaks["_leak_text"])
    return keyed.join(leaks, same, "left_anti").drop("_text_key")
