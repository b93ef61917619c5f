"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Every text becomes the set of its word shingles; texts with the same set
   form one class, so exact copies cost nothing from here on.
2. Each class gets a MinHash signature. The forest holds several orders of the
   signature's hashes; the classes are sorted by each order, and neighbours in
   it that share a long enough prefix are candidates. The depth adapts to the
   region: where few classes share a prefix, one hash less is asked for.
3. Candidates form groups, in which every pair is compared on its full shingle
   sets. Large groups are cut into blocks, and each pair of blocks is a task of
   its own that returns a spanning forest of its links, never all pairs.
4. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riverbed.llm.components import connected_components
from riverbed.llm.filters import hash_filter, may_hold
from riverbed.llm.hashing import LOWER, NOT_SPACE, mix, run_hashes, span_hashes, text_blocks, word_spans
from riverbed.llm.staging import returning_memory, staged

#: Hashes in a signature, sorted orders over them, and hashes compared in each order.
N_HASHES, N_ORDERS, DEPTH = 96, 24, 6
#: A prefix shorter by one is enough where at most so many neighbours share it.
SPARSE = 8
#: Classes in one block of a large group, and shingles in it.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 21

_ODD = np.random.default_rng(11).integers(0, 1 << 63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.stack([np.random.default_rng(100 + t).permutation(N_HASHES)[:DEPTH] for t in range(N_ORDERS)])


def shingle_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, a run of rows at a time."""
    for _, data, offsets in text_blocks(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, NOT_SPACE)
        words = span_hashes(data, starts, ends)
        runs, at = run_hashes(words, first, size)
        cut = np.searchsorted(at, first)
        sets = []
        for i in range(len(offsets) - 1):
            n = first[i + 1] - first[i]
            if 0 < n < size:  # the whole text as one shingle
                sets.append(run_hashes(words[first[i]:first[i + 1]], np.array([0, n]), n)[0] + np.uint64(n))
            else:
                sets.append(np.unique(runs[cut[i]:cut[i + 1]]))
        yield sets


def _set_ids(sets: list[np.ndarray]) -> list[bytes | None]:
    """128 bits that name a shingle set; None for an empty one."""
    full = [s for s in sets if len(s)]
    if not full:
        return [None] * len(sets)
    flat, at = np.concatenate(full), np.cumsum([0] + [len(s) for s in full])[:-1]
    names = np.stack([np.add.reduceat(mix(flat * odd), at) for odd in _ODD[:2]], 1)
    found = iter(names)
    return [next(found).tobytes() if len(s) else None for s in sets]


def _signatures(size: int):
    def run(batches):
        for batch in batches:
            n, ids, signatures = [], [], []
            for sets in shingle_sets(batch["text"], size):
                n += [len(s) for s in sets]
                ids += _set_ids(sets)
                full = [s for s in sets if len(s)]
                if full:
                    flat, at = np.concatenate(full), np.cumsum([0] + [len(s) for s in full])[:-1]
                    least = np.stack([np.minimum.reduceat(flat * odd, at) for odd in _ODD], 1)
                    found = iter(mix(least).astype(np.uint16))
                signatures += [next(found).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])
    return run


def _in_orders(batches):
    """One row per class and order, with the first hashes of its signature in that order."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            signature = np.frombuffer(b"".join(part["signature"].to_pylist()), np.uint16).reshape(-1, N_HASHES)
            keys = np.ascontiguousarray(signature[:, _ORDERS].astype(">u2")).reshape(-1, DEPTH).view(f"S{2 * DEPTH}")
            keys = [k.tobytes() for k in keys]
            rows = np.repeat(np.arange(len(part)), N_ORDERS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(N_ORDERS, dtype=np.int32), len(part))), pa.array(keys, pa.binary()),
                 part["set_id"].take(pa.array(rows))], names=["order", "key", "set_id"])


def _neighbours(batches):
    """Candidates among neighbours of a sorted partition, and the partition's first and last row."""
    part, last, first_row = TaskContext.get().partitionId(), None, None

    def out(a, b, end, order, key):
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array([part] * n, pa.int32()),
             pa.array([end] * n, pa.int32()), pa.array(order, pa.int32()), pa.array(key, pa.binary())],
            names=["a", "b", "part", "end", "order", "key"])

    for batch in batches:
        if not len(batch):
            continue
        order, key, ids = (batch[c].to_pylist() for c in ("order", "key", "set_id"))
        if last:
            order, key, ids = [last[0], *order], [last[1], *key], [last[2], *ids]
        else:
            first_row = (order[0], key[0], ids[0])
        last = (order[-1], key[-1], ids[-1])
        hashes = np.frombuffer(b"".join(key), ">u2").reshape(-1, DEPTH)
        same = hashes[1:] == hashes[:-1]
        same &= (np.diff(order) == 0)[:, None]
        shallow, deep = same[:, :-1].all(1), same.all(1)
        region = np.concatenate([[0], np.cumsum(~shallow)])
        crowd = np.bincount(region)[region[1:]]
        at = np.flatnonzero(deep | shallow & (crowd <= SPARSE))
        yield out([ids[i] for i in at], [ids[i + 1] for i in at], None, [None] * len(at), [None] * len(at))
    if last:
        yield out([first_row[2]], [None], 0, [first_row[0]], [first_row[1]])
        yield out([last[2]], [None], 1, [last[0]], [last[1]])


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of classes that stand next to each other in some order of the forest."""
    rows = (classes.select("set_id", "signature")
            .mapInArrow(_in_orders, "order int, key binary, set_id binary")
            .repartitionByRange("order", "key", "set_id").sortWithinPartitions("order", "key", "set_id"))
    found = staged(rows.mapInArrow(_neighbours, "a binary, b binary, part int, end int, order int, key binary"), "forest")
    # one first and one last row per partition: where one partition ends, the next begins
    ends = W.orderBy("part", "end")
    seams = (found.where("end is not null")
             .select(F.col("a"), F.lead("a").over(ends).alias("b"), "end", "order", "key",
                     F.lead("order").over(ends).alias("next_order"), F.lead("key").over(ends).alias("next_key"))
             .where("end = 1 and order = next_order")
             .where(F.substring("key", 1, 2 * DEPTH - 2) == F.substring("next_key", 1, 2 * DEPTH - 2)))
    return found.where("end is null").select("a", "b").unionByName(seams.select("a", "b"))


def _sets_of(size: int, wanted):
    def run(batches):
        seen = set()
        for batch in batches:
            keep = np.flatnonzero(may_hold(wanted.value, batch["text_key"].to_numpy().view(np.uint64)))
            keep = [i for i in keep if (k := batch["text_key"][int(i)].as_py()) not in seen and not seen.add(k)]
            for sets in shingle_sets(batch["text"].take(pa.array(keep, pa.int64())), size):
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(sets), pa.binary()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 names=["set_id", "shingles"])
    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group; two sets link if their Jaccard similarity is at least ``percent`` %.

    All pairs are compared, by products of 0/1 matrices over the shingles that
    at least two of the sets share.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    by = np.argsort(column, kind="stable")
    owner, column = owner[by], column[by]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, [left, left + width]))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[at], column[at] - left] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(link, True)
    group = np.arange(len(sets))
    while True:
        least = np.where(link, group[None, :], len(sets)).min(1)
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _link_cells(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for _, rows in frame.groupby("root", sort=False):
            ids = rows["set_id"].tolist()
            group = linked_groups([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
            at = np.flatnonzero(group != np.arange(len(ids)))
            a += [ids[i] for i in at]
            b += [ids[i] for i in group[at]]
        return pd.DataFrame({"a": a, "b": b})
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` % or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text with fewer than ``size`` words is one shingle. Returns, for every row:

    * ``doc_id``, ``n_shingles`` (size of the set)
    * ``component_id``: the smallest ``doc_id`` of the row's group
    * ``kept``: whether the row has that ``doc_id``
    * ``text_key``, ``first``: a hash of the text, and whether the row stands
      for its group; ``(doc_id, text_key)`` names one text even where ids repeat.

    A null or empty text, or one of white space only, has no shingles and is a
    group of its own. Repeated rows fall into one group. A null ``doc_id`` never
    stands for a group that has another.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    rows = staged(docs.mapInArrow(returning_memory(_signatures(size)), "doc_id long, text_key long, n_shingles long, set_id binary, signature binary"),
                  "signatures")
    name = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("at"), "doc_id", "text_key")
    classes = staged(rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(name).alias("name"), F.min("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")

    near = connected_components(_candidates(classes))
    members = near.select(F.col("node").alias("set_id"), "root").unionByName(
        near.select(F.col("root").alias("set_id"), "root").distinct())
    members = staged(members.join(classes.select("set_id", "n_shingles", "name.text_key"), "set_id"), "members")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    groups = members.groupBy("root").agg(blocks.cast("int").alias("blocks"))
    tasks = members.count() // BLOCK_ROWS + 1
    # a small group goes whole into a shared cell; a block of a large one meets every other block
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    cells = (members.join(groups, "root").withColumn("own", own)
             .withColumn("other", F.explode(F.expr("if(blocks = 1, array(0), filter(sequence(0, blocks - 1), x -> x != own))")))
             .select("set_id", "root", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks)))
                     .otherwise(F.xxhash64("root")).alias("cell"), F.col("blocks"),
                     F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    wanted = hash_filter(members, "text_key")
    sets = (docs.select("text_key", "text").mapInArrow(_sets_of(size, wanted), "set_id binary, shingles binary")
            .where("set_id is not null").dropDuplicates(["set_id"]))
    links = cells.join(sets, "set_id").groupBy(F.col("blocks") == 1, "cell", "i", "j").applyInPandas(
        _link_cells(percent), "a binary, b binary")
    found = connected_components(links)

    grouped = classes.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), "name")
    head = grouped.groupBy("root").agg(F.min("name").alias("head"))
    labels = grouped.join(head, "root").select(F.col("set_id").alias("label_set"), "head")
    out = rows.join(labels, rows["set_id"] == labels["label_set"], "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key",
                      (F.col("set_id").isNull() | (F.col("doc_id").eqNullSafe(F.col("head.doc_id"))
                                                   & (F.col("text_key") == F.col("head.text_key")))).alias("first"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, all its columns unchanged.

    Rows that repeat both the id and the text of the one that stays are dropped.
    """
    keep = near_duplicates(docs, size, percent).where("first").select(
        F.col("doc_id").alias("_keep_id"), F.col("text_key").alias("_keep_text")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = keyed["doc_id"].eqNullSafe(keep["_keep_id"]) & (keyed["_text_key"] == keep["_keep_text"])
    return keyed.join(keep, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
