"""Exact k-means that looks again only at vectors whose bounds have run out.

A vector's gap is how much farther its second nearest centroid is than its
nearest. Centroids that move eat into the gap, by no more than the distance
they moved. So each cluster keeps its vectors in order of gap plus the drift
at the time it was measured, and a vector is rescanned only once the cluster's
drift since the start has caught up with that sum.

The heaps are files: each round writes the vectors that it rescanned, sorted
by cluster and expiry, and the next one reads from all files so far only what
has expired since, which the files' statistics find without reading the rest.
An entry needs no removal: expired entries are those below the drift.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.staging import discard, staged

#: Components of larger size are not measured: a squared distance would not fit into 64 bits.
LARGEST = 1 << 27
#: Vectors count as expired this much early, to stay clear of rounding.
MARGIN = 0.01
ENTRY = "vec_id long, vector array<int>, was int, cluster int, expires double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centre."""
    # doubles multiply faster and are exact as long as no sum can pass 2**53
    small = max(np.abs(x).max(initial=0), np.abs(centres).max(initial=0)) ** 2 * 4 * x.shape[1] < 1 << 53
    kind = np.float64 if small else np.int64
    a, b = x.astype(kind), centres.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def _scan(centres: np.ndarray, drift: np.ndarray):
    """Find the nearest centre of each vector, and the drift of its cluster at which this must be checked again."""
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                squares = _squares(_matrix(part["vector"]), centres)
                nearest = squares.argmin(1)  # the first of equal ones
                rows = np.arange(len(part))
                least = np.sqrt(squares[rows, nearest])
                squares[rows, nearest] = np.iinfo(np.int64).max
                gap = np.sqrt(squares.min(1)) - least
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["vector"], part["cluster"], pa.array(nearest, pa.int32()), pa.array(gap + drift[nearest] - MARGIN)],
                    names=["vec_id", "vector", "was", "cluster", "expires"])
    return run


def _members(centres: np.ndarray):
    """Squared distance of each vector to its own cluster's centre."""
    def run(batches):
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            away = _matrix(batch["vector"]) - centres[cluster]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array((away * away).sum(1), pa.int64())],
                                             names=["vec_id", "cluster", "distance"])
    return run


def _expired(runs: list[DataFrame], before: np.ndarray | None, now: np.ndarray) -> DataFrame:
    """The entries that were live at drift ``before`` and are not at ``now``; the newest run was live as a whole."""
    found = None
    for i, entries in enumerate(runs):
        limit = lambda drift: F.element_at(F.lit(drift.tolist()), F.col("cluster") + 1)
        # the plain comparison lets the scan skip whole pages
        old = entries.where((F.col("expires") <= float(now.max())) & (F.col("expires") <= limit(now)))
        if i < len(runs) - 1:
            old = old.where((F.col("expires") > float(before.min())) & (F.col("expires") > limit(before)))
        found = old if found is None else found.unionByName(old)
    return found


def _live(runs: list[DataFrame], now: np.ndarray) -> DataFrame:
    found = runs[-1]
    for entries in runs[:-1]:
        found = found.unionByName(entries.where((F.col("expires") > float(now.min())) & (
            F.col("expires") > F.element_at(F.lit(now.tolist()), F.col("cluster") + 1))))
    return found


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: str = "2:") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Usable are vectors of exactly ``dims`` finite components. They are put on a
    grid, ``floor(scale * x)``, so that all sums are exact and the result does
    not depend on how rows are spread; one with a grid component past 2**27
    takes no part. The first centroids are the ``k`` vectors with the smallest
    SHA-256 of ``seed`` and their id (all, if fewer). Each round assigns every
    vector to the nearest centroid, the first of equally near ones, and moves
    each centroid to its vectors' mean, rounded down; a centroid without
    vectors stays. A last assignment follows. ``distance`` is squared,
    ``cluster_inertia`` and ``inertia`` sum it over the cluster and over all.
    Repeated rows each count; without usable vectors there are no rows. The
    driver holds the centroids and their sums, nothing that grows with the table.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") == dims) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    grid = vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"), F.lit(-1).alias("cluster"))
    rank = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = grid.orderBy(rank, "vector").limit(k).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centres = np.array([r[0] for r in first], np.int64)
    k = len(centres)
    sums, sizes, drift, before = np.zeros((k, dims), object), np.zeros(k, object), np.zeros(k), None
    runs: list[DataFrame] = []
    for turn in range(rounds + 1):
        due = _expired(runs, before, drift) if runs else grid
        found = due.mapInArrow(_scan(centres, drift), ENTRY)
        runs.append(staged(found.sortWithinPartitions("cluster", "expires"), f"heaps-{turn}"))
        if turn == rounds:
            break
        # only vectors that changed sides change the sums
        moves = runs[-1].where("was <> cluster").select("vector", F.explode(F.array(
            F.struct(F.col("cluster"), F.lit(1).alias("sign")), F.struct(F.col("was").alias("cluster"), F.lit(-1).alias("sign")))).alias("to"))
        moves = moves.where("to.cluster >= 0").groupBy("to.cluster").agg(
            F.sum("to.sign"), *[F.sum(F.col("vector")[i].cast("long") * F.col("to.sign")) for i in range(dims)])
        for cluster, n, *change in moves.collect():
            sizes[cluster] += n
            sums[cluster] += np.array(change, object)
        moved = np.array([[s // n for s in row] if n else old.tolist() for row, n, old in zip(sums, sizes, centres)], np.int64)
        step = np.sqrt(((moved - centres).astype(float) ** 2).sum(1))
        others = np.array([np.delete(step, c).max(initial=0) for c in range(k)])
        before, drift, centres = drift, drift + step + others, moved
    result = staged(_live(runs, drift).select("vec_id", "vector", "cluster").mapInArrow(
        _members(centres), "vec_id long, cluster int, distance long"), "clusters")
    for entries in runs:
        discard(entries)
    inertia = {r[0]: r[1] for r in result.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest())
         for c, centre in enumerate(centres)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
