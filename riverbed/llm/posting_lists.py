"""Approximate nearest neighbours by balanced posting lists.

A sample is split in halves until every part is small; the parts' centres name
the posting lists, so lists are of about equal size. Centres sit in a small
in-memory graph that every task holds and walks to find the lists near a
vector. A vector near a boundary is also stored in lists that are almost as
near as its nearest one, unless their centres lie close together. A query reads
the lists whose centre is within a ratio of its nearest centre's distance: a
few where vectors form clusters, a fixed share where they hardly do. Long lists are cut into pages and their queries
into groups, each pair of which is a task's work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from riverbed.llm.staging import staged

#: Vectors that the centres are fitted on, at most, and vectors wanted in a list before replication.
SAMPLE, LIST_SIZE = 16_000, 100
#: Most lists a vector is stored in, and how much farther than the nearest one they may be.
REPLICAS, BOUNDARY = 4, 1.3
#: A query reads lists up to so many times as far as the nearest one, and at most this share of all lists and so
#: many more. It reads the least number in any case: next to a centre, the ratio alone would leave a single list.
RATIO, SHARE, MORE, LEAST = 1.35, 0.13, 10, 4
#: Neighbours of a centre in the graph; vectors and queries that meet in one cell.
DEGREE, PAGE = 24, 4096


def balanced_centres(vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Centres of ``n_lists`` or more parts of equal size, by halving along the line between two means."""
    rng, parts, done = np.random.default_rng(3), [np.arange(len(vectors))], []
    most = max(1, len(vectors) // max(1, n_lists))
    while parts:
        part = parts.pop()
        if len(part) <= most or len(part) < 2:
            done.append(part)
            continue
        own = vectors[part]
        a, b = own[rng.choice(len(part), 2, replace=False)]
        for _ in range(6):
            order = np.argsort(own @ (a - b), kind="stable")
            low, high = order[:len(part) // 2], order[len(part) // 2:]
            a, b = own[high].mean(0), own[low].mean(0)
        parts += [part[low], part[high]]
    centres = np.stack([vectors[part].mean(0) for part in done])
    for _ in range(4):  # settle the centres where their vectors are
        nearest = np.argmax(vectors @ _unit(centres).T, 1)
        for k in np.unique(nearest):
            centres[k] = vectors[nearest == k].mean(0)
    return _unit(centres)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def centre_graph(centres: np.ndarray) -> np.ndarray:
    """For every centre, its nearest others and one link of a ring that keeps the graph in one piece."""
    near = np.argsort(-(centres @ centres.T), axis=1, kind="stable")[:, 1:DEGREE + 1]
    return np.concatenate([near, (np.arange(len(centres))[:, None] + 1) % len(centres)], 1)


def near_centres(vectors: np.ndarray, centres: np.ndarray, graph: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centres of each unit vector and their distances, nearest first, by a walk over the graph.

    All vectors walk at once: each looks at the neighbours of its nearest centre
    not yet visited, and keeps the ``width`` best until all of those are visited.
    """
    n, width = len(vectors), min(width, len(centres))
    seen = np.zeros((n, len(centres)), bool)
    best = np.linspace(0, len(centres) - 1, min(width, 8)).astype(int)[None, :].repeat(n, 0)
    rows = np.arange(n)[:, None]
    seen[rows, best] = True
    score = np.einsum("nkd,nd->nk", centres[best], vectors)
    open_ = np.ones(best.shape, bool)
    while open_.any():
        at = np.argmax(np.where(open_, score, -np.inf), 1)
        active = open_[rows[:, 0], at]
        open_[rows[:, 0], at] = False
        more = graph[best[rows[:, 0], at]]
        fresh = ~seen[rows, more] & active[:, None]
        seen[rows, more] |= active[:, None]
        reached = np.where(fresh, np.einsum("nkd,nd->nk", centres[more], vectors), -np.inf)
        best, score = np.concatenate([best, more], 1), np.concatenate([score, reached], 1)
        open_ = np.concatenate([open_, fresh], 1)
        keep = np.argsort(-score, 1, kind="stable")[:, :width]
        best, score, open_ = (np.take_along_axis(x, keep, 1) for x in (best, score, open_))
    return best, np.sqrt(np.maximum(0, 2 - 2 * score))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def lists_to_store(vectors: np.ndarray, centres: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists near each unit vector, and which of them it is stored in."""
    lists, far = near_centres(vectors, centres, graph, 4 * REPLICAS)
    keep = np.zeros(lists.shape, bool)
    keep[:, 0] = True
    for k in range(1, lists.shape[1]):
        apart = 2 - 2 * np.einsum("nkd,nd->nk", centres[lists[:, :k]], centres[lists[:, k]])
        covered = (keep[:, :k] & (apart < far[:, k:k + 1] ** 2)).any(1)  # a query near this centre reads the other one, too
        keep[:, k] = (far[:, k] <= BOUNDARY * far[:, 0]) & (keep.sum(1) < REPLICAS) & ~covered
    return lists, keep


def lists_to_read(vectors: np.ndarray, centres: np.ndarray, graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists near each unit query, and which of them it reads."""
    lists, far = near_centres(vectors, centres, graph, int(SHARE * len(centres)) + MORE)
    keep = far <= RATIO * far[:, :1] + 1e-12
    keep[:, :LEAST] = True
    return lists, keep


def _listed(index, choose):
    """A row for every list that ``choose`` gives a vector."""
    def run(batches):
        centres, graph = index.value
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                lists, keep = choose(_unit(_matrix(part["vector"])), centres, graph)
                row, k = np.nonzero(keep)
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, k].astype(np.int32)), *(c.take(pa.array(row)) for c in part.columns)],
                                                 names=["list", *part.schema.names])
    return run


def _best(k: int):
    """The ``k`` nearest vectors of a page for each of its queries."""
    def run(queries: pa.Table, page: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(page):
            q, v = _matrix(queries["vector"]), _matrix(page["vector"])
            ids, own = page["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            length = np.sqrt(np.einsum("nd,nd->n", v, v))
            for row, (vector, me) in enumerate(zip(q, own)):
                # one summation order for all pairs: equal vectors get equal scores
                score = np.einsum("nd,d->n", v, vector) / (length * np.sqrt(np.einsum("d,d->", vector, vector)))
                score[ids == me] = -np.inf
                least = np.partition(score, -min(k, len(score)))[-min(k, len(score))]
                near = np.flatnonzero((score >= least) & (score > -np.inf))
                near = near[np.lexsort((ids[near], -score[near]))][:k]
                out["query_id"] += [me] * len(near)
                out["vec_id"] += ids[near].tolist()
                out["score"] += score[near].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine, as ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored. A vector never finds its own ``vec_id``. Ranks
    start at 1; equal scores are ordered by ``vec_id``. Vectors that are null,
    zero, of another length than most, or hold a null, NaN or infinite
    component take no part, as do rows without an id; repeated rows count once.
    Scores are exact, in double precision; only the choice of lists is
    approximate.
    """
    spark = vectors.sparkSession

    def usable(df):
        x = F.col("embedding").cast("array<double>")
        whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector")).where(
            F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda c: c != 0)).dropDuplicates(["vec_id", "vector"]))

    good = usable(vectors)
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    size, n = sizes
    good = staged(good.where(F.size("vector") == size), "vectors")
    asked = usable(queries).where(F.size("vector") == size)

    chosen = good.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(0.9 * SAMPLE / n * (1 << 20)) + 1) if n > SAMPLE else good
    n_lists = min(-(-n // LIST_SIZE), SAMPLE // 8)  # of a larger table, lists are longer

    def fit(batches):
        sample = np.unique(_unit(np.concatenate([_matrix(b["vector"]) for b in batches if len(b)])), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(balanced_centres(sample, n_lists)), pa.list_(pa.float64()))], names=["centre"])
    # a bounded sample, so one task holds it
    centres = _matrix(chosen.select("vector").repartition(1).mapInArrow(fit, "centre array<double>").toArrow()["centre"])
    index = spark.sparkContext.broadcast((centres, centre_graph(centres)))

    schema = "list int, vec_id long, vector array<double>"
    stored = staged(good.mapInArrow(_listed(index, lists_to_store), schema), "lists")
    read = staged(asked.mapInArrow(_listed(index, lists_to_read), schema), "reads")
    pages = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PAGE).cast("int").alias(name))
    cut = pages(stored, "pages").join(pages(read, "groups"), "list")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    stored = stored.join(cut, "list").withColumn("page", own("pages")).withColumn("part", every("groups"))
    read = read.join(cut, "list").withColumn("part", own("groups")).withColumn("page", every("pages"))
    cell = ["list", "page", "part"]
    found = (read.select(*cell, "vec_id", "vector").groupBy(*cell)
             .cogroup(stored.select(*cell, "vec_id", "vector").groupBy(*cell))
             .applyInArrow(_best(k), "query_id long, vec_id long, score double")).distinct()
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
