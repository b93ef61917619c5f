"""Recall against brute force, exact scores, ties and unusable vectors."""

from __future__ import annotations

import numpy as np

from riverbed.llm.posting_lists import SAMPLE, balanced_centres, centre_graph, lists_to_read, lists_to_store, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, list string"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 6000)] + rng.normal(size=(6000, 24))).astype(np.float32)
    x[2000:2400] = x[7]  # many copies: the smallest ids win
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q, rows in got.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        score = unit @ unit[q]
        np.testing.assert_allclose(rows.score, score[rows.vec_id], atol=1e-12)
        score[q] = -9
        hits += len(set(rows.vec_id) & set(np.lexsort((np.arange(6000), -score.round(12)))[:5]))
    assert got.query_id.nunique() == 120 and hits / 600 >= 0.9
    assert got[got.query_id == 2050].sort_values("rank").vec_id.tolist() == [7, 2000, 2001, 2002, 2003]


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [1.0, None]),
            (6, [1.0]), (None, [1.0, 1.0]), (7, [float("inf"), 1.0]), (8, [0.0, -1.0]), (50, [1.0, 1.0]), (100, None)]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 50), (0, 3, 8), (50, 1, 0), (50, 2, 1), (50, 3, 8)]
    assert nearest_neighbours(table.limit(0), table).collect() == nearest_neighbours(table, table.limit(0)).collect() == []


def test_work_per_query():
    """Of 50,000 vectors in clusters, a query is compared with less than a tenth and finds nine in ten of its nearest."""
    rng, n = np.random.default_rng(5), 50_000
    x = rng.normal(size=(400, 48))[rng.integers(0, 400, n)] + rng.normal(size=(n, 48))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    centres = balanced_centres(x[:SAMPLE], n // 100)
    index = centres, centre_graph(centres)
    held = [[] for _ in centres]
    for at in range(0, n, 1000):
        lists, keep = lists_to_store(x[at:at + 1000], *index)
        for row, k in zip(*np.nonzero(keep)):
            held[lists[row, k]].append(at + row)
    asked = np.arange(0, n, 250)
    compared = hits = 0
    for q, lists, keep in zip(asked, *lists_to_read(x[asked], *index)):
        read = np.concatenate([held[k] for k in lists[keep]]).astype(int)
        compared += len(read)
        hits += len(set(read) & set(np.argsort(-(x @ x[q]))[1:6]))
    assert compared / len(asked) < n / 10
    assert hits / 5 / len(asked) >= 0.9
