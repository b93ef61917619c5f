"""Clusters against plain k-means, with ties, copies and unusable vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riverbed.llm.heap_means import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_means(rows, k, rounds):
    """Every vector measured against every centre in every round."""
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    centres = x[order[:k]]
    nearest = lambda: ((x[:, None] - centres) ** 2).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        for c in range(len(centres)):
            if (own == c).any():
                centres[c] = x[own == c].sum(0) // (own == c).sum()
    squares = nearest()
    own = squares.argmin(1)
    away = squares.min(1)
    return {(r[0], int(c), int(d), int(away[own == c].sum()), int(away.sum()),
             hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for r, c, d in zip(rows, own, away)}


@pytest.mark.parametrize("n, k, dims, spread", [(3000, 12, 8, 1.0), (400, 40, 4, 0.02), (5, 9, 3, 1.0), (1, 4, 2, 1.0), (300, 5, 4, 20000.0)])
def test_equals_plain_means(spark, n, k, dims, spread):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(10, dims))[rng.integers(0, 10, n)] + rng.normal(size=(n, dims)) * 0.6
    x[n // 2:n // 2 + n // 3] = x[0]  # many copies
    rows = [(i, (v * spread).tolist(), "x") for i, v in enumerate(x)]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=k, rounds=5, dims=dims).collect()
    assert len(got) == n and {tuple(r) for r in got} == plain_means(rows, k, 5)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.5]), (2, [0.5, -0.5]), (2, [0.5, -0.5]), (None, [0.1, 0.2]), (3, None), (4, []), (5, [1.0]), (6, [nan, 1.0]),
            (7, [1.0, inf]), (8, [None, 1.0]), (9, [1e300, 0.0]), (10, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = cluster_vectors(table, k=3, dims=2).collect()
    assert sorted((r.vec_id or 0) for r in got) == [0, 1, 2, 2]
    assert cluster_vectors(table.where("vec_id > 2"), k=3, dims=2).collect() == cluster_vectors(table.limit(0)).collect() == []
