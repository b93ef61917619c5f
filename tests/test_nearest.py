"""Nearest neighbours on the sphere against all pairs."""

from __future__ import annotations

import random

import numpy as np

from riverbed.operators.nearest import nearest_other


def all_pairs(points):
    """{id: (nearest_id, km)} by measuring every pair."""
    points = sorted(points)
    lat, lon = np.radians([p[1] for p in points]), np.radians([p[2] for p in points])
    xyz = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
    out = {}
    for i, (id_, *_) in enumerate(points):
        km = 2 * 6371 * np.arctan2(np.linalg.norm(xyz - xyz[i], axis=1), np.linalg.norm(xyz + xyz[i], axis=1))
        km = np.where(km < 0.001, 0, km).round(9)
        km[i] = np.inf
        out[id_] = (points[km.argmin()][0], km.min()) if len(points) > 1 else (None, None)
    return out


def check(spark, points):
    got = nearest_other(spark.createDataFrame(points, "code int, lat double, lon double"), "code", "lat", "lon").collect()
    want = all_pairs(points)
    assert len(got) == len(points)
    for r in got:
        near, km = want[r.code]
        assert r.nearest_id == near and (km is None or abs(r.distance_km - km) < 1e-6), (r, near, km)


def test_scattered_crowded_and_lonely_points(spark):
    rng = random.Random(8)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    spots += [(48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(300)]  # a crowd
    spots += [(90.0, rng.uniform(-180, 180)) for _ in range(3)] + [(-89.9, 10.0), (-89.9, -170.0)]  # the poles
    spots += [(10.0, 180.0), (10.0, -180.0), (10.2, -179.9), (10.0, 179.8)]  # the 180th meridian
    spots += [(-30.0, 5.0)] * 40 + [(-30.000004, 5.0), (-30.1, 5.0)]  # many at one place, one half a metre away
    spots += [(0.0, 100.0), (0.0, 101.0), (0.0, 99.0)]  # two equally near
    ids = rng.sample(range(10 ** 6), len(spots))
    check(spark, [(i, *s) for i, s in zip(ids, spots)])


def test_few_points(spark):
    check(spark, [(1, 0.0, 0.0)])
    check(spark, [(1, 0.0, 0.0), (2, 0.0, 180.0)])
    check(spark, [(4, 5.0, 5.0), (2, 5.0, 5.0), (9, 5.0, 5.0)])
    assert nearest_other(spark.createDataFrame([], "code int, lat double, lon double"), "code", "lat", "lon").collect() == []
