"""Clusters against plain k-means on whole numbers, and the bounds against their purpose."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from vulnspark.llm.clusters import centroid_clusters, reassign

SCHEMA = "vec_id long, embedding array<float>, cluster string, point int"


def _vectors(seed: int, n: int = 300) -> list[tuple]:
    """Vectors made up around a few centres, with ties, copies and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(11)]
    rows = [(i * 7 % 1000, [float(np.float32(c + rng.gauss(0, 0.4))) for c in rng.choice(centres)], "x", 1) for i in range(n)]
    rows += [(2000 + i, rows[0][1], "x", 1) for i in range(40)]
    rows += [(3000, None, "x", 1), (3001, [0.5] * 63, "x", 1), (3002, [math.nan] + [0.0] * 63, None, 1),
             (3003, [None] + [0.0] * 63, "x", 1), (3004, [math.inf] + [0.0] * 63, "x", 1), (3005, [], "x", 1)]
    return rows + [(3006, [0.0] * 64, "x", None), (5, rows[3][1], "x", 1)]


def _plain(rows: list[tuple], k: int = 8, rounds: int = 10) -> set[tuple]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((i, j, d, sum(e for _, e, o in found if o == j), total,
                   hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, d, j in found)


def test_clusters_equal_plain_k_means(spark):
    for seed, n in ((1, 300), (2, 120), (3, 3)):
        rows = _vectors(seed, n)
        found = centroid_clusters(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
        assert sorted(map(tuple, found)) == _plain(rows)


def test_clusters_of_few_or_no_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(1, [0.5] * 64, "x", 1), (2, [1e30] * 64, "x", 1), (None, [0.5] * 64, "x", 1)], SCHEMA)
    found = {r.vec_id: r for r in centroid_clusters(few).collect()}
    assert found[1].distance == found[2].distance == found[None].distance == 0
    assert found[1].cluster == found[None].cluster != found[2].cluster


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (4, 16))
    points = np.repeat(centres, 50, 0) + rng.integers(-20, 20, (200, 16))
    measured, seen = np.zeros((200, 4)), np.full((200, 4), -1)
    own = reassign(points, np.zeros(200, np.int64), measured, seen, centres[None])
    assert (seen == 0).all() and (own == np.repeat(np.arange(4), 50)).all()
    history = np.stack([centres, centres + 3])
    assert (reassign(points, own, measured, seen, history) == own).all()
    assert (seen == 0).all()
