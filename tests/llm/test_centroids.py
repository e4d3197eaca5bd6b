"""Centroid clustering against a plain loop over Python's whole numbers."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import pytest

from forecourt.llm.centroids import cluster_vectors

VECTOR = "vec_id long, embedding array<float>, cluster string, distance int"


def brute_force(rows, k, rounds, dimension, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            members = [v for (_, v), at in zip(kept, found, strict=True) if at == n]
            if members:
                centroids[n] = [sum(xs) // len(xs) for xs in zip(*members, strict=True)]
    found = [nearest(v) for _, v in kept]
    sums = [sum(d for d, n in found if n == at) for at in range(len(centroids))]
    return sorted((i, n, d, sums[n], sum(sums), sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(kept, found, strict=True))


def test_matches_plain_loop(spark):
    chance = random.Random(2)
    rows = [(i, [chance.randrange(-8, 8) / 8 + (i % 3) for _ in range(4)]) for i in range(150)]
    rows += [(i + 150, rows[i][1]) for i in range(20)] + [rows[5]]  # equal vectors, and a row twice
    rows += [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    vectors = spark.createDataFrame([(*r, "x", 1) for r in rows], VECTOR).repartition(6)
    for rounds in (0, 1, 10):
        got = cluster_vectors(vectors, k=5, rounds=rounds, dimension=4, scale=16)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, rounds, 4, 16, 3)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], "", 0), (None, [5.0, 5.0], "", 0)], VECTOR)
    assert sorted(r["cluster"] for r in cluster_vectors(two, dimension=2).collect()) == [0, 1]
    assert cluster_vectors(two.limit(0), dimension=2).collect() == []


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "", 0)], VECTOR), dimension=2)
