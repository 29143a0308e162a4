"""Exact k-means against a plain version in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from strata.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, centroid string"


def plain(vectors, clusters, rounds, seed=2):
    """Compare every vector with every centroid."""
    first = sorted(vectors, key=lambda v: hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest())[:clusters]
    centroids = [list(v) for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return {i: (nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for i, v in vectors}


def embeddings(n, seed=3):
    """Random vectors with close groups, equal ones, and ones that can't be used."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(6)]
    made = [(i, [float(np.float32(x + rng.gauss(0, 0.05))) for x in centres[i % 6]]) for i in range(n)]
    made += [(n + 1, made[3][1]), (n + 2, made[3][1]), (n + 3, [0.0] * 64), (n + 4, [1000.5] * 64)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [math.nan] + [0.5] * 63, [math.inf] * 64, [None] + [0.1] * 63]
    return made, [(n + 10 + i, e) for i, e in enumerate(odd)]


@pytest.mark.parametrize("n,clusters,rounds", [(150, 12, 3), (20, 40, 5)])
def test_clusters_equal_comparing_all_pairs(spark, n, clusters, rounds):
    good, odd = embeddings(n)
    df = spark.createDataFrame([(i, e, "x", "y") for i, e in good + odd], SCHEMA).repartition(4)
    got = clustering.with_inertia(clustering.cluster(df, clusters, rounds)).collect()
    want = plain([(i, [math.floor(256 * x) for x in e]) for i, e in good], clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_ties_go_to_the_smaller_number():
    centroids = np.zeros((3, 64), np.int64)
    centroids[:, 0] = 5, 1, -1
    cluster, distance = clustering.nearest(np.zeros((2, 64), np.int64), centroids)
    assert cluster.tolist() == [1, 1] and distance.tolist() == [1, 1]


def test_no_vectors(spark):
    df = spark.createDataFrame([(1, None, "", "")], SCHEMA)
    assert clustering.with_inertia(clustering.cluster(df)).count() == 0


def test_components_too_large_for_exact_distances_fail(spark):
    df = spark.createDataFrame([(1, [1e9] * 64, "", "")], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        clustering.cluster(df).count()
