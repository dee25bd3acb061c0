"""Exact clustering against a plain loop over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from rangeforge.llm.centroid_clusters import cluster_vectors

# The extra columns share their names with columns that the operator makes itself.
SCHEMA = "vec_id long, embedding array<float>, x string, cluster int, now int"


def plain_clusters(vectors, clusters, rounds, scale=1024):
    kept = [(i, [math.floor(scale * v) for v in e]) for i, e in vectors]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in order[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, x in kept:
            held[nearest(x)[1]].append(x)
        centroids = [[sum(v) // len(own) for v in zip(*own, strict=True)] if own else c for own, c in zip(held, centroids, strict=True)]
    return sorted((i, nearest(x)[1], nearest(x)[0]) for i, x in kept), centroids


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_match_a_plain_loop(spark, rounds):
    rng = random.Random(rounds)
    good = [(i, [rng.choice([-1.5, 0.25, 2.0]) + rng.random() / 8 for _ in range(5)]) for i in range(60)]
    good = [(i, [float.fromhex(float(v).hex()) for v in e]) for i, e in good] + [(7, [0.5] * 5), (7, [0.5] * 5), (61, [0.0] * 5)]
    odd = [(70, None), (71, []), (72, [1.0] * 4), (73, [1.0, None, 1.0, 1.0, 1.0]), (74, [float("nan")] * 5), (75, [float("inf")] * 5)]
    table = spark.createDataFrame([(i, e, "a", 9, 9) for i, e in good + odd], SCHEMA).repartition(4)
    single = [(r["vec_id"], list(r["embedding"])) for r in table.collect() if r["vec_id"] < 70]
    found = cluster_vectors(table, clusters=4, rounds=rounds, dims=5)
    expected, centroids = plain_clusters(single, 4, rounds)
    assert sorted(tuple(r) for r in found.members.collect()) == expected
    assert found.centroids == centroids


def test_fewer_vectors_than_centroids_and_none(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0]), (None, [1.0, 1.0]), (2, [5.0, 1.0])], "vec_id long, embedding array<float>")
    found = cluster_vectors(two, clusters=8, dims=2)
    assert len(found.centroids) == 2
    assert found.members.count() == 3
    none = cluster_vectors(two, dims=3)
    assert (none.members.count(), none.centroids) == (0, [])


def test_overflow_is_an_error(spark):
    with pytest.raises(Exception, match="component is larger"):
        cluster_vectors(spark.createDataFrame([(1, [1e30])], "vec_id long, embedding array<float>"), dims=1)
