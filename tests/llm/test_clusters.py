"""Clusters against plain k-means with all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cohortkit.llm import clusters


def plain(vectors, k, rounds):
    """(cluster, distance) by id, and the centroids, from all distances in Python integers."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("k, spread", [(8, 0.3), (8, 0.002), (30, 0.5), (1, 0.3)])
def test_against_plain_kmeans(spark, k, spread):
    rng = np.random.default_rng(k)
    centres = rng.normal(size=(12, 5))
    # A small spread gives many equal distances and equal centroids.
    rows = {i: (np.round(centres[i % 12], 2) + rng.normal(size=5) * spread).tolist() for i in range(-40, 360)}
    table = [(i, v) for i, v in rows.items()]
    odd = [(900, None), (901, [1.0] * 4), (902, [1.0] * 4 + [None]), (903, [float("nan")] * 5), (904, [float("-inf")] * 5), (905, [])]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>").repartition(3)
    state, centroids = clusters.cluster_vectors(frame, clusters=k, rounds=6, size=5)
    want, want_centroids = plain({i: [int(np.floor(1024 * x)) for x in v] for i, v in rows.items()}, k, 6)
    assert centroids == want_centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in state.collect()} == want


def test_few_and_repeated_vectors(spark, scratch_dir):
    schema = "vec_id long, embedding array<float>, cluster string"
    rows = [(1, [0.5] * 64, "x"), (1, [0.5] * 64, "x"), (None, [-0.5] * 64, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/some/embeddings.parquet")
    found = clusters.vector_clusters(spark, f"{scratch_dir}/some").collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.inertia) for r in found) == [("1", 0, 0, 0), ("1", 0, 0, 0), ("None", 2, 0, 0)]
    assert {r.centroid_sha256 for r in found} == {hashlib.sha256(",".join([str(x)] * 64).encode()).hexdigest() for x in (512, -512)}
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/none/embeddings.parquet")
    assert clusters.vector_clusters(spark, f"{scratch_dir}/none").count() == 0


def test_components_too_large_for_exact_distances(spark):
    frame = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        clusters.cluster_vectors(frame)
