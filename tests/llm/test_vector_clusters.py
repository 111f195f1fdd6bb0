"""Clusters against plain rounds in Python's integers, odd vectors included."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from weblens.llm import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def plain_clusters(vectors: dict[int, list[int]]) -> tuple[dict, list]:
    digest = lambda vec_id: hashlib.sha256(f"3:{vec_id}".encode()).hexdigest()
    centroids = [vectors[v] for v in sorted(vectors, key=digest)[:8]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for last in [False] * 10 + [True]:
        found = {v: min((apart(x, c), k) for k, c in enumerate(centroids)) for v, x in vectors.items()}
        if last:
            return found, centroids
        for k in range(len(centroids)):
            near = [vectors[v] for v, (_, cluster) in found.items() if cluster == k]
            centroids[k] = [sum(x) // len(near) for x in zip(*near, strict=True)] if near else centroids[k]


@pytest.mark.parametrize("spread", [0.1, 300.0, 100_000.0])
def test_clusters_equal_plain_rounds(spark, spread):
    draw = np.random.default_rng(1)
    rows = [(k, (draw.normal(size=64) * spread).clip(-130_000, 130_000).astype(np.float32).tolist()) for k in range(150)]
    rows += [(200 + k, rows[7][1]) for k in range(40)]  # equal vectors, so some centroids may get none
    odd = [(300, None), (301, []), (302, [0.5] * 63), (303, [0.5] * 63 + [None]), (304, [float("nan")] * 64), (305, [0.5] * 63 + [float("-inf")])]
    table = spark.createDataFrame([(*r, "kept", None) for r in rows + odd], SCHEMA).repartition(4)
    found = {r["vec_id"]: r for r in vector_clusters.clustered(table).collect()}

    expected, centroids = plain_clusters({v: [math.floor(1024 * x) for x in values] for v, values in rows})
    assert {v: (r["distance"], r["cluster"]) for v, r in found.items()} == expected
    inertia = [sum(d for d, k in expected.values() if k == cluster) for cluster in range(8)]
    in_range = lambda total: total if total < 1 << 63 else None
    for r in found.values():
        assert (r["cluster_inertia"], r["inertia"]) == (in_range(inertia[r["cluster"]]), in_range(sum(inertia)))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_transform_is_exact_and_keeps_distances():
    vectors = np.random.default_rng(2).integers(-5000, 5000, (20, 64))
    coefficients = vector_clusters.transform(vectors)
    assert (vector_clusters.restore(coefficients) == vectors).all()
    assert (((coefficients[0] - coefficients) ** 2).sum(1) == 64 * ((vectors[0] - vectors) ** 2).sum(1)).all()
    assert (coefficients[:, 0] == vectors.sum(1)).all()


def test_few_or_no_vectors(spark):
    assert vector_clusters.clustered(spark.createDataFrame([], SCHEMA)).collect() == []
    one = vector_clusters.clustered(spark.createDataFrame([(1, [2.0] * 64, None, None)] * 2, SCHEMA)).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in one] == [(1, 0, 0)] * 2
