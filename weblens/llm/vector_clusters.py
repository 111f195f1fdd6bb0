"""Clustering of vectors around centroids, in exact integers.

Vectors become integers and then go through the Walsh-Hadamard transform, which
only adds and subtracts.  It keeps distances up to a constant factor and gathers
what neighbouring components share in the first, coarse coefficients.  The nearest
centroid is searched from coarse to fine: after the first coefficients the most
promising centroid is measured in full, and others drop out once the differences
that they have gathered are larger than that.  Those that stay are measured
in full, so the result is the same as by comparing everything.

Sums of coefficients are transformed back exactly, so new centroids don't need
the vectors themselves.  Spark sums them over all tasks; only the centroids pass through
the driver.

Vectors that are null, of another length, or hold a null or non-finite component are
left out.  Repeated rows count as vectors of their own.  Integers beyond
``LARGEST`` either way count as that.  With fewer vectors than clusters, each vector
starts one.  Without vectors the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.tables import written
from weblens.sources.tables import read_table

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = "3"
#: Distances between integers up to this size fit into 64 bits.
LARGEST = 1 << 27

_BLOCK = 8
#: Distances of coefficients fit into 64 bits up to this size; larger ones are counted in Python's integers.
_FAST = 1 << 27


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, from coarse to fine; the length is a power of two."""
    return _butterflies(vectors)[:, _coarse_first(vectors.shape[1])]


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The rows that ``transform`` turned into these coefficients."""
    ordered = np.empty_like(coefficients)
    ordered[:, _coarse_first(coefficients.shape[1])] = coefficients
    return _butterflies(ordered) // coefficients.shape[1]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    count, length = rows.shape
    half = 1
    while half < length:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, length)
        half *= 2
    return rows


def _coarse_first(length: int) -> np.ndarray:
    """Places of the coefficients by how often their pattern of signs changes."""
    patterns = _butterflies(np.eye(length, dtype=np.int64))
    return np.argsort((np.diff(patterns, axis=1) != 0).sum(axis=1), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance, all given as coefficients; ties go to the first."""
    length = vectors.shape[1]
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > _FAST:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    gathered = np.stack([((vectors[:, :_BLOCK] - c[:_BLOCK]) ** 2).sum(axis=1) for c in centroids], axis=1)
    limit = ((vectors - centroids[gathered.argmin(axis=1)]) ** 2).sum(axis=1)[:, None]
    left = gathered <= limit
    for first in range(_BLOCK, length, _BLOCK):
        rows, columns = np.nonzero(left)
        part = slice(first, first + _BLOCK)
        gathered[rows, columns] += ((vectors[rows, part] - centroids[columns, part]) ** 2).sum(axis=1)
        left &= gathered <= limit
    total = np.where(left, gathered, limit + 1)
    best = total.argmin(axis=1)
    return best, (total[np.arange(len(total)), best] // length).astype(np.int64)


def _rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def coefficients(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, coefficients`` of the usable rows of ``vectors`` (``vec_id, embedding``)."""
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == components) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = np.clip(np.floor(_rows(batch.column(1)) * scale), -LARGEST, LARGEST).astype(np.int64)
                flat = pa.array(transform(whole).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1, dtype=np.int32) * components), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["vec_id", "coefficients"])

    return vectors.select("vec_id", values.alias("embedding")).where(usable).mapInArrow(convert, "vec_id long, coefficients array<long>")


def centroid_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Per centroid that is nearest to any vector: how many, and the sums of their coefficients."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                values = _rows(batch.column(0))
                clusters = nearest(values, centroids)[0]
                for k in np.unique(clusters):
                    count[k] += (clusters == k).sum()
                    sums[k] += values[clusters == k].sum(axis=0)
        used = np.flatnonzero(count)
        columns = [pa.array(used), pa.array(count[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    partial = vectors.select("coefficients").mapInArrow(add, "cluster long, n long, sums array<long>")
    places = partial.select("cluster", "n", F.posexplode("sums").alias("place", "value"))
    added = places.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in added.orderBy("cluster", "place").collect():  # one row per centroid and component
        found.setdefault(row["cluster"], (row["n"], []))[1].append(int(row["value"]))
    return found


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: str = SEED) -> np.ndarray:
    """The coefficients of the vectors whose ids have the least digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest.asc_nulls_last(), "coefficients").limit(clusters).collect()
    return np.array([row["coefficients"] for row in chosen], np.int64)


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    In each round every centroid moves to the mean of the vectors nearest to it,
    rounded down; one without vectors stays.  Once no centroid moves, later
    rounds would change nothing and are left out.  ``inertia`` is null beyond 64 bits.
    """
    schema = "vec_id long, cluster int, distance long"
    spark, stored = vectors.sparkSession, written(coefficients(vectors, components, scale), "vector-coefficients")
    centroids = first_centroids(stored, clusters)
    if not len(centroids):
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    points = restore(centroids)
    for _ in range(rounds):
        moved = points.copy()
        for k, (n, sums) in centroid_sums(stored, centroids).items():
            moved[k] = restore(np.array([sums], object))[0] // n
        if (moved == points).all():
            break
        points, centroids = moved, transform(moved)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, distance = nearest(_rows(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(stored.mapInArrow(assign, schema), "vector-clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, p)).encode()).hexdigest()) for k, p in enumerate(points.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"
    )
    total = assigned.agg(F.try_sum("distance")).first()[0]
    return assigned.join(F.broadcast(inertia), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable embeddings in eight clusters."""
    return clustered(read_table(spark, tables_dir, "embeddings"))
