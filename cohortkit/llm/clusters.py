"""k-means on integer vectors: exact assignments that skip most distances.

Each vector keeps its centroid, the second-nearest one and a bound on the distance
to either. Centroids move less from round to round, so most vectors are settled by
their bounds. The others start from the nearer of their two centroids and look at
its neighbours in order of distance, only as far as a closer centroid can lie; that
ball shrinks with each one found. Distances are compared as integers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import shared_folder
from cohortkit.sources.tables import read_table

STATE = "vec_id long, vector array<long>, cluster int, second int, upper double, lower double, distance long"
#: Larger components could overflow the sum of their squares.
LARGEST = 1 << 27
#: Bounds are rounded by far less than this share.
SLACK = 1e-9


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors - centroids) ** 2).sum(axis=1)


def assign(vectors, centroids, cluster, second, upper, lower) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each vector, with bounds on the distances to the first and to all others.

    The arguments hold what the last round found, the bounds adjusted to the new
    centroids. Of equally near centroids the one with the smaller number comes first.
    """
    if len(centroids) == 1:
        return cluster, second, upper, np.full(len(vectors), np.inf)
    cluster, second, upper, lower = cluster.copy(), second.copy(), upper.copy(), lower.copy()
    gaps = np.sqrt(((centroids[:, None] - centroids) ** 2).sum(axis=2))
    neighbours = np.argsort(gaps, axis=1, kind="stable")

    def unsettled(rows: np.ndarray) -> np.ndarray:
        return rows[upper[rows] * (1 + SLACK) >= lower[rows] * (1 - SLACK)]

    rows = unsettled(np.arange(len(vectors)))
    upper[rows] = np.sqrt(squared(vectors[rows], centroids[cluster[rows]]))
    rows = unsettled(rows)
    near, far = cluster[rows], second[rows]
    x = vectors[rows]
    d_near, d_far = squared(x, centroids[near]), squared(x, centroids[far])
    swap = (d_far < d_near) | ((d_far == d_near) & (far < near))
    near, far = np.where(swap, far, near), np.where(swap, near, far)
    d_near, d_far = np.where(swap, d_far, d_near), np.where(swap, d_near, d_far)

    start, known, reach = near.copy(), far.copy(), np.sqrt(d_near)
    inside = np.arange(len(rows))
    for place in range(len(centroids)):
        candidate = neighbours[start[inside], place]
        within = gaps[start[inside], candidate] <= (reach[inside] + np.sqrt(d_far[inside])) * (1 + SLACK)
        inside, candidate = inside[within], candidate[within]
        fresh = (candidate != start[inside]) & (candidate != known[inside])
        at, c = inside[fresh], candidate[fresh]
        d = squared(x[at], centroids[c])
        first = (d < d_near[at]) | ((d == d_near[at]) & (c < near[at]))
        other = ~first & ((d < d_far[at]) | ((d == d_far[at]) & (c < far[at])))
        far[at[first]], d_far[at[first]] = near[at[first]], d_near[at[first]]
        near[at[first]], d_near[at[first]] = c[first], d[first]
        far[at[other]], d_far[at[other]] = c[other], d[other]
    cluster[rows], second[rows], upper[rows], lower[rows] = near, far, np.sqrt(d_near), np.sqrt(d_far)
    return cluster, second, upper, lower


def reassigned(state: DataFrame, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` after the centroids moved by ``moved`` to where they are now."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = np.array([np.delete(moved, i).max(initial=0) for i in range(len(moved))])
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            cluster, second, upper, lower = (batch.column(c).to_numpy() for c in ("cluster", "second", "upper", "lower"))
            found = assign(vectors, centroids, cluster, second, upper + moved[cluster], lower - others[cluster])
            distance = squared(vectors, centroids[found[0]])
            columns = [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (*found, distance))]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return state.mapInArrow(run, STATE)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down, of vectors with ``size`` finite components."""
    x = F.col("embedding")
    finite = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    rounded = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    fits = F.forall(x, lambda v: F.abs(v.cast("double") * scale) < LARGEST)
    error = F.raise_error(F.lit("a vector's component is too large for exact distances"))
    return vectors.where(finite).select(F.col("vec_id").cast("long"), F.when(fits, rounded).otherwise(error).alias("vector"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster and squared distance of each vector, and the final centroids.

    Vectors (``vec_id``, ``embedding``) with another number of components, or with
    missing or infinite ones, are left out. The first centroids are vectors picked
    by a hash of their id, those without an id last; a table with fewer vectors
    gives fewer clusters. A centroid that loses all vectors stays where it is. A
    repeated row counts again.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, size, scale)
    order = F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
    centroids = [r.vector for r in whole.orderBy(order, "vector").limit(clusters).collect()]
    start = whole.selectExpr(
        "*", "0 AS cluster", f"{min(1, len(centroids) - 1)} AS second", "double('inf') AS upper", "0D AS lower", "0L AS distance"
    )
    if not centroids:
        return start, centroids

    folder = f"{shared_folder(spark).rstrip('/')}/clusters-{uuid.uuid4().hex}"
    files = spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    state, moved = start, np.zeros(len(centroids))
    for i in range(rounds + 1):
        reassigned(state, np.array(centroids, np.int64), moved).write.parquet(f"{folder}/{i}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{i}")
        if i:
            files.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{i - 1}"), True)
        if i == rounds:
            break
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *(F.sum(F.get("vector", F.lit(c)).cast("decimal(20,0)")) for c in range(size)))
        means = {r[0]: [int(s) // r[1] for s in r[2:]] for r in sums.collect()}
        following = [means.get(c, centroids[c]) for c in range(len(centroids))]
        moved = np.array([sum((a - b) ** 2 for a, b in zip(*pair)) ** 0.5 for pair in zip(centroids, following)])
        centroids = following
        if not moved.any():
            break
    return state, centroids


def vector_clusters(spark: SparkSession, source: str | None) -> DataFrame:
    """Clusters of all ``embeddings``, with the sum of squared distances in each cluster and in all."""
    state, centroids = cluster_vectors(read_table(spark, source, "embeddings"))
    sums = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = (hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids)
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in enumerate(digests)]
    centres = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = state.select("vec_id", "cluster", "distance").join(F.broadcast(centres), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
