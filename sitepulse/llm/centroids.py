"""Clustering vectors around centroids in exact integer arithmetic.

The inner products of every vector with all centroids are stored beside it. When the
centroids move, a product changes by the vector's components times the centroid's
changes, so only components that did change are multiplied; near the end these are
few. Squared distances follow from the products and the lengths of both sides, and
each vector takes the smallest. The first products are changes from zero.

Each round is written as a table and the one before it removed, so a lost executor
costs one round, and the disk holds two rounds at most. The driver gets the centroids
and the sums of their vectors, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.stored import store
from sitepulse.sinks.tables import remove_own_folder

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components beyond this have squared distances that no 64-bit integer holds.
LARGEST = float(1 << 19)

ASSIGNED_TYPE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite and within bounds."""
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & fits, F.lit(False))


def as_matrix(column: pa.Array, rows: int) -> np.ndarray:
    """Lists of one length as a matrix with a column per list."""
    return np.ascontiguousarray(column.flatten().to_numpy().reshape(rows, -1).T).astype(np.int64, copy=False)


def _move(changes: np.ndarray, centroids: np.ndarray):
    """Update the products of each vector by the changed components, then find its nearest centroid."""
    lengths = (centroids * centroids).sum(axis=1)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = as_matrix(batch.column("vector"), batch.num_rows)
            if "products" in batch.schema.names:
                products = as_matrix(batch.column("products"), batch.num_rows)
            else:
                products = np.zeros((len(centroids), batch.num_rows), dtype=np.int64)
            for number, change in enumerate(changes):
                changed = np.flatnonzero(change)
                if len(changed):
                    products[number] += change[changed] @ vectors[changed]
            distances = lengths[:, None] - 2 * products
            # Equal distances go to the smaller number.
            cluster = distances.argmin(axis=0)
            distance = distances[cluster, np.arange(batch.num_rows)] + (vectors * vectors).sum(axis=0)
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(centroids))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("vector"),
                    pa.ListArray.from_arrays(offsets, pa.array(products.T.ravel())),
                    pa.array(cluster.astype(np.int32)), pa.array(distance),
                ],
                ["vec_id", "vector", "products", "cluster", "distance"],
            )

    return apply


def _sums(clusters: int, size: int):
    """Sum of each component and number of vectors per cluster in one partition."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, size + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                cluster, vectors = batch.column("cluster").to_numpy(), as_matrix(batch.column("vector"), batch.num_rows)
                order = np.argsort(cluster, kind="stable")
                begins = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                held = cluster[order][begins]
                total[held, :size] += np.add.reduceat(vectors[:, order], begins, axis=1).T
                total[held, size] += np.diff(np.append(begins, len(order)))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(total[cluster, place])],
            ["cluster", "place", "total"],
        )

    return apply


def moved_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Mean of each cluster's vectors, rounded down; an empty cluster keeps its centroid."""
    clusters, size = centroids.shape
    rows = (
        assigned.select("cluster", "vector").mapInArrow(_sums(clusters, size), "cluster int, place int, total long")
        .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    )
    # Python's integers hold any sum; the means fit 64 bits again.
    sums = {(r["cluster"], r["place"]): int(r["total"]) for r in rows}
    return np.array(
        [
            [sums.get((k, j), 0) // sums[k, size] for j in range(size)] if (k, size) in sums else centroids[k]
            for k in range(clusters)
        ],
        dtype=np.int64,
    ).reshape(clusters, size)


def first_centroids(vectors: DataFrame, clusters: int, size: int, seed: int) -> np.ndarray:
    """Vectors whose seeded id has the smallest SHA-256, in that order."""
    drawn = vectors.select(
        "vector", F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256).alias("draw")
    ).orderBy("draw", "vector").limit(clusters)
    return np.array([row["vector"] for row in drawn.collect()], dtype=np.int64).reshape(-1, size)


def cluster_vectors(
    spark: SparkSession, table: DataFrame, workspace: str, clusters: int, rounds: int, size: int, seed: int,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Assign every usable vector to one of ``clusters`` centroids after ``rounds`` moves of them.

    One row per usable vector, repeated ids included: ``vec_id``, ``cluster``, squared
    ``distance``, its sum over the cluster (``cluster_inertia``) and over all vectors
    (``inertia``), and ``centroid_sha256``, the digest of the centroid's components joined by
    commas. Vectors that are null, have another size or hold a component that is
    null, not finite or 2^19 or more take no part. With fewer vectors than ``clusters``
    each starts a cluster of its own; without any the result is empty. A sum beyond 64
    bits is null. Other input columns are ignored.
    """
    vector = F.col(vector_column)
    kept = table.filter(usable(vector, size)).select(
        F.col(id_column).alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"),
    )
    centroids = first_centroids(kept, clusters, size, seed)
    assigned, before = kept, np.zeros_like(centroids)
    for step in range(rounds + 1):
        assigned = store(assigned.mapInArrow(_move(centroids - before, centroids), ASSIGNED_TYPE), f"{workspace}/round-{step}")
        if step:
            remove_own_folder(spark, f"{workspace}/round-{step - 1}")
        if step < rounds:
            before, centroids = centroids, moved_centroids(assigned, centroids)
    digests = spark.createDataFrame(
        [(k, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centroids)],
        "cluster int, centroid_sha256 string",
    )
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    # One row per centroid, so both sides below are small.
    total = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    figures = inertia.join(digests, "cluster").join(F.broadcast(total))
    return assigned.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
