"""Clusters from stored inner products equal those from all distances computed anew."""

import hashlib
import math
import random

from sitepulse.llm.centroids import cluster_vectors


def expected(vectors: dict[int, list[int]], clusters: int, rounds: int, seed: int) -> tuple[dict, list]:
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in drawn[:clusters]]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()
        }

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            members = [vectors[i] for i, (_, own) in nearest.items() if own == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return assign(), centroids


def table(spark, rows):
    return spark.createDataFrame(
        [(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, total string"
    )


def test_clusters_equal_plain_distances(spark, workspace):
    rng = random.Random(5)
    rows = [(i, [rng.choice((-1.0, 0.0, 0.25, 0.5)) + rng.random() / 64 for _ in range(3)]) for i in range(150)]
    rows += [(200, rows[0][1]), (201, [0.0, 0.0, 0.0])]
    odd = [(300, None), (301, [1.0, None, 0.0]), (302, [float("nan"), 0.0, 0.0]), (303, [float("inf"), 0.0, 0.0]), (304, [1.0])]
    df = table(spark, rows + odd).repartition(5)
    exact = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table(spark, rows).collect()}
    found = {r.vec_id: r for r in cluster_vectors(spark, df, workspace, clusters=7, rounds=4, size=3, seed=9).collect()}
    nearest, centroids = expected(exact, 7, 4, 9)
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == nearest
    assert {r.inertia for r in found.values()} == {sum(d for d, _ in nearest.values())}
    for row in found.values():
        assert row.cluster_inertia == sum(d for d, k in nearest.values() if k == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_fewer_vectors_than_clusters_and_none(spark, workspace):
    few = cluster_vectors(spark, table(spark, [(1, [0.5, 1.0]), (1, [0.5, 1.0])]), f"{workspace}/a", 5, 2, 2, 0)
    assert [(r.cluster, r.distance) for r in few.collect()] == [(0, 0), (0, 0)]
    assert cluster_vectors(spark, table(spark, [(1, None)]), f"{workspace}/b", 5, 2, 2, 0).count() == 0
