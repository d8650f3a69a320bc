import hashlib
import math
import random

import numpy as np
import pytest

from kubecast.llm.centroids import cluster_vectors, embedding_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int, chunk string, cluster string, distance string"


def plain_lloyd(rows, k, rounds, dims, scale=256, seed=2):
    """Lloyd's algorithm one vector at a time, in Python integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda row: (hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]))[:k]
    centroids = [v for _, v in start]

    def assign():
        result = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            result.append((i, distances.index(min(distances)), min(distances), v))
        return result

    for _ in range(rounds):
        assigned = assign()
        for number in range(len(centroids)):
            members = [v for _, cluster, _, v in assigned if cluster == number]
            if members:
                centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    return sorted(((i is not None, i, cluster, distance) for i, cluster, distance, _ in assign()), key=str), centroids


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 1, "x", "x", "x") for i, v in rows], SCHEMA).repartition(3)


def result_rows(members):
    return sorted(((r.vec_id is not None, r.vec_id, r.cluster, r.distance) for r in members.collect()), key=str)


@pytest.mark.parametrize("width", [1, 3, 8])
def test_equals_plain_version(spark, width):
    rng = random.Random(width)
    rows = [(i, [round(rng.gauss(i % 4, 0.3), 2) for _ in range(5)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 400)]  # a third of all rows are one vector
    rows += [(400, None), (401, [1.0] * 4), (402, [1.0, 2.0, None, 3.0, 4.0]), (403, [math.nan] * 5), (404, [math.inf] * 5), (405, [])]
    rows += [rows[1], (None, [0.5] * 5), (None, [0.25] * 5)]
    rows = [(i, v and [x if x is None else np.float32(x).item() for x in v]) for i, v in rows]
    members, centroids = cluster_vectors(table(spark, rows), k=7, rounds=4, dims=5, width=width, block_rows=50)
    expected, plain_centroids = plain_lloyd(rows, 7, 4, 5)
    assert result_rows(members) == expected
    assert centroids.tolist() == plain_centroids


def test_large_components_stay_exact(spark):
    rows = [(i, [float(i * 40000 - 100000), 0.5]) for i in range(12)]
    members, centroids = cluster_vectors(table(spark, rows), k=3, rounds=2, dims=2, width=1)
    expected, plain_centroids = plain_lloyd(rows, 3, 2, 2)
    assert result_rows(members) == expected and centroids.tolist() == plain_centroids


def test_fewer_vectors_than_centroids_and_none(spark):
    members, centroids = cluster_vectors(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 4.0])]), k=5, rounds=2, dims=2)
    assert len(centroids) == 2 and {r.distance for r in members.collect()} == {0}
    members, centroids = cluster_vectors(table(spark, []), k=5, rounds=2, dims=2)
    assert members.columns == ["vec_id", "cluster", "distance"] and members.count() == 0 and not len(centroids)


def test_report_over_the_table(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    expected, centroids = plain_lloyd(rows, 40, 5, 64)
    report = embedding_clusters(spark, sf0001).collect()
    assert sorted(((True, r.vec_id, r.cluster, r.distance) for r in report), key=str) == expected
    for row in report:
        assert row.inertia == sum(e[3] for e in expected)
        assert row.cluster_inertia == sum(e[3] for e in expected if e[2] == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
