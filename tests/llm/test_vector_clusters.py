"""Clusters against measuring every distance."""

import numpy as np
import pytest

from lexistream.llm.vector_clusters import cluster_vectors, embedding_clusters


def every_distance(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)  # the first of equal ones
        if turn < rounds:
            centroids = np.array([vectors[nearest == i].sum(0) // max(1, (nearest == i).sum()) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    return nearest, distances.min(1), centroids


@pytest.mark.parametrize(("spread", "clusters", "rounds"), [(3, 25, 5), (40, 12, 8), (1000, 2, 3), (5, 1, 2)])
def test_clusters_equal_those_of_every_distance(spark, spread, clusters, rounds):
    rng = np.random.default_rng(clusters)
    vectors = rng.integers(-spread, spread, (1500, 4)) + rng.integers(0, 4, (1500, 1)) * 3 * spread
    first = np.concatenate([vectors[:clusters], vectors[:1]])[-clusters:]  # with many ties
    rows = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(vectors.tolist())], "id long, vector array<long>, second string").repartition(5)
    found, centroids = cluster_vectors(rows, first, rounds)
    found = found.orderBy("id").collect()
    nearest, distances, wanted = every_distance(vectors, first, rounds)
    assert [r["cluster"] for r in found] == nearest.tolist()
    assert [r.distance for r in found] == distances.tolist()
    assert np.array_equal(centroids, wanted)


def test_odd_vectors_take_no_part(spark, tmp_path):
    good = [(i, [i / 10] * 64, 0) for i in range(7)]
    odd = [(10, None, 0), (11, [], 0), (12, [1.0] * 63, 0), (13, [1.0] * 63 + [None], 0), (14, [1.0] * 63 + [float("nan")], 0), (15, [float("inf")] * 64, 0)]
    spark.createDataFrame([*good, *odd], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path), clusters=9).collect()
    assert sorted(r.vec_id for r in found) == [*range(7)] and {r.inertia for r in found} == {0}


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).count() == 0
