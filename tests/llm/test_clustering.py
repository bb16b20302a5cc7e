"""Clusters against plain k-means on the whole matrix."""

import numpy as np
from pyspark.sql import functions as F

from giftrank.llm import clustering


def plain_k_means(ids, vectors, first, k, rounds):
    centroids = vectors[np.lexsort((ids, first))[:k]].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        at = distances.argmin(1)
        for n in range(len(centroids)) if step < rounds else ():
            if (at == n).any():
                centroids[n] = vectors[at == n].sum(0) // (at == n).sum()
    return at, distances.min(1), centroids


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(5)
    middle = rng.normal(0, 1, (6, 8))
    values = np.vstack([middle[n % 6] + rng.normal(0, 0.1, 8) for n in range(300)] + [np.full((60, 8), 0.25)]).astype(np.float32)
    ids = rng.permutation(len(values))
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, values)]
    odd = [(900, None, None), (901, [0.1] * 7, None), (902, [0.1] * 7 + [None], None), (903, [float("nan")] * 8, None), (None, [0.1] * 8, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string").repartition(3)
    found = clustering.k_means(table, F.col("vec_id") * 7 % 360, k=9, rounds=4, width=8, block_rows=20).orderBy("vec_id").collect()
    order = np.argsort(ids)
    whole = np.floor(values.astype(float) * 256).astype(int)[order]
    at, distance, centroids = plain_k_means(ids[order], whole, ids[order] * 7 % 360, 9, 4)
    assert [(r.vec_id, r.cluster, r.distance, r.centroid) for r in found] == [
        (i, at[i], distance[i], centroids[at[i]].tolist()) for i in range(360)
    ]
    assert all(r.cluster_inertia == distance[at == r.cluster].sum() and r.inertia == distance.sum() for r in found)


def test_few_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = clustering.k_means(table, F.col("vec_id"), width=2, scale=1)
    assert [tuple(r) for r in found.orderBy("vec_id").collect()] == [(1, 0, 0, 0, 0, [1, 0]), (2, 0, 0, 0, 0, [1, 0])]
    assert clustering.k_means(table.limit(0), F.col("vec_id"), width=2).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = clustering.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(cells)), key=lambda n: keys[n].tobytes())]
    assert len({k.tobytes() for k in keys}) == 512 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_few_centroids_are_left_for_a_small_box():
    centroids = np.array([[0, 0], [10, 0], [100, 100]])
    assert clustering.candidates(np.array([0, 0]), np.array([2, 2]), centroids).tolist() == [0]
    assert clustering.candidates(np.array([4, 0]), np.array([6, 0]), centroids).tolist() == [0, 1]
