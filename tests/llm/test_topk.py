"""Top-k search against a full sort of all inner products."""

import numpy as np
from pyspark.sql import functions as F

from giftrank.llm import topk


def test_equals_a_full_sort(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(i), [float(x) for x in rng.normal(0, 0.3, 5)], None) for i in rng.permutation(90)]
    vectors += [(200 + i, [0.5, -0.5, 0.25, 0.0, 0.1], None) for i in range(30)]  # ties
    odd = [(300, None, None), (301, [0.1, None, 0.0, 0.0, 0.0], None), (302, [float("nan")] * 5, None), (303, [float("inf")] * 5, None), (304, [], None)]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, score string")
    found = topk.top_k(rows, F.col("vec_id") % 20 == 0, k=20, block_rows=40, block_queries=3)
    ids = np.array([v[0] for v in vectors])
    whole = np.floor(np.array([v[1] for v in vectors], np.float32).astype(float) * 64).astype(int)
    expected = []
    for own, query in zip(ids, whole):
        if own % 20 == 0:
            scores = whole @ query
            best = [j for j in np.lexsort((ids, -scores)) if ids[j] != own][:20]
            expected += [(own, n + 1, ids[j], scores[j]) for n, j in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_k(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 8192), (0, 2, 1, -4096)]
    assert topk.top_k(rows.limit(0), F.lit(True)).count() == 0


def test_vectors_of_other_lengths_count_as_padded(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0, 4.0]), (1, [3.0]), (2, [1.0, 1.0]), (20, [1.0])], "vec_id long, embedding array<double>")
    found = topk.top_k(rows, F.col("vec_id") % 20 == 0, k=2, scale=1, block_rows=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 3), (0, 2, 2, 3), (20, 1, 1, 3), (20, 2, 0, 1)]
