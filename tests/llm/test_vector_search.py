import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylens.llm import vector_search
from citylens.llm.vector_search import nearest_embeddings, top_inner_products


def brute(rows, asks, k):
    want = []
    for q, x in rows.items():
        if asks(q):
            scored = sorted((-int(np.dot(x, y)), i) for i, y in rows.items() if i != q and len(y) == len(x))
            want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(want)


@pytest.mark.parametrize("block", [7, 4096])
def test_matches_brute_force_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", block)
    rng = np.random.default_rng(1)
    rows = {i: (rng.integers(-3, 4, 40) * (i % 3)).tolist() for i in range(60)}
    rows |= {100: [1, 2], 101: [3, 4], 102: [5], 110: []}
    data = [(i, v, 1) for i, v in rows.items()] + [(0, rows[0], 1), (200, None, 1)]
    df = spark.createDataFrame(data, "vec_id long, vector array<long>, rank int")
    got = sorted(map(tuple, top_inner_products(df, F.col("vec_id") % 10 == 0, 5).collect()))
    assert got == brute(rows, lambda i: i % 10 == 0, 5)


def test_embeddings_with_odd_components(spark, tmp_path):
    vectors = [[0.5, -0.25], [0.1, 0.3], None, [float("nan"), 1.0], [None, 1.0], [math.inf, 0.0], [-0.001, 0.001]]
    df = spark.createDataFrame([(i * 25, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = sorted(map(tuple, nearest_embeddings(spark, str(tmp_path)).collect()))
    assert got == brute(
        {0: [128, -64], 25: [25, 76], 150: [-1, 0]}, lambda i: i % 50 == 0, 5
    )
