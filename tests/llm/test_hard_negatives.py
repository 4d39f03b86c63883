import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylens.llm import hard_negatives
from citylens.llm.hard_negatives import embedding_hard_negatives, mine_hard_negatives


def brute(rows, asks):
    want = []
    for a, (label, x) in rows.items():
        if not asks(a):
            continue
        scored = sorted((-int(np.dot(x, y)), i) for i, (_, y) in rows.items() if i != a and len(y) == len(x))
        for p, i in [s for s in scored if rows[s[1]][0] == label][:5]:
            fits = [(n, j) for n, j in scored if rows[j][0] != label and 50 * -p <= 100 * -n <= 95 * -p]
            want += [(a, i, r + 1, j, -p, -n) for r, (n, j) in enumerate(fits[:3])]
    return sorted(want)


@pytest.mark.parametrize("block", [7, 4096])
def test_matches_brute_force_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(4)
    rows = {i: (i % 3, (rng.integers(-2, 5, 12) * (i % 5 > 0)).tolist()) for i in range(120)}
    rows |= {200: (0, [1, 2]), 201: (0, [3, 4]), 202: (1, [2, 2]), 210: (0, [])}
    data = [(i, v, label, 1) for i, (label, v) in rows.items()]
    data += [(0, rows[0][1], rows[0][0], 1), (300, None, 1, 1), (310, rows[1][1], None, 1)]
    df = spark.createDataFrame(data, "vec_id long, vector array<long>, label int, rank int")
    got = sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    want = brute(rows, lambda i: i % 10 == 0)
    assert got == want and len(want) > 50
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_embeddings_with_odd_components_and_moved_labels(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = {i: rng.random(4).round(2).tolist() for i in range(0, 120, 2)}
    data = [(i, v, i % 3) for i, v in vectors.items()]
    data += [(1, None, 0), (3, [math.nan, 1.0, 1.0, 1.0], 0), (5, [None, 1.0, 1.0, 1.0], 1), (7, [math.inf] * 4, 1), (9, [1.0] * 4, None)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = {
        i: ((i % 3 + 1) % 10 if i % 7 == 0 else i % 3, np.floor(np.float32(v).astype(float) * 256).astype(int).tolist())
        for i, v in vectors.items()
    }
    got = sorted(map(tuple, embedding_hard_negatives(spark, str(tmp_path)).collect()))
    assert got == brute(rows, lambda i: i % 50 == 0) and got
