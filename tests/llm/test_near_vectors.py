import numpy as np
import pytest

from citylens.llm import near_vectors
from citylens.llm.near_vectors import link_vectors


def brute(rows, least=0.93):
    usable = {
        i: np.array(v, np.float64)
        for i, v, g in rows
        if g is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    }
    label = {i: g for i, _, g in rows}
    near = {i: set() for i, _, _ in rows}
    for i, x in usable.items():
        for j, y in usable.items():
            if i < j and label[i] == label[j] and len(x) == len(y):
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    near[i].add(j)
                    near[j].add(i)
    root = {}
    for i in sorted(near):
        todo = [i] if i not in root else []
        while todo:
            k = todo.pop()
            if k not in root:
                root[k] = i
                todo += near[k]
    return sorted((i, len(near[i]), root[i], root[i] == i) for i in near)


@pytest.mark.parametrize("part", [40, 4096])
def test_links_and_components_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(near_vectors, "ROWS_PER_PART", part)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((25, 24))
    vectors = [base[rng.integers(25)] + rng.standard_normal(24) * rng.choice([0.1, 0.25, 0.35]) for _ in range(400)]
    vectors += [vectors[0]] * 30 + [base[1] + rng.standard_normal(24) * 0.05 for _ in range(150)]
    rows = [(i, np.float32(v).tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [1.0, 2.1], [1.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    df = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, copies int")
    got = sorted(map(tuple, link_vectors(df).select("vec_id", "n_links", "component_id", "kept").collect()))
    assert got == brute(rows)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
