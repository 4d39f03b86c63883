import random

import pytest

from citylens.llm import components


@pytest.mark.parametrize("local", [50, 500_000])
def test_components_of_paths_stars_and_cliques(spark, monkeypatch, local):
    monkeypatch.setattr(components, "LOCAL_EDGES", local)
    path = [(i, i + 1) for i in range(100)]
    star = [(1000, 1000 + i) for i in range(1, 90)]
    clique = [(i, j) for i in range(2000, 2010) for j in range(2000, 2010)]
    edges = [random.Random(i).sample(e, 2) for i, e in enumerate(path + star + clique)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.id: r.component for r in components.connected_components(df).collect()}
    assert got == {i: i // 1000 * 1000 for i in [*range(101), *range(1000, 1090), *range(2000, 2010)]}
    assert components.connected_components(df.limit(0)).count() == 0
