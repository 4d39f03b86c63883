import math

import numpy as np
import pytest

from citylens.operators.nearest import nearest_join
from citylens.plans.pings.corners import POSTS_NEAREST_CORNER_SQL, posts_nearest_corner
from row_comparison import assert_same_rows


def brute(points, targets):
    got = {}
    for i, x, y in points:
        got[i] = min((math.sqrt((x - tx) * (x - tx) + (y - ty) * (y - ty)), t) for t, tx, ty in targets)
    return got


def clustered(rng):
    """Two dense towns far apart and a few lone corners."""
    towns = [rng.normal(c, 0.01, (150, 2)) for c in ((0, 0), (40, -3))]
    return np.concatenate([*towns, rng.uniform(-60, 60, (20, 2))])


@pytest.mark.parametrize(
    "targets",
    [
        lambda rng: rng.uniform(-1, 1, (300, 2)),
        clustered,
        lambda rng: rng.integers(0, 4, (200, 2)),  # many ties and repeated places
        lambda rng: np.column_stack([rng.uniform(0, 1, 100), np.zeros(100)]),
        lambda rng: np.array([[5.0, 5.0]]),
    ],
)
def test_matches_brute_force_at_any_distance(spark, targets):
    rng = np.random.default_rng(7)
    goals = [(i, float(x), float(y)) for i, (x, y) in enumerate(targets(rng))]
    spots = np.concatenate([rng.uniform(-2, 2, (200, 2)), rng.integers(0, 8, (100, 2)) / 2, rng.uniform(-900, 900, (40, 2)), [[1e7, -1e7]]])
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(spots)]
    odd = [(1000, math.nan, 1.0), (1001, None, 1.0), (1002, math.inf, 0.0)]
    frame = spark.createDataFrame(points + odd, "ping long, x double, y double")
    ends = spark.createDataFrame(goals + [(-1, None, 0.0)], "target_id long, x double, y double")
    got = nearest_join(frame, ends).collect()
    assert {r.ping: (r.distance, r.target_id) for r in got} == brute(points, goals) and len(got) == len(points)


def test_without_points_or_targets(spark):
    none = spark.createDataFrame([], "target_id long, x double, y double")
    some = spark.createDataFrame([(1, 0.0, 0.0)], "target_id long, x double, y double")
    rows = some.withColumnRenamed("target_id", "ping")
    assert nearest_join(rows, none).count() == 0
    assert nearest_join(rows.limit(0), some).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_posts_find_their_nearest_corner(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(posts_nearest_corner(spark, data_dir), POSTS_NEAREST_CORNER_SQL, data_dir)
