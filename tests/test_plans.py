"""Physical plans stay Spark-native: no row-at-a-time Python, no nested-loop or Cartesian
joins, no global single-task windows, and scans read only the columns a job needs."""

import pytest

from citylens.plans.catalog import models as cat
from citylens.plans.pings import posts as pp
from citylens.plans.traffic import counts as tc
from citylens.plans.traffic import maps as tm

LAZY_QUERIES = [
    tc.volume_unpivot,
    tc.segment_daily_volume,
    tc.edge_congestion,
    tc.segment_hour_profile,
    tc.road_volume_quantiles_approx,
    tm.traffic_snapshot,
    tm.heat_density,
    pp.pings_within_zones,
    pp.zone_user_counts,
    pp.moving_users,
    pp.zone_distinct_users_approx,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=[f.__name__ for f in LAZY_QUERIES])
def test_no_python_udfs_or_nested_loops(spark, sf_dir, fn):
    plan = _plan(fn(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {fn.__name__}"
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [" in line and not line.rstrip().endswith("[]"), line


def test_snapshot_reads_only_the_matching_slot(spark, sf_dir):
    plan = _plan(tm.traffic_snapshot(spark, sf_dir))
    assert "_7_00_8_00am" in plan
    assert "_8_00_9_00am" not in plan


def test_snapshot_skips_other_days_in_the_scan(spark, sf_dir):
    assert "EqualTo(date,03/10/2026)" in _plan(tm.traffic_snapshot(spark, sf_dir))


def test_located_posts_never_read_text(spark, sf_dir):
    plan = _plan(pp.pings_within_zones(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "pings" in line]
    assert scan and all("text" not in line and "source" not in line for line in scan)


def test_search_plans_broadcast_small_sides_only(spark, sf_dir):
    plan = _plan(cat.search_by_genre(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("fn", [cat.catalog_discography, cat.catalog_track_list, cat.catalog_label_location], ids=lambda f: f.__name__)
def test_catalog_queries_without_ids_number_nothing(spark, sf_dir, fn):
    assert "ExistingRDD" not in _plan(fn(spark, sf_dir))
