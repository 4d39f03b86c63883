from datetime import datetime

import pytest
from pyspark.sql import functions as F

from citylens.functions.geometry import strictly_inside
from citylens.plans.pings import posts as pp
from citylens.sources.schemas import PINGS
from row_comparison import assert_same_rows, duck_rows

CASES = [
    ("pings_dedupe", pp.pings_dedupe, pp.POSTS_SQL),
    ("pings_bad_locations", pp.pings_bad_locations, pp.PINGS_BAD_LOCATIONS_SQL),
    ("pings_within_zones", pp.pings_within_zones, pp.PINGS_WITHIN_ZONES_SQL),
    ("zone_user_counts", pp.zone_user_counts, pp.ZONE_USER_COUNTS_SQL),
    ("zone_dwell_sessions", pp.zone_dwell_sessions, pp.ZONE_DWELL_SESSIONS_SQL),
    ("moving_users", pp.moving_users, pp.MOVING_USERS_SQL),
    ("trajectory_extract", pp.trajectory_extract, pp.TRAJECTORY_EXTRACT_SQL),
    ("trajectories_filtered", pp.trajectories_filtered, pp.TRAJECTORIES_FILTERED_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_pings_queries_match_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), sql, sf_dir)


def test_unit_square_containment(spark):
    ring = F.array(
        *[F.struct(F.lit(float(x)).alias("lon"), F.lit(float(y)).alias("lat")) for x, y in [(0, 0), (1, 0), (1, 1), (0, 1)]]
    )
    pts = spark.createDataFrame([(0.5, 0.5), (0.0, 0.5), (1.0, 1.0), (2.0, 2.0), (0.5, 0.0)], "x double, y double")
    got = [r.inside for r in pts.select(strictly_inside(F.col("x"), F.col("y"), ring).alias("inside")).collect()]
    assert got == [True, False, False, False, False]


def test_concave_ring_and_vertex_rays(spark):
    # L-shaped ring; points level with vertices exercise the half-open crossing rule.
    shape = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)]
    ring = F.array(*[F.struct(F.lit(float(x)).alias("lon"), F.lit(float(y)).alias("lat")) for x, y in shape])
    pts = spark.createDataFrame(
        [(0.5, 0.5), (2.0, 0.5), (2.0, 2.0), (0.5, 3.0), (0.5, 1.0), (-1.0, 1.0), (3.0, 1.0)], "x double, y double"
    )
    got = [r.inside for r in pts.select(strictly_inside(F.col("x"), F.col("y"), ring).alias("inside")).collect()]
    assert got == [True, True, False, True, True, False, False]


def test_zone_approx_users_within_error(spark, sf_dir):
    got = {(r.zone_id, r.day): r for r in pp.zone_distinct_users_approx(spark, sf_dir).collect()}
    cols, rows = duck_rows(sf_dir, pp.ZONE_DAILY_EXACT_SQL)
    assert len(got) == len(rows)
    for zone_id, day, pings, users in rows:
        r = got[(zone_id, day)]
        assert r.pings == pings
        assert abs(r.users - users) <= 0.05 * users


def test_trajectory_rules_on_hand_made_users(spark):
    ring = F.array(
        *[F.struct(F.lit(float(x)).alias("lon"), F.lit(float(y)).alias("lat")) for x, y in [(0, 0), (10, 0), (10, 10), (0, 10)]]
    )
    # Made-up posts for the test: users 1-5 follow the in, out and stationary cases.
    rows = [
        (1, 1, "2026-03-01 00:00:01", 1.0, 1.0),
        (2, 1, "2026-03-01 00:00:02", 2.0, 2.0),
        (3, 1, "2026-03-01 00:00:03", 20.0, 2.0),
        (4, 1, "2026-03-01 00:00:04", 3.0, 3.0),
        (5, 2, "2026-03-01 00:00:01", 20.0, 1.0),
        (6, 2, "2026-03-01 00:00:02", 2.0, 2.0),
        (7, 2, "2026-03-01 00:00:03", 3.0, 3.0),
        (8, 3, "2026-03-01 00:00:01", 1.0, 1.0),
        (9, 4, "2026-03-01 00:00:01", 1.0, 1.0),
        (10, 4, "2026-03-01 00:00:02", 1.0, 1.0),
        (11, 5, "2026-03-01 00:00:01", 1.0, 1.0),
        (12, 5, "2026-03-01 00:00:02", 5.0, 5.0),
    ]
    df = spark.createDataFrame(rows, "ping_id long, user_id long, t string, lon double, lat double").withColumn(
        "time", F.to_timestamp_ntz("t")
    )
    got = sorted((r.seq, r.lon) for r in pp.extract_trajectories(df, strictly_inside(F.col("lon"), F.col("lat"), ring)).collect())
    assert got == [(1, 1.0), (1, 2.0), (2, 1.0), (2, 5.0)]


def test_sampling_is_seeded_and_whole(spark):
    rows = spark.createDataFrame([(s, i) for s in (1, 2, 3) for i in range(3)], "seq long, i int")
    for n, users in ((0, 3), (2, 2), (5, 3)):
        out = pp.sample_entities(rows, "seq", n, seed=11)
        assert out.select("seq").distinct().count() == users
        assert out.count() == 3 * users
    a = sorted(pp.sample_entities(rows, "seq", 2, seed=11).collect())
    b = sorted(pp.sample_entities(rows.repartition(3), "seq", 2, seed=11).collect())
    assert a == b
    assert pp.sample_entities(rows.limit(0), "seq", 2, seed=11).count() == 0


def test_sample_trajectory_users_keeps_rows_unchanged(spark, sf_dir):
    sample = pp.sample_trajectory_users(spark, sf_dir, n=5)
    full = pp.trajectories(spark, sf_dir)
    assert sample.select("seq").distinct().count() == min(5, full.select("seq").distinct().count())
    assert sample.join(full, ["seq", "time", "lon", "lat"], "left_anti").count() == 0


def test_dwell_sessions_end_at_gaps_and_posts_outside(spark):
    zones = spark.createDataFrame(
        [(1, [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)])], "zone_id long, ring array<struct<lon: double, lat: double>>"
    )
    posts = [
        ("03-01 10:00:00", 1.0), ("03-01 11:00:00", 1.0),  # exactly an hour goes on
        ("03-01 12:00:01", 1.0),  # a second more does not
        ("03-01 12:10:00", 5.0),  # outside
        ("03-01 12:20:00", 1.0),
        ("03-01 23:40:00", 1.0), ("03-02 00:20:00", 1.0), ("03-02 01:00:00", 1.5),  # across midnight
        ("03-02 23:50:00", 1.0), ("03-03 00:10:00", 5.0), ("03-03 00:20:00", 1.0),
    ]
    rows = [(i, 7, f"2026-{at}", x, 1.0) for i, (at, x) in enumerate(posts)]
    located = spark.createDataFrame(rows, "ping_id long, user_id long, time string, lon double, lat double").withColumn(
        "time", F.col("time").cast("timestamp_ntz")
    )
    got = pp.dwell_sessions(located, zones).orderBy("entry_time").collect()
    assert [(f"{r.entry_time:%d %H:%M}", f"{r.exit_time:%d %H:%M}", r.posts) for r in got] == [
        ("01 10:00", "01 11:00", 2), ("01 12:00", "01 12:00", 1), ("01 12:20", "01 12:20", 1),
        ("01 23:40", "02 01:00", 3), ("02 23:50", "02 23:50", 1), ("03 00:20", "03 00:20", 1),
    ]


def test_dwell_sessions_without_times_or_users_stay_apart(spark):
    """Such posts are no one's and at no time: each is a session of its own unless times say otherwise."""
    zones = spark.createDataFrame(
        [(1, [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)])], "zone_id long, ring array<struct<lon: double, lat: double>>"
    )
    posts = [
        (1, 7, None), (2, 7, None), (3, 7, "2026-03-01 00:30:00"), (4, 7, "2026-03-01 00:30:00"),
        (5, None, "2026-03-01 23:59:00"), (6, None, "2026-03-02 00:59:00"), (7, None, "2026-03-02 22:59:00"), (8, None, "2026-03-03 00:00:00"),
    ]
    located = spark.createDataFrame([(*p, 1.0, 1.0) for p in posts], "ping_id long, user_id long, time string, lon double, lat double")
    got = pp.dwell_sessions(located.withColumn("time", F.col("time").cast("timestamp_ntz")), zones).collect()
    assert sorted((str(r.user_id), str(r.entry_time), str(r.exit_time), r.posts) for r in got) == [
        ("7", "2026-03-01 00:30:00", "2026-03-01 00:30:00", 2), ("7", "None", "None", 1), ("7", "None", "None", 1),
        ("None", "2026-03-01 23:59:00", "2026-03-02 00:59:00", 2), ("None", "2026-03-02 22:59:00", "2026-03-02 22:59:00", 1),
        ("None", "2026-03-03 00:00:00", "2026-03-03 00:00:00", 1),
    ]


def test_dwell_sessions_place_posts_in_zones_once(spark, small_dir):
    found = pp.dwell_sessions(pp.located_posts(spark, small_dir), pp.zones(spark, small_dir))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "within_day" in str(found.inputFiles()) and "ring" not in plan and "min_by" not in plan


def test_earliest_points_keep_one_delivery_whole(spark):
    rows = [
        (1, 9, "b", 2.0), (1, 5, None, 1.0), (1, None, "c", 3.0),  # the earliest counts, with its nulls
        (2, None, "d", 4.0),  # never received: nothing is known
        (None, 3, "e", 5.0), (None, 4, "f", 6.0),
        (3, 1, "g", 7.0), (3, 1, "g", 7.0),
    ]
    found = pp.earliest_points(spark.createDataFrame(rows, "ping_id long, received long, source string, lon double"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 5, None, 1.0), (2, None, None, None), (None, 3, "e", 5.0), (3, 1, "g", 7.0)], key=str
    )
    # Each min_by shuffles the time of arrival along with its value.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("min_by(") == 1


def test_dedupe_posts_keeps_the_earliest_delivery_as_it_is(spark):
    # Made-up posts; a null time of arrival comes first, and of equal ones the smaller row.
    at = [datetime(2026, 3, 1, h) for h in range(3)]
    point = lambda *xy: {"type": "Point", "coordinates": list(xy)}
    rows = [
        (1, 7, at[0], at[2], point(1.0, 2.0), "late", "web"), (1, 7, at[0], at[1], None, None, "web"),
        (2, 7, at[0], None, point(3.0), "never", "web"), (2, 7, at[0], at[1], point(3.0, 4.0), "made up", "web"),
        (None, None, at[0], at[1], point(2.0, 9.0), "b", "web"), (None, None, at[0], at[1], point(2.0, 5.0, 1.0), "c", "web"),
        (3, 7, at[0], at[1], point(1.0, 1.0), "twice", "web"), (3, 7, at[0], at[1], point(1.0, 1.0), "twice", "web"),
    ]
    names = ["ping_id", "user_id", "time", "received", "loc", "text", "source"]
    pings = spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in PINGS.names) for r in rows], PINGS)
    got = pp.dedupe_posts(pings).select("ping_id", "received", "lon", "lat", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, at[1], None, None, None), (2, None, None, None, "never"), (None, at[1], 2.0, 5.0, "c"), (3, at[1], 1.0, 1.0, "twice")], key=str
    )
