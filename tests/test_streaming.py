import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citylens.functions.slots import hour_start
from citylens.plans.pings import posts as pp
from citylens.plans.traffic import counts as tc
from citylens.streaming import counts as sc
from citylens.streaming import posts as sp
from citylens.sources.schemas import PINGS
from row_comparison import assert_same_rows


def _split_into_files(df, folder, order, parts):
    """Lay a table out as numbered files in delivery order (input for a stream test)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"staging-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, staged, landing, which):
    for i in which:
        src = staged[i]
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"{i:03d}-{name}"))


def test_stream_dedupe_equals_batch_after_restart(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-dedupe-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = _split_into_files(pp.raw_pings(spark, sf_dir), work, ["received", "ping_id"], 4)
    out = os.path.join(work, "out")
    _arrive(spark, staged, landing, [0, 1])
    first = sp.run_dedupe(spark, landing, out).count()
    _arrive(spark, staged, landing, [2, 3])
    result = sp.run_dedupe(spark, landing, out)
    assert first <= result.count()
    assert_same_rows(result.select(*pp.POST_COLUMNS), pp.posts(spark, sf_dir).collect())


def test_posts_are_kept_in_memory_only_to_look_for_earlier_ones(spark, small_dir, tmp_path, monkeypatch):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    staged = _split_into_files(pp.raw_pings(spark, small_dir), str(tmp_path), ["received", "ping_id"], 2)
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *args: kept.append(self) or persist(self, *args))
    for i in range(2):
        _arrive(spark, staged, str(landing), [i])
        posts = sp.run_dedupe(spark, str(landing), out)
        assert len(kept) == i
    assert_same_rows(posts, pp.posts(spark, small_dir).collect())


def test_registered_stream_dedupe_matches_batch(spark, small_dir):
    got = sp.pings_stream_dedupe(spark, small_dir)
    assert_same_rows(got, pp.posts(spark, small_dir).collect())


def test_late_copy_is_no_second_post(spark):
    # Made-up posts: the copy comes ten days late and names another place, inside the zone.
    work = tempfile.mkdtemp(prefix="stream-late-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    sent = datetime(2026, 3, 1, 9, 30)
    for i, (days, place) in enumerate([(0, 50.0), (10, 5.0)]):
        row = (7, 1, sent, sent + timedelta(days=days), {"type": "Point", "coordinates": [place, place]}, "made up", "web")
        values = dict(zip(["ping_id", "user_id", "time", "received", "loc", "text", "source"], row))
        frame = spark.createDataFrame([tuple(values.get(c) for c in PINGS.names)], PINGS)
        frame.coalesce(1).write.parquet(os.path.join(work, f"staging-{i}"))
    staged = [os.path.join(work, f"staging-{i}") for i in range(2)]
    ring = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    zones = spark.createDataFrame([(1, ring)], "zone_id long, ring array<struct<lon: double, lat: double>>")
    for i in range(2):
        _arrive(spark, staged, landing, [i])
        posts = sp.run_dedupe(spark, landing, os.path.join(work, "posts"))
        hourly = sp.run_zone_hourly(spark, landing, zones, os.path.join(work, "zones"))
    assert [(r.ping_id, r.lon) for r in posts.collect()] == [(7, 50.0)]
    assert hourly.collect() == []


def test_zone_hourly_stream_counts_late_posts(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-zones-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = _split_into_files(pp.raw_pings(spark, sf_dir), work, ["received", "ping_id"], 3)
    out = os.path.join(work, "out")
    zones = pp.zones(spark, sf_dir)
    _arrive(spark, staged, landing, [0])
    sp.run_zone_hourly(spark, landing, zones, out)
    _arrive(spark, staged, landing, [1, 2])
    got = sp.run_zone_hourly(spark, landing, zones, out)
    inside = pp.posts_in_zones(spark, sf_dir)
    want = inside.groupBy("zone_id", hour_start("time").alias("hour")).agg(
        F.count_distinct("ping_id").alias("pings"), F.count_distinct("user_id").alias("users")
    )
    assert_same_rows(got, want.collect())


def test_counts_stream_equals_batch_load_after_restart(spark, sf_dir):
    work = tempfile.mkdtemp(prefix="stream-counts-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    staged = _split_into_files(tc.counts_wide(spark, sf_dir), work, ["id"], 3)
    out = os.path.join(work, "out")
    _arrive(spark, staged, landing, [0])
    sc.run_counts_stream(spark, landing, out)
    _arrive(spark, staged, landing, [1, 2])
    store = sc.run_counts_stream(spark, landing, out)
    got = tc.loaded_volume(store)
    cols = ["segment_id", "road", "fromroad", "toroad", "direction", "datetime", "volume"]
    assert_same_rows(got.select(*cols), tc.TRAFFIC_LOAD_SQL, sf_dir)
    keys = got.select("segment_key", *tc.SEGMENT_KEY).distinct()
    assert keys.count() == keys.select("segment_key").distinct().count()


def test_streams_read_tables_in_any_form(spark, small_dir, tmp_path):
    """A table may be one file or a folder of many, be empty, or be replaced where it lies."""
    folder = str(tmp_path)
    pp.zones(spark, small_dir).write.parquet(f"{folder}/zones.parquet")
    volume = ["segment_id", "road", "fromroad", "toroad", "direction", "datetime", "volume"]
    tables = pp.raw_pings(spark, small_dir), tc.counts_wide(spark, small_dir)
    for share in (0.5, 1.0, 0.0):
        for name, rows in zip(("pings", "counts_wide"), tables):
            part = rows.where(F.rand(1) < share)
            part.repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        for _ in range(2):  # the second run finds the state of the first
            assert_same_rows(sp.pings_stream_dedupe(spark, folder), pp.posts(spark, folder).collect())
            hourly = spark.createDataFrame(sp.zone_hourly_stream(spark, folder).collect(), "zone_id long, hour timestamp_ntz, pings long, users long")
            inside = pp.posts_in_zones(spark, folder)
            assert hourly.agg(F.sum("pings")).first()[0] == (inside.count() or None)
            loaded = sc.traffic_load_stream(spark, folder)
            assert_same_rows(loaded.select(*volume), tc.traffic_load(spark, folder).select(*volume).collect())
        assert loaded.isEmpty() == (share == 0)


def test_day_that_loses_its_last_post_in_a_zone(spark, tmp_path):
    # Made-up posts: an earlier delivery arrives second and lies outside the zone.
    sent = datetime(2026, 3, 1, 9, 30)
    ring = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    zones = spark.createDataFrame([(1, ring)], "zone_id long, ring array<struct<lon: double, lat: double>>")
    sizes = []
    for minutes, place in ((5, 5.0), (1, 50.0)):
        row = (7, 1, sent, sent + timedelta(minutes=minutes), ("Point", [place, place]), "made up", "web")
        spark.createDataFrame([row], PINGS).write.mode("append").parquet(str(tmp_path / "landing"))
        sizes.append(sp.run_zone_hourly(spark, str(tmp_path / "landing"), zones, str(tmp_path / "out")).count())
    assert sizes == [1, 0]


def test_constraint_report_is_clean_on_built_tables(spark, sf_dir):
    from citylens.plans.integrity.report import constraint_report

    rows = constraint_report(spark, sf_dir).collect()
    assert rows and all(r.violations == 0 for r in rows)


def test_hour_start_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00",)], "t string").select(F.to_timestamp_ntz("t").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(hour_start("t").cast("string").alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2026-03-08 02:00:00"


def test_registered_zone_hourly_stream_matches_reference_sql(spark, small_dir):
    from citylens.streaming.posts import zone_hourly_stream

    assert_same_rows(zone_hourly_stream(spark, small_dir), pp.ZONE_HOURLY_SQL, small_dir)
