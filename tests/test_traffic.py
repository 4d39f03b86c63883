from datetime import datetime

import pytest
from pyspark.sql import functions as F

from citylens.functions.slots import slot_end
from citylens.functions.streets import street_key
from citylens.plans.traffic import counts as tc
from citylens.plans.traffic import maps as tm
from citylens.sources.schemas import COUNT_ID_COLUMNS, hourly_slot_names
from citylens.sources.sinks import write_lines
from citylens.sources.tables import read_table
from row_comparison import assert_same_rows, duck_rows

CASES = [
    ("volume_unpivot", tc.volume_unpivot, tc.VOLUME_UNPIVOT_SQL),
    ("segment_daily_volume", tc.segment_daily_volume, tc.SEGMENT_DAILY_VOLUME_SQL),
    ("edge_congestion", tc.edge_congestion, tc.EDGE_CONGESTION_SQL),
    ("segments_upsert", tc.segments_upsert, tc.SEGMENTS_UPSERT_SQL),
    ("segment_hour_profile", tc.segment_hour_profile, tc.SEGMENT_HOUR_PROFILE_SQL),
    ("street_names_normalize", tc.street_names_normalize, tc.STREET_NAMES_NORMALIZE_SQL),
    ("traffic_snapshot", tm.traffic_snapshot, tm.TRAFFIC_SNAPSHOT_SQL),
    ("export_snapshot_csv", tm.export_snapshot_csv, tm.EXPORT_SNAPSHOT_CSV_SQL),
    ("intersections_extract", tm.intersections_extract, tm.INTERSECTIONS_EXTRACT_SQL),
    ("geocode_intersections", tm.geocode_intersections, tm.GEOCODE_INTERSECTIONS_SQL),
    ("export_keyed_coordinates", tm.export_keyed_coordinates, tm.EXPORT_KEYED_COORDINATES_SQL),
    ("heat_points", tm.heat_points, tm.HEAT_POINTS_SQL),
    ("heat_density", tm.heat_density, tm.HEAT_DENSITY_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_traffic_queries_match_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), sql, sf_dir)


def test_slot_names_and_end_times():
    names = hourly_slot_names()
    assert names[0] == "_12_00_1_00am" and names[11] == "_11_00_12_00pm" and names[-1] == "_11_00_12_00am"
    assert [slot_end(n)[0] for n in names] == [*range(1, 24), 0]


def test_street_key_examples(spark):
    df = spark.createDataFrame(
        [("West 42nd Street",), ("Northern Blvd",), ("3rd Place",), ("5STREET",), ("  w 1ST  st ",)], "n string"
    )
    got = [r.k for r in df.select(street_key(F.col("n")).alias("k")).collect()]
    assert got == ["W 42 ST", "NERN BLVD", "3 PL", "5", "W 1  ST"]
    again = df.select(street_key(street_key(F.col("n"))).alias("k")).collect()
    assert [r.k for r in again] == got


def test_traffic_load_matches_unpivot_and_is_idempotent(spark, sf_dir):
    first = tc.traffic_load(spark, sf_dir)
    cols = ["segment_id", "road", "fromroad", "toroad", "direction", "datetime", "volume"]
    assert_same_rows(first.select(*cols), tc.TRAFFIC_LOAD_SQL, sf_dir)
    keys = first.select("segment_key", "segment_id", "road", "fromroad", "toroad", "direction").distinct()
    assert keys.count() == keys.select("segment_key").distinct().count()
    again = tc.traffic_load(spark, sf_dir)
    assert again.count() == first.count()


def test_segments_upsert_keeps_ids_and_adds_nothing_twice(spark, sf_dir):
    merged = tc.segments_upsert(spark, sf_dir)
    n = merged.count()
    assert n == merged.select(*tc.SEGMENT_KEY).distinct().count()
    ids = sorted(r.segment_key for r in merged.collect())
    assert ids == list(range(1, n + 1))
    from citylens.operators.keys import upsert_keys

    base = merged.drop("is_new")
    wide = tc.counts_wide(spark, sf_dir)
    again = upsert_keys(base, tc.segment_keys(wide), tc.SEGMENT_KEY, "segment_key", flag_col="is_new")
    assert again.where("is_new").count() == 0


def test_keyed_coordinates_lines(spark, sf_dir):
    lines = tm.export_keyed_coordinates(spark, sf_dir)
    want = tm.geocoded(spark, sf_dir).count()
    assert lines.count() == want
    sample = lines.where(F.col("line").endswith("[]")).limit(1).collect() + lines.where(
        ~F.col("line").endswith("[]")
    ).limit(1).collect()
    for r in sample:
        assert r.line.startswith("'") and "': [" in r.line


def test_quantiles_within_rank_error(spark, sf_dir):
    got = {r.street_key: r for r in tc.road_volume_quantiles_approx(spark, sf_dir).collect()}
    long = tc.unpivot_slots(tc.counts_wide(spark, sf_dir), [street_key(F.col("road")).alias("k")])
    vals = long.select("k", F.col("cell").try_cast("double").alias("v")).where("v IS NOT NULL")
    exact = {}
    for r in vals.groupBy("k").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect():
        exact[r.k] = r.vs
    assert set(got) == set(exact)
    import math

    for k, vs in exact.items():
        n = len(vs)
        tol = max(1, math.ceil(0.01 * n))
        assert got[k].n == n
        for p, v in ((0.5, got[k].p50), (0.95, got[k].p95)):
            target = math.ceil(p * n)
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            assert lo - tol <= target <= hi + tol


def test_csv_load_keeps_names_exactly(spark, tmp_path):
    # Made-up street names with every kind of mark that text files must quote.
    names = [' A  "B", C ', "back\\slash\\", "two\nlines", "carriage\r\nreturn", "Été", "", "\\\"", "plain"]
    rows = [(str(i), "7", n, "x", "y", "NB", "03/05/2026", "12", None if i else "-") for i, n in enumerate(names)]
    columns = [*COUNT_ID_COLUMNS, "11:00-12:00 PM", "11:00-12:00 AM"]
    folder = str(tmp_path / "files")
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    (tmp_path / "files").mkdir()
    for part in (0, 1):
        lines = [columns, *rows[part::2]]
        text = "".join(",".join(map(quoted, line)) + "\n" for line in lines)
        (tmp_path / "files" / f"{part}.csv").write_bytes(text.encode())
    loaded = tc.load_counts_csv(spark, folder, str(tmp_path / "store")).collect()
    assert sorted((r.road, f"{r.datetime:%d %H}", r.volume) for r in loaded if r.volume) == sorted((n, "05 12", 12.0) for n in names)
    assert len(loaded) == 2 * len(names) and {r.datetime.hour for r in loaded} == {0, 12}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_listed_corners_are_located(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = tm.intersections_extract(spark, data_dir).select(F.concat("road", F.lit(","), "crossroad").alias("line"))
    # Lines made up for the test; a repeated one counts once.
    malformed = spark.createDataFrame([("no comma",), ("A,B,C",), ("",)], "line string")
    lines = write_lines(pairs.union(pairs.limit(5)).union(malformed), str(tmp_path / "pairs"))
    located = tm.geocode_listed(spark, lines, read_table(spark, data_dir, "geocode_responses"))
    assert_same_rows(located, tm.GEOCODE_LISTED_SQL, data_dir)
    assert {r.source for r in located.select("source").distinct().collect()} >= {"own", "other"}


def test_hour_profile_fans_out_into_hours_after_the_last_shuffle(spark, small_dir):
    plan = tc.segment_hour_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("Exchange") and plan.count("Generate inline") == 1
