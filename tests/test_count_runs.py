from datetime import date

import pytest

from citylens.plans.traffic.counts import build_segments, counts_wide
from citylens.plans.traffic.runs import SEGMENT_COUNT_RUNS_SQL, hourly_counts, segment_count_runs, store_by_segment
from citylens.sources.schemas import COUNTS_WIDE, hourly_slot_names
from row_comparison import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_runs_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(segment_count_runs(spark, data_dir), SEGMENT_COUNT_RUNS_SQL, data_dir)


def test_joins_by_segment_do_not_shuffle_the_counts(spark, small_dir, tmp_path):
    wide = counts_wide(spark, small_dir)
    segments = build_segments(wide).cache()
    stored = store_by_segment(hourly_counts(wide), segments, str(tmp_path / "counts"), buckets=8)
    joined = stored.hint("merge").join(segments, "segment_key")
    assert joined.count() == stored.count() > 0
    plan = joined._jdf.queryExecution().executedPlan().toString()
    # The counts are the left side, so a shuffle of them would stand above their scan.
    assert "Bucketed: true" in plan and "Exchange" not in plan[: plan.index("FileScan parquet")]


def test_odd_count_rows_are_stored_or_left_out(spark, tmp_path):
    # Made-up rows: the first two are copies, and only the first four have a segment and a day.
    day, slots = "03/01/2026", hourly_slot_names()
    rows = [
        ("1", "7", "A ST", day, {0: "12", 1: "+3", 2: "", 3: "99999999999999999999"}), ("1", "7", "A ST", day, {0: "12", 1: "+3", 2: "", 3: "99999999999999999999"}),
        ("2", "7", "A ST", day, {0: "5"}), (None, " 7", "A ST", "03/02/2026", {23: "0"}),
        ("3", "x", "A ST", day, {0: "1"}), ("4", "7", None, day, {0: "1"}), ("5", "7", "A ST", "3/1/2026", {0: "1"}),
        ("6", "7", "A ST", "02/30/2026", {0: "1"}), ("7", None, "A ST", None, {}),
    ]
    known = [
        {"id": i, "segment_id": s, "road": r, "fromroad": "B ST", "toroad": "C ST", "direction": "NB", "date": d} | {slots[k]: v for k, v in cells.items()}
        for i, s, r, d, cells in rows
    ]
    wide = spark.createDataFrame([tuple(row.get(c) for c in COUNTS_WIDE.names) for row in known], COUNTS_WIDE)
    counts = hourly_counts(wide)
    assert counts.count() == 4  # a row for each that counts, not one for each of its hours
    stored = store_by_segment(counts, build_segments(wide), str(tmp_path / "counts"), buckets=2)
    assert stored.dtypes == [("segment_key", "bigint"), ("date", "date"), ("slot", "string"), ("vehicles", "bigint")]
    assert stored.count() == 3 * len(slots) and stored.select("segment_key").distinct().count() == 1
    found = stored.where("vehicles IS NOT NULL").select("date", "slot", "vehicles").collect()
    assert sorted(map(tuple, found)) == [(date(2026, 3, 1), slots[0], 5), (date(2026, 3, 1), slots[0], 12), (date(2026, 3, 2), slots[23], 0)]
