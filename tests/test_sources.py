import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citylens.functions.text import album_line, coordinate_text
from citylens.operators.relational import distinct_rows
from citylens.plans.traffic import maps as tm
from citylens.sources.schemas import COUNT_ID_COLUMNS
from citylens.sources.sinks import SnapshotStore, write_lines
from citylens.sources.tables import read_json_records, read_keyed_coordinates, read_pair_lines, read_wide_csv
from row_comparison import assert_same_rows


def test_wide_csv_round_trip_keeps_padding(spark, sf_dir):
    wide = tm.counts_wide(spark, sf_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "counts")
    wide.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    back = read_wide_csv(spark, path, COUNT_ID_COLUMNS)
    assert back.columns == wide.columns
    assert_same_rows(back, wide.collect())


def test_pair_lines_keep_padded_names(spark):
    folder = tempfile.mkdtemp(prefix="pairs-")
    # Made-up street pairs for the test.
    with open(os.path.join(folder, "pairs.csv"), "w") as fh:
        fh.write("W 1 ST,  Garquocavven 5th Ave\nWest 2nd Street ,3 AVE\n")
    rows = sorted(tuple(r) for r in read_pair_lines(spark, folder).drop("line").collect())
    assert rows == [("W 1 ST", "  Garquocavven 5th Ave"), ("West 2nd Street ", "3 AVE")]


def test_json_records_drop_exact_repeats(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "r.json"), "w") as fh:
        fh.write('{"a": 1, "b": "x"}\n{"a": 1, "b": "x"}\n{"a": 2, "b": null}\n')
    records = read_json_records(spark, folder, "a long, b string")
    assert distinct_rows(records, records.columns).count() == 2
    nulls = spark.createDataFrame([(None, "x"), ("x", None), ("x", None)], "a string, b string")
    assert sorted(map(str, distinct_rows(nulls, ["b"]).collect())) == ["Row(b='x')", "Row(b=None)"]


def test_keyed_coordinates_round_trip(spark, sf_dir):
    coords = tm.geocoded(spark, sf_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "lines")
    write_lines(tm.keyed_coordinate_lines(coords), path)
    assert_same_rows(read_keyed_coordinates(spark, path).drop("line"), coords.collect())


def test_display_formats(spark):
    df = spark.createDataFrame([(7, "Glass", 1999, "Assorted Performers", 0.015625)], "i long, t string, y int, a string, c double")
    row = df.select(album_line(F.col("i"), F.col("t"), F.col("y"), F.col("a")).alias("l"), coordinate_text(F.col("c")).alias("c")).first()
    assert row.l == "7 - Glass (1999) by Assorted Performers"
    assert row.c in ("0.01563", "0.01562")


def test_snapshot_store_publishes_together(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = SnapshotStore(spark, root)
    v1 = store.new_version()
    store.commit(v1, snapshots={"a": store.stage(v1, "a", spark.range(3))})
    v2 = store.new_version()
    store.stage(v2, "a", spark.range(10))  # staged but never committed
    assert store.read("a").count() == 3
    v3 = store.new_version()
    store.stage_append(v3, "facts", spark.range(2))
    store.commit(v3, appends=["facts"], load_key="first")
    v4 = store.new_version()
    store.stage_append(v4, "facts", spark.range(5))  # a load that stopped before its commit
    assert store.read("facts").count() == 2
    assert store.has_load("first") and not store.has_load("second")


def test_failed_check_leaves_the_old_snapshot(spark, tmp_path):
    def refuse(tables):
        raise ValueError("refused")

    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.publish({"t": spark.range(3)}, lambda tables: None)
    with pytest.raises(ValueError, match="refused"):
        store.publish({"t": spark.range(5)}, refuse)
    assert SnapshotStore(spark, store.root).read("t").count() == 3
