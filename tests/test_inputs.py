"""Small cases with written-out results for number text, changed inputs and far-off zones."""

from pyspark.sql import functions as F

from citylens.functions.slots import cell_double
from citylens.functions.text import double_text
from citylens.plans.pings.posts import points_in_zones
from citylens.plans.traffic.counts import traffic_load
from citylens.sources.schemas import COUNTS_WIDE


def test_only_numbers_count(spark):
    cells = {"12": 12.0, " 7.5 ": 7.5, "1e3": 1000.0, "12d": None, "NaN": None, "Infinity": None, "-": None, "": None, None: None}
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert [r[0] for r in df.select(cell_double("cell")).collect()] == list(cells.values())


def test_numbers_are_written_without_exponents(spark):
    texts = {0.0002: "0.0002", 12345678.0: "12345678.0", -74.00597: "-74.00597", 42.0: "42.0", 0.0: "0.0"}
    df = spark.createDataFrame([(x,) for x in texts], "x double")
    assert [r[0] for r in df.select(double_text("x")).collect()] == list(texts.values())


def test_points_far_from_the_origin_are_found(spark):
    ring = [(2e6, 2e6), (2e6 + 10, 2e6), (2e6 + 10, 2e6 + 10), (2e6, 2e6 + 10)]
    zones = spark.createDataFrame([(1, "far", ring)], "zone_id long, name string, ring array<struct<lon double, lat double>>")
    points = spark.createDataFrame([(2e6 + 5, 2e6 + 5), (float("inf"), 5.0), (5.0, 5.0)], "lon double, lat double")
    assert [(r.lon, r.zone_id) for r in points_in_zones(points, zones).collect()] == [(2e6 + 5, 1)]


def test_changed_counts_are_loaded_anew(spark, tmp_path, small_dir):
    rows = spark.read.schema(COUNTS_WIDE).parquet(f"{small_dir}/counts_wide.parquet").dropDuplicates(["id"]).orderBy("id")
    target = str(tmp_path / "counts_wide.parquet")
    for n in (10, 50, 50):
        rows.limit(n).coalesce(1).write.mode("overwrite").parquet(target)
        loaded = traffic_load(spark, str(tmp_path))
        assert loaded.count() == 24 * n
    assert traffic_load(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 24 * 50
