import pytest
from pyspark.sql import functions as F

from citylens.functions.slots import parse_count_date, slot_columns
from citylens.functions.streets import street_key
from citylens.plans.traffic import counts
from citylens.plans.traffic.counts import counts_wide
from citylens.plans.traffic.forecast import FIRST_DAY, forecast, numeric_cells, volume_forecast

SEGMENT = ["segment_id", "road", "fromroad", "toroad", "direction"]


def halves(spark, data_dir):
    wide = counts_wide(spark, data_dir).dropDuplicates(["id"])
    day = parse_count_date("date")
    return wide.where(day < F.lit(FIRST_DAY)), wide.where(day >= F.lit(FIRST_DAY))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_error_is_less_than_half_of_slot_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    earlier, later = halves(spark, data_dir)
    got = volume_forecast(spark, data_dir).cache()
    cells = numeric_cells(later)
    assert got.count() == cells.count() == got.select("id", "slot").distinct().count()
    assert got.where("NOT (predicted >= 0 AND predicted < 1e9)").isEmpty()
    seen = numeric_cells(earlier)
    means = seen.groupBy("slot").agg(F.avg("v").alias("mean"))
    judged = got.join(cells.join(seen.select(SEGMENT).distinct(), SEGMENT, "left_semi"), ["id", "slot"]).join(means, "slot")
    model, plain = judged.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("mean") - F.col("actual")))).first()
    assert model <= 0.3 * plain


def test_later_counts_change_no_prediction(spark, small_dir):
    earlier, later = halves(spark, small_dir)
    changed = later.withColumns({c: F.when(F.col(c).isNotNull(), F.lit("77777")) for c in slot_columns(later.columns)})
    before, after = forecast(earlier, later), forecast(earlier, changed)
    pairs = before.join(after.withColumnRenamed("predicted", "again").drop("actual"), ["id", "slot"])
    assert pairs.count() == before.count() and pairs.where("predicted <> again").isEmpty()
    assert forecast(earlier.limit(0), later).where("predicted <> 0").isEmpty()
    assert forecast(earlier, later.limit(0)).isEmpty()


def test_rows_fan_out_into_hours_after_the_last_shuffle(spark, small_dir):
    plan = forecast(*halves(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("Exchange") and plan.count("Generate inline") == 1


def test_more_rows_give_more_tasks_not_larger_ones(spark, small_dir, monkeypatch):
    wide = counts_wide(spark, small_dir)
    monkeypatch.setattr(counts, "ROWS_PER_TASK", 10)
    rows = counts.whole_numbers(wide, ["date"])
    assert rows.rdd.getNumPartitions() >= wide.count() / 10
    assert rows.count() == wide.select("id").distinct().count()


def test_street_without_any_vehicles(spark, small_dir):
    earlier, later = halves(spark, small_dir)
    street = earlier.select(street_key("road")).first()[0]
    empty = {c: F.when(street_key("road") == street, F.lit("0")).otherwise(F.col(c)) for c in slot_columns(earlier.columns)}
    got = forecast(earlier.withColumns(empty), later)
    assert got.count() == numeric_cells(later).count() and got.where("predicted IS NULL OR isnan(predicted)").isEmpty()
