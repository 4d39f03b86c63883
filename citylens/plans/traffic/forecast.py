"""Forecast of hourly vehicles per segment, fitted on the counts of earlier days.

A count is modelled as a city-wide daily profile (by slot, and by weekday or weekend) times
the segment's own level, with a correction for slots in which the segment keeps departing
from that profile.  Levels and corrections are ratios of sums, so fitting is a few
aggregates, and both are drawn towards what is known more broadly where counts are few.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.slots import parse_count_date, slot_columns
from citylens.functions.streets import street_key
from citylens.plans.traffic.counts import SEGMENT_KEY, counts_wide, typed_segment_key, whole_numbers

#: Days of counts in one slot that the segment's level alone weighs as much as.
PRIOR_DAYS = 3
FIRST_DAY = date(2026, 3, 25)


def numeric_rows(wide: DataFrame, slots: list[str]) -> DataFrame:
    """One row per ``id``: segment key, ``street``, ``weekend`` and ``v``, the whole numbers of ``slots``."""
    weekend = F.weekday(parse_count_date("date")) >= 5
    keep = [*typed_segment_key(wide), street_key("road").alias("street"), weekend.alias("weekend")]
    return whole_numbers(wide, keep, slots).where("weekend IS NOT NULL")


def numeric_cells(wide: DataFrame) -> DataFrame:
    """One row per counted hour: ``id``, segment key, ``street``, ``weekend``, ``slot`` and whole-number ``v``."""
    slots = slot_columns(wide.columns)
    rows = numeric_rows(wide, slots)
    cells = F.arrays_zip(F.array(*[F.lit(s) for s in slots]).alias("slot"), F.col("v"))
    names = [c for c in rows.columns if c != "v"]
    return rows.select(*names, F.inline(cells)).toDF(*names, "slot", "v").where("v IS NOT NULL")


def daily_profile(cells: DataFrame, slots: list[str]) -> dict[bool, list[float]]:
    """The mean count city-wide by slot, on weekdays (False) and weekends (True), for every slot, counted before or not.

    A slot without counts on such days takes its mean over all days, then the mean of all slots.
    Only these few means pass through the driver.
    """
    sums = {(r["slot"], r["weekend"]): (r["v"], r["n"]) for r in cells.groupBy("slot", "weekend").agg(F.sum("v").alias("v"), F.count("*").alias("n")).collect()}

    def mean(fits) -> float | None:
        v, n = (sum(part) for part in zip((0, 0), *[s for key, s in sums.items() if fits(*key)]))
        return v / n if n else None

    def usual(slot: str, weekend: bool) -> float:
        means = (mean(lambda s, w: (s, w) == (slot, weekend)), mean(lambda s, w: s == slot), mean(lambda s, w: True))
        return next((m for m in means if m is not None), 0.0)

    return {weekend: [usual(slot, weekend) for slot in slots] for weekend in (False, True)}


def forecast(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``id, slot, actual, predicted`` for every whole-number cell of ``later``, learned from ``earlier`` alone.

    Both are wide count rows with the same slots; a repeated id counts once.  A segment without
    earlier counts takes the level of its street, and a new street that of the whole city.
    Predictions are never below 0; without earlier counts they are 0.

    Rows keep all their slots side by side and fan out into hours only at the end, so names are
    grouped and joined once a row instead of once an hour.
    """
    slots = slot_columns(earlier.columns)
    each = range(len(slots))
    profile = daily_profile(numeric_cells(earlier), slots)
    known = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in SEGMENT_KEY]
    cell = [F.get("v", F.lit(i)) for i in each]
    days = [F.count(c) for c in cell]
    weekend_days = [F.count(F.when(F.col("weekend"), c)) for c in cell]
    usual = [(days[i] - weekend_days[i]) * F.lit(profile[False][i]) + weekend_days[i] * F.lit(profile[True][i]) for i in each]
    by_segment = (
        numeric_rows(earlier, slots)
        .groupBy(*known, "street")
        .agg(
            F.array(*[F.coalesce(F.sum(c), F.lit(0)).cast("double") for c in cell]).alias("v"),
            F.array(*usual).alias("usual"),
            F.array(*days).alias("days"),
        )
        .checkpoint()
    )

    def total(values: str) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    streets = by_segment.groupBy("street").agg(F.try_divide(F.sum(total("v")), F.sum(total("usual"))).alias("street_level"))
    # The street's level weighs as much as one counted hour.
    usual_hour = F.try_divide(total("usual"), total("days"))
    level = F.try_divide(total("v") + usual_hour * F.col("street_level"), total("usual") + usual_hour)

    def shape(i: int) -> Column:
        expected = F.get("usual", F.lit(i)) * F.col("level")
        prior = F.try_divide(PRIOR_DAYS * expected, F.get("days", F.lit(i)))
        return F.coalesce(F.try_divide(F.get("v", F.lit(i)) + prior, expected + prior), F.lit(1.0))

    segments = by_segment.join(streets, "street").withColumn("level", level).where("level IS NOT NULL")
    segments = segments.select(*SEGMENT_KEY, F.array(*[F.col("level") * shape(i) for i in each]).alias("levels"))

    wanted = numeric_rows(later, slots).select("id", *known, "street", "weekend", "v")
    found = wanted.join(segments, SEGMENT_KEY, "left").join(streets, "street", "left")

    def prediction(i: int) -> Column:
        usual_then = F.when(F.col("weekend"), F.lit(profile[True][i])).otherwise(F.lit(profile[False][i]))
        return F.greatest(usual_then * F.coalesce(F.get("levels", F.lit(i)), "street_level", F.lit(1.0)), F.lit(0.0))

    hours = [F.struct(F.lit(s).alias("slot"), cell[i].alias("actual"), prediction(i).alias("predicted")) for i, s in enumerate(slots)]
    return found.select("id", F.inline(F.array(*hours))).where("actual IS NOT NULL")


def volume_forecast(spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY) -> DataFrame:
    """Predict the counts from ``first_day`` on from those of earlier days; a repeated source row counts once."""
    wide = counts_wide(spark, data_dir)
    day = parse_count_date("date")
    return forecast(wide.where(day < F.lit(first_day)), wide.where(day >= F.lit(first_day)))
