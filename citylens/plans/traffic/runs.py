"""Hourly counts stored by segment, and the runs of days on which each segment was counted.

Lookups and joins by segment are what the counts are used for most.  Stored in buckets of
the segment's key, the large table is never shuffled for them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.slots import parse_count_date, slot_columns
from citylens.plans.traffic.counts import SEGMENT_KEY, build_segments, counts_wide, typed_segment_key, unpivot_slots
from citylens.sources.schemas import hourly_slot_names
from citylens.sources.sinks import write_parquet
from citylens.workspace import join_path, new_run_folder


def hourly_counts(wide: DataFrame) -> DataFrame:
    """Segment natural key, date and the vehicles of every slot, side by side; null unless the cell is all digits.

    A row id counts once.  Rows without a real ``MM/dd/yyyy`` date or a whole station number are left out.
    """
    day = F.when(F.col("date").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), parse_count_date("date"))
    vehicles = [F.when(F.col(s).rlike(r"\A[0-9]+\z"), F.col(s).try_cast("bigint")).alias(s) for s in slot_columns(wide.columns)]
    once = wide.select("id", *typed_segment_key(wide), day.alias("date"), *vehicles).dropDuplicates(["id"])
    return once.where("date IS NOT NULL AND segment_id IS NOT NULL").drop("id")


def store_by_segment(counts: DataFrame, segments: DataFrame, folder: str, buckets: int | None = None) -> DataFrame:
    """Write ``counts`` by ``segment_key``, date and slot as a table in buckets of that key, and return it.

    Joins and aggregates by ``segment_key`` then need no shuffle of the table.  There are as
    many buckets as shuffle partitions unless given, each one sorted file.  Rows fan out into
    slots only where they are written.
    """
    spark = counts.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = counts.join(segments, SEGMENT_KEY).drop(*SEGMENT_KEY).repartition(buckets, "segment_key")
    hours = unpivot_slots(keyed, ["segment_key", "date"]).select("segment_key", "date", "slot", F.col("cell").alias("vehicles"))
    name = f"hourly_counts_{uuid.uuid4().hex[:12]}"
    hours.write.bucketBy(buckets, "segment_key").sortBy("segment_key", "date").option("path", folder).saveAsTable(name)
    return spark.table(name)


def count_runs(stored: DataFrame) -> DataFrame:
    """Longest series of successive dates per segment: ``segment_key, first_date, last_date, counted, missing, vehicles``.

    ``counted`` is the number of hours with at least one number, ``missing`` that of all others.
    """
    per_day = stored.groupBy("segment_key", "date").agg(
        F.count_distinct(F.when(F.col("vehicles").isNotNull(), F.col("slot"))).alias("counted"), F.sum("vehicles").alias("vehicles")
    )
    # Within a series, date and place in order grow alike.
    place = F.row_number().over(Window.partitionBy("segment_key").orderBy("date"))
    series = per_day.withColumn("start", F.date_sub("date", place))
    return series.groupBy("segment_key", "start").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("counted").alias("counted"),
        (len(hourly_slot_names()) * F.count("*") - F.sum("counted")).alias("missing"),
        F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles"),
    ).drop("start")


def segment_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each segment was counted, and how completely; the hourly counts are stored by segment."""
    folder = new_run_folder(spark, "segment_count_runs")
    wide = counts_wide(spark, data_dir)
    segments = spark.read.parquet(write_parquet(build_segments(wide), join_path(folder, "segments")))
    stored = store_by_segment(hourly_counts(wide), segments, join_path(folder, "counts"))
    return count_runs(stored).join(segments, "segment_key").select(*SEGMENT_KEY, "first_date", "last_date", "counted", "missing", "vehicles")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SLOTS = hourly_slot_names()

SEGMENT_COUNT_RUNS_SQL = f"""
WITH one AS (SELECT DISTINCT ON (id) * REPLACE ({", ".join(f"coalesce({s}, '') AS {s}" for s in _SLOTS)}) FROM counts_wide),
long AS (SELECT TRY_CAST(segment_id AS INTEGER) AS segment_id, road, fromroad, toroad, direction, slot,
                CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date,
                CASE WHEN regexp_full_match(cell, '[0-9]+') THEN TRY_CAST(cell AS BIGINT) END AS v
         FROM (UNPIVOT one ON {", ".join(_SLOTS)} INTO NAME slot VALUE cell)),
day AS (SELECT segment_id, road, fromroad, toroad, direction, date, count(DISTINCT CASE WHEN v IS NOT NULL THEN slot END) AS counted, sum(v) AS v
        FROM long WHERE date IS NOT NULL AND segment_id IS NOT NULL GROUP BY ALL),
run AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY segment_id, road, fromroad, toroad, direction ORDER BY date) AS INTEGER) AS start FROM day)
SELECT segment_id, road, fromroad, toroad, direction, min(date) AS first_date, max(date) AS last_date, CAST(sum(counted) AS BIGINT) AS counted,
       CAST(24 * count(*) - sum(counted) AS BIGINT) AS missing, CAST(coalesce(sum(v), 0) AS BIGINT) AS vehicles
FROM run GROUP BY segment_id, road, fromroad, toroad, direction, start
"""
