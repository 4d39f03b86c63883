"""Streaming jobs over the post feed: deduplication and per-zone hourly counts.

The feed is read as a stream of Parquet files in delivery order.  Both jobs are
``foreachBatch`` jobs whose state is the tables they write, so everything runs in the
JVM and survives lost executors:

* Deduplication keeps each post's earliest delivery within a micro-batch, then drops
  posts already written.  All copies of a post carry its posting time, so written posts
  lie under their posting day and only the days of the batch are looked at, however late
  a copy arrives.
* The hourly zone counts store every post under its posting day and recount the days a
  micro-batch touched from each post's earliest delivery of all batches.

Each micro-batch writes its own folder, overwritten if the batch is replayed, and
progress lives in the query's checkpoint folder, so a stopped query resumes without
loss or duplicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.slots import hour_start
from citylens.plans.pings.posts import POST_COLUMNS, dedupe_points, dedupe_posts, earliest_points, points_in_zones, zones
from citylens.sources.schemas import PINGS
from citylens.sources.tables import files_key, stream_path, table_path
from citylens.workspace import join_path, job_folder

DEDUPED_SCHEMA = (
    "ping_id long, user_id long, time timestamp_ntz, received timestamp_ntz, "
    "lon double, lat double, text string, source string"
)
_SINK_SCHEMA = DEDUPED_SCHEMA + ", batch long, day date"


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """The post feed as a stream of the Parquet files in the folder ``source``."""
    return spark.readStream.schema(PINGS).parquet(source)


def _table_state(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where ``job`` keeps its state for the post table's present files.

    A stopped run finds its state again; a changed table starts anew.
    """
    return join_path(job_folder(spark, job), files_key(spark, table_path(data_dir, "pings")))


def _read_sink(spark: SparkSession, sink: str) -> DataFrame | None:
    try:
        return spark.read.schema(_SINK_SCHEMA).parquet(sink)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def _of_days(posts: DataFrame, days_of: DataFrame) -> DataFrame:
    """The ``posts`` of the days in ``days_of``, named one by one so that other days aren't read."""
    days = [r["day"] for r in days_of.select("day").distinct().collect()]
    return posts.where(F.col("day").isin(days))


def _dedupe_writer(spark: SparkSession, sink: str):
    def save(posts: DataFrame, batch_id: int) -> None:
        posts.write.mode("overwrite").partitionBy("day").parquet(join_path(sink, f"batch={batch_id}"))

    def write(batch: DataFrame, batch_id: int) -> None:
        first = dedupe_posts(batch).withColumn("day", F.to_date("time"))
        written = _read_sink(spark, sink)
        if written is None:  # no earlier posts to look for, so these go straight to their folder
            save(first, batch_id)
            return
        first.persist()
        try:
            seen = _of_days(written, first).where(F.col("batch") != batch_id).select("ping_id")
            save(first.join(seen, "ping_id", "left_anti"), batch_id)
        finally:
            first.unpersist()

    return write


def run_dedupe(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Run the deduplicating stream over all files now in ``source``; returns the posts."""
    sink = join_path(out_root, "posts")
    query = (
        read_feed(spark, source)
        .writeStream.foreachBatch(_dedupe_writer(spark, sink))
        .option("checkpointLocation", join_path(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = _read_sink(spark, sink)
    if written is None:
        return spark.createDataFrame([], DEDUPED_SCHEMA)
    return written.select(*POST_COLUMNS)


def pings_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post feed as a restartable stream; returns the deduplicated posts."""
    return run_dedupe(spark, stream_path(data_dir, "pings"), _table_state(spark, data_dir, "pings_stream_dedupe"))


# ---------------------------------------------------------------- zone hourly counts


_POINTS_SCHEMA = (
    "ping_id long, user_id long, time timestamp_ntz, received timestamp_ntz, lon double, lat double, batch long, day date"
)
_HOURLY_SCHEMA = "zone_id long, hour timestamp_ntz, pings long, users long, batch long, day date"


def _hourly_updater(spark: SparkSession, zones_df: DataFrame, out_root: str):
    posts_dir = join_path(out_root, "posts")

    def update(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch writes its own folders; a replayed batch overwrites them.
        own = f"batch={batch_id}"
        target = join_path(posts_dir, own)
        dedupe_points(batch).withColumn("day", F.to_date("time")).write.mode("overwrite").partitionBy("day").parquet(target)
        stored = spark.read.schema(_POINTS_SCHEMA)
        new = stored.parquet(target)
        inside = points_in_zones(earliest_points(_of_days(stored.parquet(posts_dir), new)), zones_df)
        counts = inside.groupBy("zone_id", hour_start("time").alias("hour"), F.to_date("time").alias("day")).agg(
            F.count(F.lit(1)).alias("pings"), F.count_distinct("user_id").alias("users")
        )
        counts.write.mode("overwrite").partitionBy("day").parquet(join_path(out_root, "hourly", own))
        new.select("day").distinct().write.mode("overwrite").parquet(join_path(out_root, "recounted", own))

    return update


def run_zone_hourly(spark: SparkSession, source: str, zones_df: DataFrame, out_root: str) -> DataFrame:
    """Place streamed posts in zones and keep the hourly rows current.

    Every micro-batch stores its posts under the day they were posted, then recounts only
    the days it touched; the newest recount of a day holds, even if nothing of that day is
    left in a zone.  A post counts where its earliest delivery lies, so a copy in a later
    batch changes nothing, and a late post corrects its hour.
    """
    query = (
        read_feed(spark, source)
        .writeStream.foreachBatch(_hourly_updater(spark, zones_df, out_root))
        .option("checkpointLocation", join_path(out_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        recounted = spark.read.schema("day date, batch long").parquet(join_path(out_root, "recounted"))
        hourly = spark.read.schema(_HOURLY_SCHEMA).parquet(join_path(out_root, "hourly"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "zone_id long, hour timestamp_ntz, pings long, users long")
    newest = recounted.groupBy("day").agg(F.max("batch").alias("batch"))
    return hourly.join(newest, ["batch", "day"], "left_semi").select("zone_id", "hour", "pings", "users")


def zone_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and posters per zone and posting hour, kept current as the feed streams in."""
    state = _table_state(spark, data_dir, "zone_hourly_stream")
    return run_zone_hourly(spark, stream_path(data_dir, "pings"), zones(spark, data_dir), state)
