"""Geotagged posts: deduplicate the feed, quarantine bad locations, place posts in zones,
and extract per-user trajectories.

The feed delivers some posts twice, and one automated account posts about a tenth of
all rows.  Everything per post is keyed by ``ping_id`` (nearly unique, so no skew);
everything per user uses map-side combinable aggregates (``count``, ``min`` of a
struct) before any shuffle on ``user_id``, and joins back on ``user_id`` rely on
adaptive execution to split the heavy user's partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.functions.geometry import ring_bounds, strictly_inside
from citylens.operators.keys import assign_dense_ids
from citylens.operators.relational import first_per_key
from citylens.sources.sinks import write_lines, write_parquet
from citylens.sources.tables import read_table
from citylens.workspace import join_path, new_run_folder, shared_root

POST_COLUMNS = ["ping_id", "user_id", "time", "received", "lon", "lat", "text", "source"]
MIN_GRID_CELL = 0.01
GRID_CELL_BUDGET = 100_000


def raw_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pings")


def has_point(loc: Column) -> Column:
    return loc.isNotNull() & loc["coordinates"].isNotNull() & (F.size(loc["coordinates"]) >= 2)


def split_point(df: DataFrame) -> DataFrame:
    """Replace ``loc`` by ``lon`` and ``lat`` (both null unless there are 2+ numbers)."""
    ok = has_point(F.col("loc"))
    return df.withColumn("lon", F.when(ok, F.get(F.col("loc.coordinates"), 0))).withColumn(
        "lat", F.when(ok, F.get(F.col("loc.coordinates"), 1))
    ).drop("loc")


def dedupe_posts(pings: DataFrame) -> DataFrame:
    """One row per post: its earliest delivery, with the point split out.

    Two numbers take less room in the shuffle and its sorts than the nested point.
    """
    payload = ["user_id", "time", "lon", "lat", "text", "source"]
    return first_per_key(split_point(pings), ["ping_id"], ["received"], payload).select(*POST_COLUMNS)


def earliest_points(points: DataFrame) -> DataFrame:
    """Each post's earliest delivery of rows whose point is already split out.

    The other columns are taken as one struct, so ``received`` is shuffled once per post,
    not once per column.
    """
    payload = [c for c in points.columns if c not in ("ping_id", "received")]
    first = F.min_by(F.struct(*payload), "received").alias("_first")
    return points.groupBy("ping_id").agg(F.min("received").alias("received"), first).select("ping_id", "received", "_first.*")


def dedupe_points(pings: DataFrame, *more: str) -> DataFrame:
    """(ping_id, user_id, time, received, lon, lat) of each post's earliest delivery, and ``more``.

    The lean form of :func:`dedupe_posts` for jobs that need no text: the point is split
    out before the shuffle, repeats are dropped in a map-side partial step first, and the
    post text is never read.
    """
    points = split_point(pings.select("ping_id", "user_id", "time", "received", "loc", *more))
    return earliest_points(points).select("ping_id", "user_id", "time", "received", "lon", "lat", *more)


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_posts(raw_pings(spark, data_dir))


def located_posts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Deduplicated posts whose earliest delivery has a point."""
    return dedupe_points(raw_pings(spark, data_dir), *more).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def pings_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivered feed; writes the clean table and returns it."""
    path = write_parquet(posts(spark, data_dir), join_path(new_run_folder(spark, "pings_dedupe"), "posts"))
    return spark.read.parquet(path).select(*POST_COLUMNS)


def bad_locations(pings: DataFrame) -> DataFrame:
    """Delivered rows (repeats kept) whose location cannot give a point, with a reason."""
    loc = F.col("loc")
    reason = F.when(loc.isNull(), F.lit("no_loc")).when(~has_point(loc), F.lit("short_coords"))
    return pings.select("ping_id", "received", reason.alias("reason")).where(F.col("reason").isNotNull())


def pings_bad_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows without a usable point; writes them apart and returns them."""
    path = write_parquet(
        bad_locations(raw_pings(spark, data_dir)), join_path(new_run_folder(spark, "pings_bad_locations"), "quarantine")
    )
    return spark.read.parquet(path)


# ---------------------------------------------------------------- zones


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def grid_cell_size(zones_df: DataFrame, budget: int = GRID_CELL_BUDGET, minimum: float = MIN_GRID_CELL) -> float:
    """A grid cell size keeping the zones' bounding boxes to about ``budget`` cells.

    Reads one aggregate row (the zones' total bounding-box area), never zone rows.
    """
    b = ring_bounds(F.col("ring"))
    area = zones_df.agg(
        F.sum((b["max_lon"] - b["min_lon"] + minimum) * (b["max_lat"] - b["min_lat"] + minimum)).alias("a")
    ).first()["a"]
    if not area:
        return minimum
    return max(minimum, math.sqrt(area / budget))


def _cell_index(c: Column, size: float) -> Column:
    ok = c.isNotNull() & ~F.isnan(c)
    return F.when(ok, F.floor(c / F.lit(size))).cast("long")


def zone_boxes(zones_df: DataFrame) -> DataFrame:
    """One row per usable zone: id, ring and bounding box."""
    b = ring_bounds(F.col("ring"))
    return zones_df.select("zone_id", "ring", *[v.alias(k) for k, v in b.items()]).where(F.size("ring") >= 3)


def zone_cells(boxes: DataFrame, size: float) -> DataFrame:
    """(zone_id, cx, cy) for every grid cell touched by a zone's bounding box.

    Only ids and cell numbers, so its size is bounded by the cell budget however many
    vertices the rings have.
    """
    return boxes.select(
        "zone_id",
        F.explode(F.sequence(F.floor(F.col("min_lon") / size), F.floor(F.col("max_lon") / size))).alias("cx"),
        "min_lat",
        "max_lat",
    ).select("zone_id", "cx", F.explode(F.sequence(F.floor(F.col("min_lat") / size), F.floor(F.col("max_lat") / size))).alias("cy"))


def points_in_zones(points: DataFrame, zones_df: DataFrame, size: float | None = None) -> DataFrame:
    """Pairs (point row, zone_id) with the point strictly inside the zone's ring.

    A grid join instead of testing every point against every zone: each point falls in
    one cell; each zone is listed under the cells its bounding box touches; an
    equi-join on the cell finds candidates, a join on ``zone_id`` brings the ring, and
    the exact even-odd test decides.  The cell index is bounded by
    :func:`grid_cell_size` and the ring table by the number of zones, so both are small
    build sides (Spark broadcasts them when under its size threshold and shuffles
    otherwise) and the points are not shuffled.
    """
    size = size or grid_cell_size(zones_df)
    boxes = zone_boxes(zones_df)
    cells = zone_cells(boxes, size)
    pts = points.withColumn("cx", _cell_index(F.col("lon"), size)).withColumn("cy", _cell_index(F.col("lat"), size))
    cand = pts.join(cells, ["cx", "cy"]).join(boxes, "zone_id")
    in_box = (
        (F.col("lon") > F.col("min_lon"))
        & (F.col("lon") < F.col("max_lon"))
        & (F.col("lat") > F.col("min_lat"))
        & (F.col("lat") < F.col("max_lat"))
    )
    inside = cand.where(in_box & strictly_inside(F.col("lon"), F.col("lat"), F.col("ring")))
    return inside.drop("cx", "cy", "ring", "min_lon", "max_lon", "min_lat", "max_lat")


def posts_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return points_in_zones(located_posts(spark, data_dir), zones(spark, data_dir))


def pings_within_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post and zone with the post strictly inside the zone."""
    return posts_in_zones(spark, data_dir).select("ping_id", "zone_id", "user_id", "time")


def zone_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct posters inside each zone; zones with nothing inside show 0."""
    inside = posts_in_zones(spark, data_dir)
    per_zone = inside.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("user_id").alias("users")
    )
    return (
        zones(spark, data_dir)
        .select("zone_id")
        .join(per_zone, "zone_id", "left")
        .select("zone_id", F.coalesce("pings", F.lit(0)).alias("pings"), F.coalesce("users", F.lit(0)).alias("users"))
    )


def zone_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per zone and day of posting: exact post count and HyperLogLog++ poster estimate.

    The estimate keeps a fixed-size sketch per group, merged across partitions, so a
    busy zone costs no more memory than a quiet one; ``rsd`` is its relative error.
    """
    inside = posts_in_zones(spark, data_dir)
    return inside.groupBy("zone_id", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("pings"), F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def dwell_sessions(located: DataFrame, zones_df: DataFrame, max_gap: str = "1 hour") -> DataFrame:
    """Runs of a user's successive posts inside one zone, none more than ``max_gap`` after the last.

    Posts are put in order by user and day, so that a busy account is spread over many
    tasks.  Only sessions that hold a day's first or last post, and that within ``max_gap``
    of midnight, can go on across it; those, at most two per zone and day, are joined in a
    second step.  Both steps read the sessions of single days from a table written once.
    ``max_gap`` is at most a day.
    """
    spark = located.sparkSession
    gap = F.expr(f"INTERVAL {max_gap}")
    # Posts alike in all three lie in the same zones, so their order makes no difference.
    day = Window.partitionBy("user_id", "day").orderBy("time", "lon", "lat")
    placed = located.select("user_id", "time", "lon", "lat", F.to_date("time").alias("day")).select(
        "*", F.row_number().over(day).alias("n"), F.lead("time").over(day).isNull().alias("is_last")
    )
    inside = points_in_zones(placed, zones_df)
    zone_day = Window.partitionBy("user_id", "zone_id", "day").orderBy("n")
    goes_on = (F.lag("n").over(zone_day) == F.col("n") - 1) & (F.col("time") <= F.lag("time").over(zone_day) + gap)
    sessions = (
        inside.withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(zone_day))
        .groupBy("user_id", "zone_id", "day", "run")
        .agg(
            F.min("time").alias("entry_time"), F.max("time").alias("exit_time"), F.count("*").alias("posts"),
            (F.min("n") == 1).alias("opens_day"), F.max("is_last").alias("closes_day"),
        )
    )
    reaches_back = F.col("opens_day") & (F.to_date(F.col("entry_time") - gap) < F.col("day"))
    reaches_on = F.col("closes_day") & (F.to_date(F.col("exit_time") + gap) > F.col("day"))
    # A session without times reaches nowhere.
    flags = {"reaches_back": F.coalesce(reaches_back, F.lit(False)), "reaches_on": F.coalesce(reaches_on, F.lit(False))}
    written = write_parquet(
        sessions.withColumns(flags).drop("opens_day", "closes_day"), join_path(new_run_folder(spark, "dwell_sessions"), "within_day")
    )
    within_day = spark.read.parquet(written)
    columns = ["user_id", "zone_id", "entry_time", "exit_time", "posts"]
    at_edge = F.col("reaches_back") | F.col("reaches_on")
    days = Window.partitionBy("user_id", "zone_id").orderBy("day", "run")
    carried = F.col("reaches_back") & F.lag("reaches_on").over(days) & (F.col("entry_time") <= F.lag("exit_time").over(days) + gap)
    across = (
        within_day.where(at_edge)
        .withColumn("starts", F.when(carried, 0).otherwise(1))
        .withColumn("session", F.sum("starts").over(days))
        .groupBy("user_id", "zone_id", "session")
        .agg(F.min("entry_time").alias("entry_time"), F.max("exit_time").alias("exit_time"), F.sum("posts").alias("posts"))
    )
    return within_day.where(~at_edge).select(*columns).unionByName(across.select(*columns))


def zone_dwell_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users stay in each zone: entry, exit and number of posts of every session."""
    return dwell_sessions(located_posts(spark, data_dir), zones(spark, data_dir))


# ---------------------------------------------------------------- users and trajectories


def moving_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with 2+ located posts not all at one place: post and distinct place counts.

    Two combinable aggregations: per (user, place), then per user.  The heavy account's
    posts spread over its places before they meet in one group.
    """
    per_place = located_posts(spark, data_dir).groupBy("user_id", "lon", "lat").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_place.groupBy("user_id").agg(F.sum("_n").alias("points"), F.count(F.lit(1)).alias("places"))
    return per_user.where((F.col("points") >= 2) & (F.col("places") >= 2)).select(
        "user_id", F.col("points").cast("long"), F.col("places").cast("long")
    )


def inside_area(zones_df: DataFrame, zone_ids: list[int]) -> Column:
    """Whether a post lies in at least one of the zones; without zones, every post does.

    The rings of the named zones become literals, so posts are tested without a join.
    A zone that doesn't exist holds no posts.
    """
    if not zone_ids:
        return F.lit(True)
    inside = F.lit(False)
    for row in zones_df.where(F.col("zone_id").isin(zone_ids)).select("ring").collect():
        corners = [F.struct(F.lit(v["lon"]).cast("double").alias("lon"), F.lit(v["lat"]).cast("double").alias("lat")) for v in row["ring"] or []]
        if corners:
            inside = inside | strictly_inside(F.col("lon"), F.col("lat"), F.array(*corners))
    return inside


def leading_inside_runs(located: DataFrame, inside: Column) -> DataFrame:
    """Each user's posts before the first one outside, in (time, lon, lat) order.

    The cut point is ``min(struct(time, lon, lat))`` over a user's outside posts, a
    map-side combinable aggregate; inside posts ordered before it are kept.  A user
    whose first post is outside keeps nothing.  No window sorts a user's whole history.
    """
    order = F.struct("time", "lon", "lat")
    flagged = located.withColumn("_inside", inside)
    cuts = flagged.where(~F.col("_inside")).groupBy("user_id").agg(F.min(order).alias("_cut"))
    kept = flagged.where(F.col("_inside")).join(cuts, "user_id", "left")
    return kept.where(F.col("_cut").isNull() | (order < F.col("_cut"))).drop("_inside", "_cut")


def moving_runs(runs: DataFrame) -> DataFrame:
    """Users whose run has 2+ posts not all at one (lon, lat)."""
    place = F.struct("lon", "lat")
    return (
        runs.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_lo"), F.max(place).alias("_hi"))
        .where((F.col("_n") >= 2) & (F.col("_lo") != F.col("_hi")))
        .select("user_id")
    )


def extract_trajectories(located: DataFrame, inside: Column) -> DataFrame:
    """(seq, time, lon, lat) of kept users' leading runs ``inside`` an area, users numbered by id."""
    shared_root(located.sparkSession)
    runs = leading_inside_runs(located, inside).select("user_id", "time", "lon", "lat").checkpoint()
    users = assign_dense_ids(moving_runs(runs), ["user_id"], id_col="seq")
    return runs.join(users, "user_id").select("seq", "time", "lon", "lat")


def trajectories(spark: SparkSession, data_dir: str, zone_id: int = 1) -> DataFrame:
    return extract_trajectories(located_posts(spark, data_dir), inside_area(zones(spark, data_dir), [zone_id]))


def trajectories_filtered(spark: SparkSession, data_dir: str, zone_ids: tuple[int, ...] = (1, 3, 4),
                          keep: str = "source IN ('android', 'iphone')") -> DataFrame:
    """Anonymous trajectories within several zones, of the posts that pass the ``keep`` condition.

    Other posts neither count nor cut a trajectory.  ``keep`` may name ping_id, user_id,
    time, lon, lat and source.  The rows are also written as text lines
    ``seq,time,lon,lat`` with five decimals, for tools that read plain files.
    """
    folder = new_run_folder(spark, "trajectories_filtered")
    chosen = located_posts(spark, data_dir, "source").where(keep)
    found = extract_trajectories(chosen, inside_area(zones(spark, data_dir), list(zone_ids)))
    rows = spark.read.parquet(write_parquet(found, join_path(folder, "trajectories")))
    write_lines(rows.select(F.format_string("%d,%s,%.5f,%.5f", "seq", F.col("time").cast("string"), "lon", "lat").alias("line")), join_path(folder, "lines"))
    return rows


def trajectory_extract(spark: SparkSession, data_dir: str, zone_id: int = 1) -> DataFrame:
    """Anonymous trajectories inside one zone; written as a folder and read back."""
    path = write_parquet(trajectories(spark, data_dir, zone_id), join_path(new_run_folder(spark, "trajectory_extract"), "trajectories"))
    return spark.read.parquet(path)


def sample_entities(rows: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """All rows of ``min(n, keys)`` keys chosen by a seeded hash order; ``n = 0`` keeps all.

    The choice is a top-n of distinct keys by ``xxhash64(seed, key)``: the same seed
    and input always choose the same keys, and only n keys reach the final task.
    """
    if n == 0:
        return rows
    keys = rows.select(key).distinct()
    chosen = keys.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)
    return rows.join(chosen, key, "left_semi")


def sample_trajectory_users(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7, zone_id: int = 1) -> DataFrame:
    """A seeded sample of ``n`` trajectory users with all their rows."""
    return sample_entities(trajectories(spark, data_dir, zone_id), "seq", n, seed)


# ---------------------------------------------------------------- reference SQL (DuckDB)

POSTS_SQL = """
SELECT ping_id, user_id, time, received,
       CASE WHEN loc IS NOT NULL AND len(loc.coordinates) >= 2 THEN loc.coordinates[1] END AS lon,
       CASE WHEN loc IS NOT NULL AND len(loc.coordinates) >= 2 THEN loc.coordinates[2] END AS lat,
       text, source
FROM (SELECT *, row_number() OVER (PARTITION BY ping_id ORDER BY received) AS rn FROM pings) WHERE rn = 1
"""

PINGS_BAD_LOCATIONS_SQL = """
SELECT ping_id, received, CASE WHEN loc IS NULL THEN 'no_loc' ELSE 'short_coords' END AS reason
FROM pings WHERE loc IS NULL OR loc.coordinates IS NULL OR len(loc.coordinates) < 2
"""

_EDGES_SQL = """
SELECT zone_id, i, ring[i].lon AS ax, ring[i].lat AS ay,
       ring[(i % len(ring)) + 1].lon AS bx, ring[(i % len(ring)) + 1].lat AS by
FROM zones, range(1, len(ring) + 1) AS t(i) WHERE len(ring) >= 3
"""

INSIDE_SQL = f"""
WITH p AS ({POSTS_SQL}), e AS ({_EDGES_SQL})
SELECT p.ping_id, e.zone_id, p.user_id, p.time, p.lon, p.lat
FROM p JOIN e ON true
WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL
GROUP BY p.ping_id, e.zone_id, p.user_id, p.time, p.lon, p.lat
HAVING sum(CASE WHEN ((e.ay > p.lat) <> (e.by > p.lat))
                 AND p.lon < (e.bx - e.ax) * (p.lat - e.ay) / (e.by - e.ay) + e.ax THEN 1 ELSE 0 END) % 2 = 1
   AND NOT bool_or((e.bx - e.ax) * (p.lat - e.ay) - (e.by - e.ay) * (p.lon - e.ax) = 0
                   AND p.lon BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                   AND p.lat BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))
"""

PINGS_WITHIN_ZONES_SQL = f"SELECT ping_id, zone_id, user_id, time FROM ({INSIDE_SQL})"

ZONE_USER_COUNTS_SQL = f"""
SELECT z.zone_id, count(i.ping_id) AS pings, count(DISTINCT i.user_id) AS users
FROM zones z LEFT JOIN ({INSIDE_SQL}) i ON i.zone_id = z.zone_id GROUP BY z.zone_id
"""

ZONE_DAILY_EXACT_SQL = f"""
SELECT zone_id, CAST(time AS DATE) AS day, count(*) AS pings, CAST(count(DISTINCT user_id) AS DOUBLE) AS users
FROM ({INSIDE_SQL}) GROUP BY 1, 2
"""

MOVING_USERS_SQL = f"""
SELECT user_id, count(*) AS points, count(DISTINCT (lon, lat)) AS places
FROM ({POSTS_SQL}) WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2 AND count(DISTINCT (lon, lat)) >= 2
"""


def _trajectories_sql(zone_ids: str, keep: str) -> str:
    return f"""
WITH p AS ({POSTS_SQL}),
flag AS (
  SELECT p.*, coalesce(i.zone_id IS NOT NULL, false) AS inside
  FROM p LEFT JOIN (SELECT DISTINCT ping_id, 1 AS zone_id FROM ({INSIDE_SQL}) WHERE zone_id IN ({zone_ids})) i ON i.ping_id = p.ping_id
  WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND {keep}),
ordered AS (
  SELECT *, bool_and(inside) OVER (PARTITION BY user_id ORDER BY time, lon, lat
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS keep
  FROM flag),
runs AS (SELECT * FROM ordered WHERE keep),
users AS (SELECT user_id FROM runs GROUP BY user_id HAVING count(*) >= 2 AND count(DISTINCT (lon, lat)) >= 2),
numbered AS (SELECT user_id, row_number() OVER (ORDER BY user_id) AS seq FROM users)
SELECT CAST(n.seq AS BIGINT) AS seq, r.time, r.lon, r.lat FROM runs r JOIN numbered n ON n.user_id = r.user_id
"""


TRAJECTORY_EXTRACT_SQL = _trajectories_sql("1", "true")
TRAJECTORIES_FILTERED_SQL = _trajectories_sql("1, 3, 4", "source IN ('android', 'iphone')")

ZONE_HOURLY_SQL = f"""
SELECT zone_id, date_trunc('hour', time) AS hour, count(DISTINCT ping_id) AS pings, count(DISTINCT user_id) AS users
FROM ({INSIDE_SQL}) GROUP BY 1, 2
"""

ZONE_DWELL_SESSIONS_SQL = f"""
WITH ordered AS (
  SELECT ping_id, row_number() OVER (PARTITION BY user_id ORDER BY time, lon, lat, ping_id) AS n
  FROM ({POSTS_SQL}) WHERE lon IS NOT NULL AND lat IS NOT NULL),
placed AS (
  SELECT i.user_id, i.zone_id, i.time, o.n, lag(o.n) OVER w AS last_n, lag(i.time) OVER w AS last_time
  FROM ({INSIDE_SQL}) i JOIN ordered o USING (ping_id)
  WINDOW w AS (PARTITION BY i.user_id, i.zone_id ORDER BY o.n)),
numbered AS (
  SELECT *, sum(CASE WHEN n = last_n + 1 AND time <= last_time + INTERVAL 1 HOUR THEN 0 ELSE 1 END)
            OVER (PARTITION BY user_id, zone_id ORDER BY n) AS session
  FROM placed)
SELECT user_id, zone_id, min(time) AS entry_time, max(time) AS exit_time, count(*) AS posts
FROM numbered GROUP BY user_id, zone_id, session
"""
