"""Hourly snapshots, intersections and their coordinates, and heat-map data.

The geocoder's answers are stored responses; attaching coordinates is a join of the
distinct intersections with the winning response per intersection, parsed with an
explicit JSON schema.  Snapshot jobs read only the slot columns that can match the
requested hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.streets import street_key, unordered_pair
from citylens.functions.text import double_text, trim_spaces
from citylens.operators.relational import first_per_key
from citylens.plans.traffic.counts import (
    LONG_COUNTS_WITH_NULLS_SQL,
    STREET_KEY_SQL_EXPR,
    cells_at,
    counts_wide,
)
from citylens.functions.slots import cell_double
from citylens.sources.schemas import GEOCODE_BODY
from citylens.sources.sinks import read_lines, write_lines, write_parquet
from citylens.sources.tables import read_pair_lines, read_table
from citylens.workspace import join_path, new_run_folder

SNAPSHOT_AT = datetime(2026, 3, 10, 8, 0, 0)
HEAT_CELL = 0.01


def _at(at: datetime | str) -> datetime:
    return at if isinstance(at, datetime) else datetime.fromisoformat(at)


def snapshot_triples(spark: SparkSession, data_dir: str, at: datetime | str) -> DataFrame:
    """Distinct untrimmed (road, fromroad, volume) of the facts at ``at``."""
    cells = cells_at(counts_wide(spark, data_dir), _at(at), ["road", "fromroad"])
    return cells.select("road", "fromroad", cell_double(F.col("cell")).alias("volume")).distinct()


def traffic_snapshot(spark: SparkSession, data_dir: str, at: datetime | str = SNAPSHOT_AT) -> DataFrame:
    """Volume per road and from-street at one hour; names trimmed after the distinct."""
    t = snapshot_triples(spark, data_dir, at)
    return t.select(trim_spaces("road").alias("road"), trim_spaces("fromroad").alias("fromroad"), "volume")


def snapshot_lines(snapshot: DataFrame) -> DataFrame:
    """``road,fromroad,volume`` lines: names unquoted, volume empty when null."""
    return snapshot.select(
        F.concat_ws(",", "road", "fromroad", F.coalesce(double_text("volume"), F.lit(""))).alias("line")
    )


def export_snapshot_csv(spark: SparkSession, data_dir: str, at: datetime | str = SNAPSHOT_AT) -> DataFrame:
    """Write the hourly snapshot as headerless comma-separated lines and read them back."""
    path = join_path(new_run_folder(spark, "export_snapshot_csv"), "snapshot")
    write_lines(snapshot_lines(traffic_snapshot(spark, data_dir, at)), path)
    return read_lines(spark, path)


# ---------------------------------------------------------------- intersections


def intersections(wide: DataFrame) -> DataFrame:
    """Distinct ordered (road, crossroad) pairs: each road with its from- and to-street.

    One scan emits both pairs per row, then one distinct.
    """
    pairs = F.array(
        F.struct(F.col("road"), F.col("fromroad").alias("crossroad")),
        F.struct(F.col("road"), F.col("toroad").alias("crossroad")),
    )
    return wide.select(F.inline(pairs)).distinct()


def intersections_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct intersections named by the count rows."""
    return intersections(counts_wide(spark, data_dir))


def winning_responses(responses: DataFrame) -> DataFrame:
    """Per asked (road, crossroad): the earliest fetched answer, ties by request id."""
    return first_per_key(responses, ["road", "crossroad"], ["fetched_at", "request_id"], ["response"])


def parse_location(response_col) -> tuple:
    body = F.from_json(response_col, GEOCODE_BODY)
    first = F.get(body["results"], 0)
    return first["geometry"]["location"]["lat"], first["geometry"]["location"]["lng"]


def geocode(intersections_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach coordinates to intersections; misses and unanswered ones keep NULLs."""
    won = winning_responses(responses)
    lat, lng = parse_location(F.col("response"))
    located = won.select("road", "crossroad", lat.alias("lat"), lng.alias("lon"))
    return intersections_df.join(located, ["road", "crossroad"], "left").select("road", "crossroad", "lat", "lon")


def geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode(intersections_extract(spark, data_dir), read_table(spark, data_dir, "geocode_responses"))


def geocode_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every distinct intersection, written as a table and read back."""
    path = join_path(new_run_folder(spark, "geocode_intersections"), "coordinates")
    write_parquet(geocoded(spark, data_dir), path)
    return spark.read.parquet(path)


def geocode_listed(spark: SparkSession, lines: str, responses: DataFrame) -> DataFrame:
    """Coordinates of the distinct ``road,crossroad`` lines in the files at ``lines``, and their ``source``.

    ``own``: the pair's own answer has coordinates.  ``other``: another spelling or order of
    the same two streets was located; the earliest such answer counts.  ``none``: the corner
    was never located; these pairs are also written as lines for the next geocoding run.
    Lines without exactly one comma are written apart.
    """
    folder = new_run_folder(spark, "geocode_pair_files")
    read = read_pair_lines(spark, lines).distinct().checkpoint()
    write_lines(read.where("road IS NULL").select("line"), join_path(folder, "set_aside"))
    a, b = unordered_pair(street_key("road"), street_key("crossroad"))
    lat, lon = parse_location(F.col("response"))
    answered = responses.select("*", lat.alias("lat"), lon.alias("lon"), a.alias("a"), b.alias("b")).where("lat IS NOT NULL AND lon IS NOT NULL")
    of_corner = first_per_key(answered, ["a", "b"], ["fetched_at", "request_id"], ["lat", "lon"])
    own = geocode(read.where("road IS NOT NULL").select("road", "crossroad"), responses).withColumn("a", a).withColumn("b", b)
    found = own.join(of_corner.select("a", "b", F.col("lat").alias("lat2"), F.col("lon").alias("lon2")), ["a", "b"], "left")
    has_own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    placed = found.select(
        "road",
        "crossroad",
        F.when(has_own, F.col("lat")).otherwise(F.col("lat2")).alias("lat"),
        F.when(has_own, F.col("lon")).otherwise(F.col("lon2")).alias("lon"),
        F.when(has_own, "own").when(F.col("lat2").isNotNull(), "other").otherwise("none").alias("source"),
    )
    result = spark.read.parquet(write_parquet(placed, join_path(folder, "coordinates")))
    write_lines(result.where("source = 'none'").select(F.concat_ws(",", "road", "crossroad")), join_path(folder, "to_geocode"))
    return result


def keyed_coordinate_lines(coords: DataFrame) -> DataFrame:
    """``'road,crossroad': [lat, lon]`` lines, ``[]`` without coordinates."""
    pair = F.concat(F.lit("["), double_text("lat"), F.lit(", "), double_text("lon"), F.lit("]"))
    value = F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("[]")).otherwise(pair)
    return coords.select(
        F.concat(F.lit("'"), F.col("road"), F.lit(","), F.col("crossroad"), F.lit("': "), value).alias("line")
    )


def export_keyed_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geocoded intersections as keyed text lines and read them back."""
    path = join_path(new_run_folder(spark, "export_keyed_coordinates"), "coordinates")
    write_lines(keyed_coordinate_lines(geocoded(spark, data_dir)), path)
    return read_lines(spark, path)


# ---------------------------------------------------------------- heat map


def heat_points(spark: SparkSession, data_dir: str, at: datetime | str = SNAPSHOT_AT) -> DataFrame:
    """Located snapshot rows at ``at``: intersection coordinates and volume as weight."""
    triples = snapshot_triples(spark, data_dir, at)
    coords = geocoded(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    joined = triples.join(
        coords, (triples["road"] == coords["road"]) & (triples["fromroad"] == coords["crossroad"])
    )
    return joined.select("lat", "lon", F.col("volume").alias("weight"))


def density(points: DataFrame, cell: float = HEAT_CELL) -> DataFrame:
    """Point count and summed weight per grid cell of ``cell`` degrees."""
    return points.groupBy(
        F.floor(F.col("lat") / F.lit(cell)).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") / F.lit(cell)).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("points"), F.sum("weight").alias("weight"))


def heat_density(spark: SparkSession, data_dir: str, at: datetime | str = SNAPSHOT_AT, cell: float = HEAT_CELL) -> DataFrame:
    """Heat-map density at ``at`` on a fixed grid."""
    return density(heat_points(spark, data_dir, at), cell)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FACTS_AT_SQL = f"""
SELECT DISTINCT road, fromroad, TRY_CAST(cell AS DOUBLE) AS volume FROM ({LONG_COUNTS_WITH_NULLS_SQL})
WHERE datetime = TIMESTAMP '2026-03-10 08:00:00'
"""

TRAFFIC_SNAPSHOT_SQL = f"SELECT trim(road) AS road, trim(fromroad) AS fromroad, volume FROM ({_FACTS_AT_SQL})"

EXPORT_SNAPSHOT_CSV_SQL = f"""
SELECT concat_ws(',', road, fromroad, coalesce(CAST(volume AS VARCHAR), '')) AS line FROM ({TRAFFIC_SNAPSHOT_SQL})
"""

INTERSECTIONS_EXTRACT_SQL = """
SELECT road, fromroad AS crossroad FROM counts_wide UNION SELECT road, toroad FROM counts_wide
"""

GEOCODE_INTERSECTIONS_SQL = f"""
WITH won AS (
  SELECT road, crossroad, response FROM (
    SELECT *, row_number() OVER (PARTITION BY road, crossroad ORDER BY fetched_at, request_id) AS rn
    FROM geocode_responses) WHERE rn = 1),
loc AS (
  SELECT road, crossroad,
         CAST(json_extract(response, '$.results[0].geometry.location.lat') AS DOUBLE) AS lat,
         CAST(json_extract(response, '$.results[0].geometry.location.lng') AS DOUBLE) AS lon
  FROM won)
SELECT i.road, i.crossroad, loc.lat, loc.lon
FROM ({INTERSECTIONS_EXTRACT_SQL}) i LEFT JOIN loc ON loc.road = i.road AND loc.crossroad = i.crossroad
"""



def _corner_sql() -> str:
    road, cross = (STREET_KEY_SQL_EXPR.replace("raw_name", c) for c in ("road", "crossroad"))
    return f"least({road}, {cross}) AS a, greatest({road}, {cross}) AS b"


# For pairs that are all listed as lines with exactly one comma.
GEOCODE_LISTED_SQL = f"""
WITH own AS (SELECT *, {_corner_sql()} FROM ({GEOCODE_INTERSECTIONS_SQL})),
answer AS (SELECT *, {_corner_sql()}, CAST(json_extract(response, '$.results[0].geometry.location.lat') AS DOUBLE) AS lat,
                  CAST(json_extract(response, '$.results[0].geometry.location.lng') AS DOUBLE) AS lon FROM geocode_responses),
corner AS (SELECT DISTINCT ON (a, b) a, b, lat, lon FROM answer WHERE lat IS NOT NULL AND lon IS NOT NULL ORDER BY a, b, fetched_at, request_id)
SELECT road, crossroad, coalesce(own.lat, corner.lat) AS lat, coalesce(own.lon, corner.lon) AS lon,
       CASE WHEN own.lat IS NOT NULL THEN 'own' WHEN corner.lat IS NOT NULL THEN 'other' ELSE 'none' END AS source
FROM own LEFT JOIN corner USING (a, b)
"""

HEAT_POINTS_SQL = f"""
SELECT g.lat, g.lon, f.volume AS weight
FROM ({_FACTS_AT_SQL}) f JOIN ({GEOCODE_INTERSECTIONS_SQL}) g ON g.road = f.road AND g.crossroad = f.fromroad
WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL
"""

HEAT_DENSITY_SQL = f"""
SELECT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.01) AS BIGINT) AS cell_lon,
       count(*) AS points, sum(weight) AS weight
FROM ({HEAT_POINTS_SQL}) GROUP BY 1, 2
"""

EXPORT_KEYED_COORDINATES_SQL = f"""
SELECT chr(39) || road || ',' || crossroad || chr(39) || ': ' ||
       CASE WHEN lat IS NULL OR lon IS NULL THEN '[]'
            ELSE '[' || CAST(lat AS VARCHAR) || ', ' || CAST(lon AS VARCHAR) || ']' END AS line
FROM ({GEOCODE_INTERSECTIONS_SQL})
"""
