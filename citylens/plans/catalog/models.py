"""Music catalog: normalize one flat table into two keyed models and query them.

Model A keeps genre as an album column (an album in two genres is two rows) and adds
labels, tracks and group memberships.  Model B has dense album ids and a genre bridge.
Natural keys are compared as exact text everywhere; ids are dense from 1 in natural-key
order (byte order of the text, nulls last), so they are stable for the same input and
independent of partitioning.

The builders return DataFrames; :func:`normalize_a` and :func:`normalize_b` write them.
Tracks and genre links find their album by title alone, so albums that share a title
share those children; callers that need a stricter key join on more columns themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.text import matches_ci
from citylens.operators.constraints import (
    assert_clean,
    check_foreign_key,
    check_not_null,
    check_unique,
    union_reports,
)
from citylens.operators.keys import assign_dense_ids
from citylens.sources.sinks import SnapshotStore
from citylens.sources.tables import read_table
from citylens.workspace import new_run_folder

PERSON = "Person"


def flat_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_flat")


# ---------------------------------------------------------------- model A


def _identified(rows: DataFrame, order: list, key: list[str], numbered: bool) -> DataFrame:
    """``rows`` with an ``id``: dense numbers in ``order``, or just the natural key as a struct.

    The struct serves joins as well and spares queries that show no ids the numbering.
    """
    return assign_dense_ids(rows, order) if numbered else rows.withColumn("id", F.struct(*key))


def artists_a(flat: DataFrame, numbered: bool = True) -> DataFrame:
    """Releasing artists (ids 1..n by name, type), then members who release nothing.

    Members whose name equals no releasing artist's name are added as persons with ids
    n+1.. in name order.  One range-partitioned numbering covers both groups.
    """
    releasing = flat.select(F.col("artist_name").alias("name"), F.col("artist_type").alias("type")).distinct()
    names = flat.select(F.col("artist_name").alias("name")).distinct()
    members = (
        flat.where(F.col("member_name").isNotNull())
        .select(F.col("member_name").alias("name"))
        .distinct()
        .join(names, "name", "left_anti")
        .select("name", F.lit(PERSON).alias("type"))
    )
    both = releasing.withColumn("_group", F.lit(0)).unionByName(members.withColumn("_group", F.lit(1)))
    return _identified(both, ["_group", "name", "type"], ["name", "type"], numbered).select("id", "name", "type")


def labels_a(flat: DataFrame, numbered: bool = True) -> DataFrame:
    """One label per distinct (label, headquarters) with a label name."""
    distinct = (
        flat.where(F.col("label").isNotNull())
        .select(F.col("label").alias("name"), F.col("headquarters").alias("location"))
        .distinct()
    )
    order = ["name", F.col("location").asc_nulls_last()]
    return _identified(distinct, order, ["name", "location"], numbered).select("id", "name", "location")


def albums_a(flat: DataFrame, artists: DataFrame, labels: DataFrame, numbered: bool = True) -> DataFrame:
    """One album row per distinct (title, year, genre, artist, label), with ids.

    A flat row joins every artist of its name and every label of its name; a row whose
    label matches nothing gives no album.
    """
    rows = flat.select("album_title", "album_year", "genre", "artist_name", "label").distinct()
    a = artists.select(F.col("id").alias("released_by"), F.col("name").alias("artist_name"), F.col("type").alias("artist_type"))
    lab = labels.select(F.col("id").alias("published_by"), F.col("name").alias("label"), "location")
    joined = rows.join(a, "artist_name").join(lab, "label")
    distinct = joined.select(
        F.col("album_title").alias("title"),
        F.col("album_year").cast("int").alias("year"),
        "genre",
        "released_by",
        "published_by",
        "artist_name",
        "artist_type",
        "label",
        "location",
    )
    key = ["title", "year", "genre", "released_by", "published_by"]
    order = [F.col(c).asc_nulls_last() for c in key]
    return _identified(distinct.dropDuplicates(key), order, key, numbered)


def tracks_a(flat: DataFrame, albums: DataFrame) -> DataFrame:
    """One track per distinct (name, number, album row), albums found by title alone."""
    tracks = flat.select(
        F.col("track_name").alias("name"), F.col("track_number").alias("number"), F.col("album_title").alias("title")
    ).distinct()
    return tracks.join(albums.withColumnRenamed("id", "is_on"), "title").select(
        "name", "number", "is_on", "title", "year", "genre", "artist_name", "label", "location"
    )


def artist_groups_a(flat: DataFrame, artists: DataFrame) -> DataFrame:
    """Membership links: member artist, group artist and years, distinct."""
    links = flat.where(F.col("member_name").isNotNull()).select(
        "member_name",
        F.col("artist_name").alias("group_name"),
        F.col("member_begin_year").cast("int").alias("begin_year"),
        F.col("member_end_year").cast("int").alias("end_year"),
    ).distinct()
    m = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("member_name"), F.col("type").alias("member_type"))
    g = artists.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"), F.col("type").alias("group_type"))
    return links.join(m, "member_name").join(g, "group_name").select(
        "artist_id", "group_id", "member_name", "member_type", "group_name", "group_type", "begin_year", "end_year"
    )


@dataclass
class ModelA:
    artists: DataFrame
    labels: DataFrame
    albums: DataFrame
    tracks: DataFrame
    artist_groups: DataFrame


def build_model_a(flat: DataFrame, numbered: bool = True) -> ModelA:
    artists = artists_a(flat, numbered)
    labels = labels_a(flat, numbered)
    albums = albums_a(flat, artists, labels, numbered)
    return ModelA(artists, labels, albums, tracks_a(flat, albums), artist_groups_a(flat, artists))


def model_a(spark: SparkSession, data_dir: str, numbered: bool = True) -> ModelA:
    return build_model_a(flat_catalog(spark, data_dir), numbered)


def check_model_a(t: dict[str, DataFrame]) -> DataFrame:
    return union_reports(
        [
            check_unique(t["artists"], "artists", ["id"]),
            check_unique(t["artists"], "artists", ["name", "type"]),
            check_unique(t["labels"], "labels", ["id"]),
            check_unique(t["albums"], "albums", ["id"]),
            check_not_null(t["albums"], "albums", ["id", "title", "genre"]),
            check_foreign_key(t["albums"], "albums", ["released_by"], t["artists"], ["id"]),
            check_foreign_key(t["albums"], "albums", ["published_by"], t["labels"], ["id"]),
            check_foreign_key(t["tracks"], "tracks", ["is_on"], t["albums"], ["id"]),
            check_foreign_key(t["artist_groups"], "artist_groups", ["artist_id"], t["artists"], ["id"]),
            check_foreign_key(t["artist_groups"], "artist_groups", ["group_id"], t["artists"], ["id"]),
        ]
    )


def normalize_a(spark: SparkSession, data_dir: str, out_root: str) -> SnapshotStore:
    """Write the five model-A tables as one snapshot, once their keys and references are checked."""
    m = model_a(spark, data_dir)
    tables = {
        "artists": m.artists,
        "labels": m.labels,
        "albums": m.albums.select("id", "title", "year", "genre", "released_by", "published_by"),
        "tracks": m.tracks.select("name", "number", "is_on"),
        "artist_groups": m.artist_groups.select("artist_id", "group_id", "begin_year", "end_year"),
    }
    store = SnapshotStore(spark, out_root)
    store.publish(tables, lambda t: assert_clean(check_model_a(t)))
    return store


def _row_counts(spark: SparkSession, store: SnapshotStore, names: list[str]) -> DataFrame:
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_normalize_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the flat catalog into model A; one row per written table with its size."""
    store = normalize_a(spark, data_dir, new_run_folder(spark, "catalog_normalize_a"))
    return _row_counts(spark, store, ["artists", "labels", "albums", "tracks", "artist_groups"])


def catalog_a_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists of model A: releasing artists, then members who release nothing."""
    return artists_a(flat_catalog(spark, data_dir))


def catalog_a_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of model A."""
    return labels_a(flat_catalog(spark, data_dir))


def catalog_a_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums of model A, one row per album and genre, shown with artist and label."""
    return model_a(spark, data_dir, numbered=False).albums.select(
        "title", "year", "genre", "artist_name", "artist_type", "label", "location"
    )


def catalog_a_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of model A, attached to every album row sharing the title."""
    return model_a(spark, data_dir, numbered=False).tracks.select(
        "name", "number", "title", "year", "genre", "artist_name", "label", "location"
    )


def catalog_a_artist_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group memberships of model A with years."""
    return model_a(spark, data_dir, numbered=False).artist_groups.select(
        "member_name", "member_type", "group_name", "group_type", "begin_year", "end_year"
    )


def catalog_group_members(spark: SparkSession, data_dir: str, group: str = "Assorted Performers") -> DataFrame:
    """Members of the group(s) named ``group``, by begin year then name."""
    g = model_a(spark, data_dir, numbered=False).artist_groups
    return (
        g.where(F.col("group_name") == group)
        .select(F.col("member_name").alias("name"), "begin_year", "end_year")
        .orderBy(F.col("begin_year").asc_nulls_last(), "name")
    )


def catalog_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every membership stint as (person, group)."""
    g = model_a(spark, data_dir, numbered=False).artist_groups
    return g.select(F.col("member_name").alias("person"), F.col("group_name").alias("group"))


def artist_album_rows(m: ModelA) -> DataFrame:
    """For each artist name: its own album rows and those of every group it was in."""
    own = m.albums.select(F.col("artist_name").alias("artist"), "released_by", *_album_cols())
    via_groups = m.artist_groups.select(F.col("member_name").alias("artist"), F.col("group_id").alias("released_by")).distinct()
    group_albums = via_groups.join(m.albums.select("released_by", *_album_cols()), "released_by")
    return own.unionByName(group_albums.select(*own.columns))


def _album_cols() -> list[str]:
    return ["title", "year", "genre", "artist_name", "label"]


def catalog_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, distinct albums released alone or by any group it was ever in."""
    rows = artist_album_rows(model_a(spark, data_dir, numbered=False))
    return rows.select("artist", "title", "year", F.col("artist_name").alias("released_by"), "label").distinct()


def catalog_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, distinct genres of its own and its groups' albums."""
    rows = artist_album_rows(model_a(spark, data_dir, numbered=False))
    return rows.select("artist", "genre").distinct()


def catalog_genre_albums(spark: SparkSession, data_dir: str, genre: str = "jazz") -> DataFrame:
    """Album rows in exactly ``genre``, by year (nulls last) then artist."""
    a = model_a(spark, data_dir, numbered=False).albums
    return (
        a.where(F.col("genre") == genre)
        .select("artist_name", "title", "year")
        .orderBy(F.col("year").asc_nulls_last(), "artist_name")
    )


def catalog_track_list(spark: SparkSession, data_dir: str, artist: str = "Assorted Performers") -> DataFrame:
    """Tracks of the artist's album rows, by title, number as text, then name."""
    t = model_a(spark, data_dir, numbered=False).tracks
    return t.where(F.col("artist_name") == artist).select("title", "name", "number").orderBy("title", "number", "name")


def catalog_label_location(spark: SparkSession, data_dir: str, location: str = "Port Aldren") -> DataFrame:
    """Album rows published by labels based in ``location``."""
    a = model_a(spark, data_dir, numbered=False).albums
    return a.where(F.col("location") == location).select("artist_name", "title", "year", "label")


# ---------------------------------------------------------------- model B


def artist_b(flat: DataFrame) -> DataFrame:
    return assign_dense_ids(flat.select(F.col("artist_name").alias("name")).distinct(), ["name"]).select("id", "name")


def album_b(flat: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (artist, title, year) with ids 1..N in that order."""
    distinct = flat.select(
        "artist_name", F.col("album_title").alias("title"), F.col("album_year").cast("int").alias("year")
    ).distinct()
    numbered = assign_dense_ids(distinct, ["artist_name", "title", F.col("year").asc_nulls_last()])
    a = artists.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    return numbered.join(a, "artist_name").select("id", "artist_id", "artist_name", "title", "year")


def genre_b(flat: DataFrame) -> DataFrame:
    return flat.select("genre").distinct()


def album_genre_b(flat: DataFrame, albums: DataFrame) -> DataFrame:
    """Distinct (album id, genre) where a flat row with the album's title has the genre."""
    pairs = flat.select(F.col("album_title").alias("title"), "genre").distinct()
    return pairs.join(albums.select(F.col("id").alias("album_id"), "title"), "title").select("album_id", "genre").distinct()


@dataclass
class ModelB:
    artist: DataFrame
    album: DataFrame
    genre: DataFrame
    album_genre: DataFrame


def build_model_b(flat: DataFrame) -> ModelB:
    artists = artist_b(flat)
    albums = album_b(flat, artists)
    return ModelB(artists, albums, genre_b(flat), album_genre_b(flat, albums))


def model_b(spark: SparkSession, data_dir: str) -> ModelB:
    return build_model_b(flat_catalog(spark, data_dir))


def check_model_b(artist: DataFrame, album: DataFrame, genre: DataFrame, album_genre: DataFrame) -> DataFrame:
    return union_reports(
        [
            check_unique(artist, "artist", ["id"]),
            check_unique(album, "album", ["id"]),
            check_not_null(album, "album", ["id", "title"]),
            check_foreign_key(album, "album", ["artist_id"], artist, ["id"]),
            check_unique(genre, "genre", ["genre"]),
            check_unique(album_genre, "album_genre", ["album_id", "genre"]),
            check_foreign_key(album_genre, "album_genre", ["album_id"], album, ["id"]),
            check_foreign_key(album_genre, "album_genre", ["genre"], genre, ["genre"]),
        ]
    )


def normalize_b(spark: SparkSession, data_dir: str, out_root: str) -> SnapshotStore:
    """Write the four model-B tables as one snapshot, once their keys and references are checked."""
    m = model_b(spark, data_dir)
    tables = {
        "artist": m.artist,
        "album": m.album.select("id", "artist_id", "title", "year"),
        "genre": m.genre,
        "album_genre": m.album_genre,
    }
    store = SnapshotStore(spark, out_root)
    store.publish(tables, lambda t: assert_clean(check_model_b(t["artist"], t["album"], t["genre"], t["album_genre"])))
    return store


def catalog_normalize_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the flat catalog into model B; one row per written table with its size."""
    store = normalize_b(spark, data_dir, new_run_folder(spark, "catalog_normalize_b"))
    return _row_counts(spark, store, ["artist", "album", "genre", "album_genre"])


def catalog_b_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Albums of model B with dense ids and their artist."""
    return model_b(spark, data_dir).album


def catalog_b_album_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album-genre links of model B."""
    return model_b(spark, data_dir).album_genre


def _album_view(albums: DataFrame) -> DataFrame:
    return albums.select("id", "title", "year", "artist_name")


def search_by_artist(spark: SparkSession, data_dir: str, term: str = "ass") -> DataFrame:
    """Albums whose artist name matches ``term`` (case-insensitive, % and _ wildcards)."""
    a = model_b(spark, data_dir).album
    return _album_view(a.where(matches_ci("artist_name", term))).distinct().orderBy("id")


def search_by_genre(spark: SparkSession, data_dir: str, term: str = "ro") -> DataFrame:
    """Albums with at least one genre matching ``term``."""
    m = model_b(spark, data_dir)
    hits = m.album_genre.where(matches_ci("genre", term)).select(F.col("album_id").alias("id"))
    return _album_view(m.album).join(hits, "id", "left_semi").orderBy("id")


def search_by_keyword(spark: SparkSession, data_dir: str, term: str = "glass") -> DataFrame:
    """Albums with a genre link whose genre, title or artist name matches ``term``.

    Albums without any genre link never appear.
    """
    m = model_b(spark, data_dir)
    per_album = m.album_genre.groupBy(F.col("album_id").alias("id")).agg(
        F.max(matches_ci("genre", term).cast("int")).alias("_genre_hit")
    )
    joined = _album_view(m.album).join(per_album, "id")
    hit = (F.col("_genre_hit") == 1) | matches_ci("title", term) | matches_ci("artist_name", term)
    return joined.where(hit).select("id", "title", "year", "artist_name").orderBy("id")


def lookup_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, year and artist of every album id named in the change batch."""
    ids = read_table(spark, data_dir, "album_changes").where(F.col("album_id").isNotNull()).select(
        F.col("album_id").alias("id")
    )
    return _album_view(model_b(spark, data_dir).album).join(ids, "id", "left_semi")


def lookup_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct artist name of the change batch with the smallest exact-match id."""
    names = read_table(spark, data_dir, "album_changes").where(F.col("artist_name").isNotNull()).select(
        F.col("artist_name").alias("name")
    ).distinct()
    ids = artist_b(flat_catalog(spark, data_dir)).groupBy("name").agg(F.min("id").alias("artist_id"))
    return names.join(ids, "name", "left").select("name", "artist_id")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ARTISTS_A_SQL = """
WITH base AS (SELECT DISTINCT artist_name AS name, artist_type AS type FROM catalog_flat),
extra AS (SELECT DISTINCT member_name AS name, 'Person' AS type FROM catalog_flat
          WHERE member_name IS NOT NULL
            AND member_name NOT IN (SELECT artist_name FROM catalog_flat WHERE artist_name IS NOT NULL))
SELECT CAST(row_number() OVER (ORDER BY name, type) AS BIGINT) AS id, name, type FROM base
UNION ALL
SELECT CAST((SELECT count(*) FROM base) + row_number() OVER (ORDER BY name) AS BIGINT), name, type FROM extra
"""

LABELS_A_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, location NULLS LAST) AS BIGINT) AS id, name, location
FROM (SELECT DISTINCT label AS name, headquarters AS location FROM catalog_flat WHERE label IS NOT NULL)
"""

ALBUMS_A_SQL = f"""
WITH artists AS ({ARTISTS_A_SQL}), labels AS ({LABELS_A_SQL})
SELECT DISTINCT f.album_title AS title, CAST(f.album_year AS INTEGER) AS year, f.genre,
       a.name AS artist_name, a.type AS artist_type, l.name AS label, l.location
FROM catalog_flat f JOIN artists a ON a.name = f.artist_name JOIN labels l ON l.name = f.label
"""

TRACKS_A_SQL = f"""
WITH albums AS ({ALBUMS_A_SQL})
SELECT name, number, title, year, genre, artist_name, label, location FROM (
  SELECT DISTINCT f.track_name AS name, f.track_number AS number, al.*
  FROM catalog_flat f JOIN albums al ON al.title = f.album_title)
"""

ARTIST_GROUPS_A_SQL = f"""
WITH artists AS ({ARTISTS_A_SQL})
SELECT DISTINCT m.name AS member_name, m.type AS member_type, g.name AS group_name, g.type AS group_type,
       CAST(f.member_begin_year AS INTEGER) AS begin_year, CAST(f.member_end_year AS INTEGER) AS end_year
FROM catalog_flat f JOIN artists m ON m.name = f.member_name JOIN artists g ON g.name = f.artist_name
WHERE f.member_name IS NOT NULL
"""

GROUP_MEMBERS_SQL = f"""
SELECT member_name AS name, begin_year, end_year FROM ({ARTIST_GROUPS_A_SQL})
WHERE group_name = 'Assorted Performers' ORDER BY begin_year NULLS LAST, name
"""

MEMBER_GROUPS_SQL = f"SELECT member_name AS person, group_name AS \"group\" FROM ({ARTIST_GROUPS_A_SQL})"

_ARTIST_ALBUMS_SQL = f"""
WITH albums AS ({ALBUMS_A_SQL}), groups AS ({ARTIST_GROUPS_A_SQL}),
rows AS (
  SELECT artist_name AS artist, title, year, genre, artist_name AS released_by, label FROM albums
  UNION ALL
  SELECT g.member_name, a.title, a.year, a.genre, a.artist_name, a.label
  FROM groups g JOIN albums a ON a.artist_name = g.group_name AND a.artist_type = g.group_type)
"""

DISCOGRAPHY_SQL = _ARTIST_ALBUMS_SQL + "SELECT DISTINCT artist, title, year, released_by, label FROM rows"
ARTIST_GENRES_SQL = _ARTIST_ALBUMS_SQL + "SELECT DISTINCT artist, genre FROM rows"

GENRE_ALBUMS_SQL = f"""
SELECT artist_name, title, year FROM ({ALBUMS_A_SQL}) WHERE genre = 'jazz'
ORDER BY year NULLS LAST, artist_name
"""

TRACK_LIST_SQL = f"""
SELECT title, name, number FROM ({TRACKS_A_SQL}) WHERE artist_name = 'Assorted Performers'
ORDER BY title, number, name
"""

LABEL_LOCATION_SQL = f"""
SELECT artist_name, title, year, label FROM ({ALBUMS_A_SQL}) WHERE location = 'Port Aldren'
"""

ARTIST_B_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
FROM (SELECT DISTINCT artist_name AS name FROM catalog_flat)
"""

ALBUMS_B_SQL = f"""
WITH artist AS ({ARTIST_B_SQL}),
d AS (SELECT DISTINCT artist_name, album_title AS title, CAST(album_year AS INTEGER) AS year FROM catalog_flat)
SELECT CAST(row_number() OVER (ORDER BY d.artist_name, d.title, d.year NULLS LAST) AS BIGINT) AS id,
       a.id AS artist_id, d.artist_name, d.title, d.year
FROM d JOIN artist a ON a.name = d.artist_name
"""

ALBUM_GENRE_B_SQL = f"""
WITH album AS ({ALBUMS_B_SQL})
SELECT DISTINCT a.id AS album_id, f.genre FROM album a JOIN catalog_flat f ON f.album_title = a.title
"""

SEARCH_BY_ARTIST_SQL = f"""
SELECT DISTINCT id, title, year, artist_name FROM ({ALBUMS_B_SQL})
WHERE lower(artist_name) LIKE lower('%ass%') ORDER BY id
"""

SEARCH_BY_GENRE_SQL = f"""
WITH album AS ({ALBUMS_B_SQL}), ag AS ({ALBUM_GENRE_B_SQL})
SELECT DISTINCT a.id, a.title, a.year, a.artist_name FROM album a JOIN ag ON ag.album_id = a.id
WHERE lower(ag.genre) LIKE lower('%ro%') ORDER BY a.id
"""

SEARCH_BY_KEYWORD_SQL = f"""
WITH album AS ({ALBUMS_B_SQL}), ag AS ({ALBUM_GENRE_B_SQL})
SELECT DISTINCT a.id, a.title, a.year, a.artist_name FROM album a JOIN ag ON ag.album_id = a.id
WHERE lower(ag.genre) LIKE '%glass%' OR lower(a.title) LIKE '%glass%' OR lower(a.artist_name) LIKE '%glass%'
ORDER BY a.id
"""

LOOKUP_ALBUMS_SQL = f"""
SELECT id, title, year, artist_name FROM ({ALBUMS_B_SQL})
WHERE id IN (SELECT album_id FROM album_changes WHERE album_id IS NOT NULL)
"""

LOOKUP_ARTIST_IDS_SQL = f"""
WITH artist AS ({ARTIST_B_SQL})
SELECT n.name, (SELECT min(a.id) FROM artist a WHERE a.name = n.name) AS artist_id
FROM (SELECT DISTINCT artist_name AS name FROM album_changes WHERE artist_name IS NOT NULL) n
"""

CATALOG_NORMALIZE_A_SQL = f"""
SELECT 'artists' AS table_name, (SELECT count(*) FROM ({ARTISTS_A_SQL})) AS rows
UNION ALL SELECT 'labels', (SELECT count(*) FROM ({LABELS_A_SQL}))
UNION ALL SELECT 'albums', (SELECT count(*) FROM ({ALBUMS_A_SQL}))
UNION ALL SELECT 'tracks', (SELECT count(*) FROM ({TRACKS_A_SQL}))
UNION ALL SELECT 'artist_groups', (SELECT count(*) FROM ({ARTIST_GROUPS_A_SQL}))
"""

CATALOG_NORMALIZE_B_SQL = f"""
SELECT 'artist' AS table_name, (SELECT count(*) FROM ({ARTIST_B_SQL})) AS rows
UNION ALL SELECT 'album', (SELECT count(*) FROM ({ALBUMS_B_SQL}))
UNION ALL SELECT 'genre', (SELECT count(DISTINCT genre) FROM catalog_flat)
UNION ALL SELECT 'album_genre', (SELECT count(*) FROM ({ALBUM_GENRE_B_SQL}))
"""
