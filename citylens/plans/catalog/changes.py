"""Album edits applied as a batch: validate every change, then apply the accepted ones.

A batch is a table of changes against a model-B snapshot.  Each change is checked on its
own row (plus one count per album id for conflicts), so validation is a few joins and
one aggregate, not a loop.  Accepted changes produce a new album table and a new
album-genre table, written side by side and published together.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.keys import assign_dense_ids
from citylens.plans.catalog.models import (
    ALBUM_GENRE_B_SQL,
    ALBUMS_B_SQL,
    ARTIST_B_SQL,
    ModelB,
    check_model_b,
    model_b,
)
from citylens.operators.constraints import assert_clean
from citylens.sources.sinks import SnapshotStore, write_parquet
from citylens.sources.tables import read_table
from citylens.workspace import job_folder, join_path, new_run_folder

OPS = ["insert", "modify", "delete"]
YEAR_TEXT = r"^[0-9]{1,4}$"


def genre_items(genres: Column) -> Column:
    """Comma-separated genres as a list of items trimmed of spaces (NULL stays NULL)."""
    return F.transform(F.split(genres, ","), lambda g: F.trim(g))


def check_values(changes: DataFrame, model: ModelB) -> DataFrame:
    """``changes`` with the values they ask for, and ``faults``: what is wrong whatever state the albums are in.

    Adds ``artist_id``, ``new_year`` and ``genre_items``.
    """
    op = F.col("op")
    is_edit = op.isin("modify", "delete")
    writes = op.isin("insert", "modify")
    artist_ids = model.artist.groupBy(F.col("name").alias("_artist")).agg(F.min("id").alias("artist_id"))
    genres = model.genre.select(F.col("genre").alias("_item"))
    items = changes.select("change_id", F.posexplode(genre_items(F.col("genres"))).alias("_pos", "_item"))
    per_change_items = (
        items.join(genres.withColumn("_known", F.lit(True)), "_item", "left")
        .groupBy("change_id")
        .agg(
            F.count_if(F.col("_item") == "").alias("_empty"),
            F.count_if(F.col("_known").isNull()).alias("_unknown"),
            (F.count(F.lit(1)) - F.count_distinct("_item")).alias("_repeats"),
        )
    )
    j = changes.join(artist_ids, F.col("artist_name") == F.col("_artist"), "left").join(per_change_items, "change_id", "left")
    year_text = F.trim(F.col("year"))
    bad_genres = (
        F.col("genres").isNull() | (F.col("_empty") > 0) | (F.col("_unknown") > 0) | (F.col("_repeats") > 0)
    )
    checks = [
        F.when(~op.isin(*OPS) | op.isNull(), F.lit("bad_op")),
        F.when(is_edit & F.col("album_id").isNull(), F.lit("no_album")),
        F.when(writes & (F.col("title").isNull() | (F.col("title") == "")), F.lit("empty_title")),
        F.when(writes & F.col("artist_id").isNull(), F.lit("unknown_artist")),
        F.when(writes & (year_text.isNull() | ~year_text.rlike(YEAR_TEXT)), F.lit("bad_year")),
        F.when(writes & bad_genres, F.lit("bad_genres")),
    ]
    return j.select(
        *[j[c] for c in changes.columns],
        "artist_id",
        F.when(year_text.rlike(YEAR_TEXT), year_text.cast("int")).alias("new_year"),
        genre_items(F.col("genres")).alias("genre_items"),
        F.array_compact(F.array(*checks)).alias("faults"),
    )


def review_changes(changes: DataFrame, model: ModelB) -> DataFrame:
    """One row per change: its parsed values, ``reasons`` (sorted) and ``accepted``."""
    is_edit = F.col("op").isin("modify", "delete")
    album_ids = model.album.select(F.col("id").alias("_album"))
    named = (
        changes.where(is_edit & F.col("album_id").isNotNull())
        .groupBy(F.col("album_id").alias("_named"))
        .agg(F.count(F.lit(1)).alias("_times"))
    )
    j = (
        check_values(changes, model)
        .join(album_ids, F.col("album_id") == F.col("_album"), "left")
        .join(named, F.col("album_id") == F.col("_named"), "left")
    )
    of_albums = F.array(
        F.when((F.col("op") == "modify") & F.col("album_id").isNotNull() & F.col("_album").isNull(), F.lit("unknown_album")),
        F.when(is_edit & (F.col("_times") > 1), F.lit("conflict")),
    )
    return j.select(
        "change_id",
        "op",
        "album_id",
        "title",
        "artist_id",
        F.col("new_year").alias("year"),
        "genre_items",
        F.array_sort(F.concat("faults", F.array_compact(of_albums))).alias("reasons"),
    ).withColumn("accepted", F.size("reasons") == 0)


def album_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "album_changes")


def album_changes_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change with whether it is accepted and every reason it is not; rejected ones are also written apart."""
    reviewed = review_changes(album_changes(spark, data_dir), model_b(spark, data_dir)).checkpoint()
    write_parquet(reviewed.where(~F.col("accepted")), join_path(new_run_folder(spark, "album_changes_validate"), "rejected"))
    return reviewed.select("change_id", "accepted", "reasons")


@dataclass
class AppliedBatch:
    albums: DataFrame
    album_genre: DataFrame
    rejected: DataFrame


def apply_changes(reviewed: DataFrame, model: ModelB) -> AppliedBatch:
    """New album and album-genre tables after the accepted changes.

    Deletes drop an album and its links; modifies replace its values and its whole
    genre set; inserts get ids ``max(id)+1, ...`` in change order.  At most one edit
    names an album (others are rejected as conflicts), so the three parts are disjoint.
    """
    ok = reviewed.where("accepted")
    albums = model.album.select("id", "artist_id", "title", "year")
    touched = ok.where(F.col("op").isin("modify", "delete")).select(F.col("album_id").alias("id"))
    modified = ok.where(F.col("op") == "modify").select(F.col("album_id").alias("id"), "artist_id", "title", "year", "genre_items")
    start = albums.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    inserted = assign_dense_ids(
        ok.where(F.col("op") == "insert").select("change_id", "artist_id", "title", "year", "genre_items"),
        ["change_id"],
        start=start,
    ).select("id", "artist_id", "title", "year", "genre_items")
    new_rows = modified.unionByName(inserted)
    kept = albums.join(touched, "id", "left_anti")
    new_albums = kept.unionByName(new_rows.select("id", "artist_id", "title", "year"))
    links = model.album_genre.join(touched.select(F.col("id").alias("album_id")), "album_id", "left_anti")
    new_links = new_rows.select(F.col("id").alias("album_id"), F.explode("genre_items").alias("genre"))
    return AppliedBatch(new_albums, links.unionByName(new_links), reviewed.where(~F.col("accepted")))


def run_batch(spark: SparkSession, data_dir: str, out_root: str) -> SnapshotStore:
    """Validate and apply the change batch; publish albums and links together once they are checked."""
    model = model_b(spark, data_dir)
    reviewed = review_changes(album_changes(spark, data_dir), model).checkpoint(eager=True)
    applied = apply_changes(reviewed, model)
    store = SnapshotStore(spark, out_root)
    store.publish(
        {"album": applied.albums, "album_genre": applied.album_genre, "rejected_changes": applied.rejected},
        lambda t: assert_clean(check_model_b(model.artist, t["album"], model.genre, t["album_genre"])),
    )
    return store


def album_store_root(spark: SparkSession, data_dir: str) -> str:
    """The folder whose newest commit names the current album tables of one catalog."""
    return join_path(job_folder(spark, "albums"), hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16])


def album_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album table after the accepted changes of the batch."""
    store = run_batch(spark, data_dir, album_store_root(spark, data_dir))
    return store.read("album").select("id", "artist_id", "title", "year")


def album_genre_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The album-genre links after the accepted changes of the batch."""
    store = run_batch(spark, data_dir, album_store_root(spark, data_dir))
    return store.read("album_genre").select("album_id", "genre")


# Reference SQL (DuckDB) for the per-change review.
REVIEW_SQL = f"""
WITH artist AS ({ARTIST_B_SQL}), album AS ({ALBUMS_B_SQL}),
genre AS (SELECT DISTINCT genre FROM catalog_flat),
named AS (SELECT album_id, count(*) AS times FROM album_changes
          WHERE op IN ('modify', 'delete') AND album_id IS NOT NULL GROUP BY album_id),
items AS (SELECT change_id, trim(unnest(string_split(genres, ','))) AS item FROM album_changes
          WHERE genres IS NOT NULL),
item_checks AS (
  SELECT change_id,
         count(*) FILTER (WHERE item = '') AS empty,
         count(*) FILTER (WHERE item NOT IN (SELECT genre FROM genre)) AS unknown,
         count(*) - count(DISTINCT item) AS repeats
  FROM items GROUP BY change_id),
c AS (
  SELECT ch.*, trim(ch.year) AS year_text,
         (SELECT min(id) FROM artist a WHERE a.name = ch.artist_name) AS artist_id,
         EXISTS (SELECT 1 FROM album al WHERE al.id = ch.album_id) AS known_album,
         coalesce(n.times, 0) AS times, ic.empty, ic.unknown, ic.repeats
  FROM album_changes ch LEFT JOIN named n ON n.album_id = ch.album_id
  LEFT JOIN item_checks ic ON ic.change_id = ch.change_id),
r AS (
  SELECT change_id, list_sort(list_filter([
    CASE WHEN op NOT IN ('insert', 'modify', 'delete') THEN 'bad_op' END,
    CASE WHEN op IN ('modify', 'delete') AND album_id IS NULL THEN 'no_album' END,
    CASE WHEN op = 'modify' AND album_id IS NOT NULL AND NOT known_album THEN 'unknown_album' END,
    CASE WHEN op IN ('modify', 'delete') AND times > 1 THEN 'conflict' END,
    CASE WHEN op IN ('insert', 'modify') AND (title IS NULL OR title = '') THEN 'empty_title' END,
    CASE WHEN op IN ('insert', 'modify') AND artist_id IS NULL THEN 'unknown_artist' END,
    CASE WHEN op IN ('insert', 'modify') AND (year_text IS NULL OR NOT regexp_full_match(year_text, '[0-9]{{1,4}}'))
         THEN 'bad_year' END,
    CASE WHEN op IN ('insert', 'modify') AND (genres IS NULL OR empty > 0 OR unknown > 0 OR repeats > 0)
         THEN 'bad_genres' END], lambda x: x IS NOT NULL)) AS reasons,
    op, album_id, title, artist_id, year_text, genres
  FROM c)
"""

ALBUM_CHANGES_VALIDATE_SQL = REVIEW_SQL + "SELECT change_id, len(reasons) = 0 AS accepted, reasons FROM r"

ALBUM_CHANGES_APPLY_SQL = (
    REVIEW_SQL
    + """,
ok AS (SELECT * FROM r WHERE len(reasons) = 0),
mx AS (SELECT coalesce(max(id), 0) AS m FROM album)
SELECT id, artist_id, title, year FROM album
WHERE id NOT IN (SELECT album_id FROM ok WHERE op IN ('modify', 'delete'))
UNION ALL
SELECT album_id, artist_id, title, CAST(year_text AS INTEGER) FROM ok WHERE op = 'modify'
UNION ALL
SELECT CAST((SELECT m FROM mx) + row_number() OVER (ORDER BY change_id) AS BIGINT), artist_id, title,
       CAST(year_text AS INTEGER)
FROM ok WHERE op = 'insert'
"""
)

ALBUM_GENRE_AFTER_CHANGES_SQL = (
    REVIEW_SQL
    + f""",
ok AS (SELECT * FROM r WHERE len(reasons) = 0),
mx AS (SELECT coalesce(max(id), 0) AS m FROM album),
ins AS (SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY change_id) AS album_id, genres
        FROM ok WHERE op = 'insert'),
ag AS ({ALBUM_GENRE_B_SQL})
SELECT album_id, genre FROM ag
WHERE album_id NOT IN (SELECT album_id FROM ok WHERE op IN ('modify', 'delete'))
UNION ALL
SELECT album_id, trim(unnest(string_split(genres, ','))) FROM ok WHERE op = 'modify'
UNION ALL
SELECT CAST(album_id AS BIGINT), trim(unnest(string_split(genres, ','))) FROM ins
"""
)
