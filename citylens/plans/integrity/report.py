"""One integrity report over the roster, catalog and traffic tables as built.

Every rule is a single aggregate over its table (or an anti join for references), so
the report is a union of small results however large the tables are.  Derived tables
that several rules read are materialized once with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylens.operators.constraints import check_foreign_key, check_not_null, check_unique, union_reports
from citylens.operators.keys import assign_dense_ids
from citylens.plans.catalog.models import build_model_a, build_model_b, check_model_b, flat_catalog
from citylens.plans.roster.jobs import students
from citylens.plans.traffic.counts import SEGMENT_KEY, loaded_counts
from citylens.sources.tables import read_table


def roster_checks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    s = students(spark, data_dir).checkpoint(eager=True)
    houses = assign_dense_ids(read_table(spark, data_dir, "houses"), ["house"])
    return [
        check_not_null(s, "students", ["last", "first"]),
        check_unique(s, "students", ["last", "first"]),
        check_foreign_key(s, "students", ["house"], houses, ["house"]),
        check_not_null(houses, "houses", ["id", "house"]),
        check_unique(houses, "houses", ["house"]),
    ]


def catalog_checks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    flat = flat_catalog(spark, data_dir)
    a = build_model_a(flat)
    b = build_model_b(flat)
    tracks = a.tracks.checkpoint(eager=True)
    groups = a.artist_groups.checkpoint(eager=True)
    album_genre = b.album_genre.checkpoint(eager=True)
    return [
        check_unique(a.artists, "artists", ["id"]),
        check_unique(a.artists, "artists", ["name", "type"]),
        check_not_null(a.artists, "artists", ["id", "name", "type"]),
        check_unique(a.labels, "labels", ["id"]),
        check_unique(a.albums, "albums", ["id"]),
        check_not_null(a.albums, "albums", ["id", "title", "genre"]),
        check_foreign_key(a.albums, "albums", ["released_by"], a.artists, ["id"]),
        check_foreign_key(a.albums, "albums", ["published_by"], a.labels, ["id"]),
        check_foreign_key(tracks, "tracks", ["is_on"], a.albums, ["id"]),
        check_not_null(tracks, "tracks", ["name", "number"]),
        check_foreign_key(groups, "artist_groups", ["artist_id"], a.artists, ["id"]),
        check_foreign_key(groups, "artist_groups", ["group_id"], a.artists, ["id"]),
        check_model_b(b.artist, b.album, b.genre, album_genre),
    ]


def traffic_checks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    store = loaded_counts(spark, data_dir)
    segments, facts = store.read("segments"), store.read("volume")
    return [
        check_unique(segments, "segments", ["segment_key"]),
        check_unique(segments, "segments", SEGMENT_KEY),
        check_not_null(segments, "segments", ["segment_key", "segment_id", "road", "fromroad", "toroad", "direction"]),
        check_not_null(facts, "volume", ["segment_key", "datetime"]),
        check_foreign_key(facts, "volume", ["segment_key"], segments, ["segment_key"]),
    ]


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of not-null, key and reference rules per built table (0 when clean)."""
    return union_reports(
        [*roster_checks(spark, data_dir), *catalog_checks(spark, data_dir), *traffic_checks(spark, data_dir)]
    ).orderBy("table_name", "check_name", "columns")
