from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from citylens.plans.catalog import changes as ch
from citylens.plans.catalog import models as cat
from row_comparison import assert_same_rows

CASES = [
    ("catalog_a_artists", cat.catalog_a_artists, cat.ARTISTS_A_SQL, False),
    ("catalog_a_labels", cat.catalog_a_labels, cat.LABELS_A_SQL, False),
    ("catalog_a_albums", cat.catalog_a_albums, cat.ALBUMS_A_SQL, False),
    ("catalog_a_tracks", cat.catalog_a_tracks, cat.TRACKS_A_SQL, False),
    ("catalog_a_artist_groups", cat.catalog_a_artist_groups, cat.ARTIST_GROUPS_A_SQL, False),
    ("catalog_group_members", cat.catalog_group_members, cat.GROUP_MEMBERS_SQL, False),
    ("catalog_member_groups", cat.catalog_member_groups, cat.MEMBER_GROUPS_SQL, False),
    ("catalog_discography", cat.catalog_discography, cat.DISCOGRAPHY_SQL, False),
    ("catalog_artist_genres", cat.catalog_artist_genres, cat.ARTIST_GENRES_SQL, False),
    ("catalog_genre_albums", cat.catalog_genre_albums, cat.GENRE_ALBUMS_SQL, False),
    ("catalog_track_list", cat.catalog_track_list, cat.TRACK_LIST_SQL, True),
    ("catalog_label_location", cat.catalog_label_location, cat.LABEL_LOCATION_SQL, False),
    ("catalog_b_albums", cat.catalog_b_albums, cat.ALBUMS_B_SQL, False),
    ("catalog_b_album_genre", cat.catalog_b_album_genre, cat.ALBUM_GENRE_B_SQL, False),
    ("search_by_artist", cat.search_by_artist, cat.SEARCH_BY_ARTIST_SQL, True),
    ("search_by_genre", cat.search_by_genre, cat.SEARCH_BY_GENRE_SQL, True),
    ("search_by_keyword", cat.search_by_keyword, cat.SEARCH_BY_KEYWORD_SQL, True),
    ("lookup_albums", cat.lookup_albums, cat.LOOKUP_ALBUMS_SQL, False),
    ("lookup_artist_ids", cat.lookup_artist_ids, cat.LOOKUP_ARTIST_IDS_SQL, False),
    ("album_changes_validate", ch.album_changes_validate, ch.ALBUM_CHANGES_VALIDATE_SQL, False),
    ("album_changes_apply", ch.album_changes_apply, ch.ALBUM_CHANGES_APPLY_SQL, False),
    ("album_genre_after_changes", ch.album_genre_after_changes, ch.ALBUM_GENRE_AFTER_CHANGES_SQL, False),
    ("catalog_normalize_a", cat.catalog_normalize_a, cat.CATALOG_NORMALIZE_A_SQL, False),
    ("catalog_normalize_b", cat.catalog_normalize_b, cat.CATALOG_NORMALIZE_B_SQL, False),
]


@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_catalog_queries_match_reference_sql(spark, sf_dir, name, fn, sql, ordered):
    assert_same_rows(fn(spark, sf_dir), sql, sf_dir, ordered=ordered)


def test_sorted_outputs_are_sorted(spark, sf_dir):
    rows = cat.catalog_genre_albums(spark, sf_dir).collect()
    keys = [((r.year is None), r.year or 0, r.artist_name) for r in rows]
    assert keys == sorted(keys)
    members = cat.catalog_group_members(spark, sf_dir).collect()
    keys = [((r.begin_year is None), r.begin_year or 0, r.name) for r in members]
    assert keys == sorted(keys)


def test_normalize_a_counts_match_tables(spark, sf_dir):
    counts = {r.table_name: r.rows for r in cat.catalog_normalize_a(spark, sf_dir).collect()}
    assert counts["artists"] == cat.catalog_a_artists(spark, sf_dir).count()
    assert counts["albums"] == cat.catalog_a_albums(spark, sf_dir).count()
    assert counts["tracks"] == cat.catalog_a_tracks(spark, sf_dir).count()
    assert counts["artist_groups"] == cat.catalog_a_artist_groups(spark, sf_dir).count()
    assert counts["labels"] == cat.catalog_a_labels(spark, sf_dir).count()


def test_normalize_b_counts_match_tables(spark, sf_dir):
    counts = {r.table_name: r.rows for r in cat.catalog_normalize_b(spark, sf_dir).collect()}
    assert counts["album"] == cat.catalog_b_albums(spark, sf_dir).count()
    assert counts["album_genre"] == cat.catalog_b_album_genre(spark, sf_dir).count()


def test_ids_do_not_depend_on_partitioning(spark, sf_dir):
    flat = cat.flat_catalog(spark, sf_dir)
    a = cat.artist_b(flat).collect()
    b = cat.artist_b(flat.repartition(3)).collect()
    assert sorted(a) == sorted(b)
    ids = sorted(r.id for r in a)
    assert ids == list(range(1, len(ids) + 1))


def test_shared_titles_share_tracks(spark):
    # Made-up catalog rows for the test.
    flat = spark.createDataFrame(
        [
            ("X", "Person", None, None, None, "Same", Decimal(2000), "rock", "L", "C", "t1", "1"),
            ("Y", "Person", None, None, None, "Same", Decimal(2001), "rock", "L", "C", "t2", "1"),
        ],
        "artist_name string, artist_type string, member_name string, member_begin_year decimal(4,0), "
        "member_end_year decimal(4,0), album_title string, album_year decimal(4,0), genre string, label string, "
        "headquarters string, track_name string, track_number string",
    )
    m = cat.build_model_a(flat)
    assert m.albums.count() == 2
    assert m.tracks.count() == 4


def test_track_numbers_sort_as_text(spark, sf_dir):
    rows = cat.catalog_track_list(spark, sf_dir).collect()
    keys = [(r.title, r.number, r.name) for r in rows]
    assert keys == sorted(keys)


def test_validation_rejects_whole_change(spark):
    # Made-up catalog rows and edits for the test, some deliberately invalid.
    flat = spark.createDataFrame(
        [("A", "Person", None, None, None, "T", Decimal(2000), "rock", "L", "C", "t", "1")],
        "artist_name string, artist_type string, member_name string, member_begin_year decimal(4,0), "
        "member_end_year decimal(4,0), album_title string, album_year decimal(4,0), genre string, label string, "
        "headquarters string, track_name string, track_number string",
    )
    model = cat.build_model_b(flat)
    changes = spark.createDataFrame(
        [
            (1, "insert", None, "New", "A", "1999", "rock, rock"),
            (2, "insert", None, "New", "A", "1999", "rock, unknown"),
            (3, "insert", None, "New", "A", "1999", "rock,"),
            (4, "insert", None, "New", "A", " 1999", "rock"),
            (5, "modify", 1, "T2", "a", "19x5", "rock"),
            (6, "delete", 1, None, None, None, None),
            (7, "Drop", 1, None, None, None, None),
            (8, "delete", 99, None, None, None, None),
        ],
        "change_id long, op string, album_id long, title string, artist_name string, year string, genres string",
    )
    got = {r.change_id: list(r.reasons) for r in ch.review_changes(changes, model).collect()}
    assert got[1] == ["bad_genres"] and got[2] == ["bad_genres"] and got[3] == ["bad_genres"]
    assert got[4] == []
    assert got[5] == ["bad_year", "conflict", "unknown_artist"]
    assert got[6] == ["conflict"]
    assert got[7] == ["bad_op"]
    assert got[8] == []
    applied = ch.apply_changes(ch.review_changes(changes, model), model)
    assert sorted((r.id, r.title, r.year) for r in applied.albums.collect()) == [(1, "T", 2000), (2, "New", 1999)]
    assert sorted((r.album_id, r.genre) for r in applied.album_genre.collect()) == [(1, "rock"), (2, "rock")]
