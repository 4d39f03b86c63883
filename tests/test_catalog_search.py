import pytest

from citylens.functions.text import matches_ci
from citylens.plans.catalog.models import build_model_b, flat_catalog
from citylens.plans.catalog.search import publish_index, search_terms
from citylens.sources.sinks import SnapshotStore

TERMS = [
    "glass", "GLASS", "gl", "a", " ", "%", "_", "%%_", "o%e", "_a_", "gl_ss", "b\\", "\\", "%\\%", "é", "É", "ro", "zzz", "r z",
    "rock", "", "the%of", "assorted performers", "assorted performers%", "'", "100%",
]


def test_answers_equal_those_of_one_search_each(spark, small_dir, tmp_path):
    flat = flat_catalog(spark, small_dir)
    # Names made up for the test, with marks that patterns treat specially.
    odd = flat.limit(3).drop("album_title", "artist_name", "genre").crossJoin(
        spark.createDataFrame([("A\\B 100%", "Élan_Vital", "Rock"), ("É", "x", "")], "album_title string, artist_name string, genre string")
    )
    model = build_model_b(flat.unionByName(odd).cache())
    albums = model.album.join(model.album_genre.withColumnRenamed("album_id", "id"), "id").cache()
    store = SnapshotStore(spark, str(tmp_path / "store"))
    publish_index(store, model)
    asked = spark.createDataFrame([(t,) for t in [*TERMS, None, "glass"]], "term string")
    got = {}
    for r in search_terms(store, asked).collect():
        assert r.id not in got.setdefault(r.term, {})
        got[r.term][r.id] = (r.title, r.year, r.artist_name)
    for term in TERMS:
        hit = matches_ci("genre", term) | matches_ci("title", term) | matches_ci("artist_name", term)
        want = {r.id: (r.title, r.year, r.artist_name) for r in albums.where(hit).collect()}
        assert got.get(term, {}) == want, term
    assert got["\\"] and got["É"] and "zzz" not in got
    assert search_terms(store, asked.limit(0)).isEmpty()


def test_few_terms_read_few_pieces(spark, small_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    publish_index(store, build_model_b(flat_catalog(spark, small_dir)))
    pieces = store.read("search_piece")
    plan = pieces.where("piece = 'gla'")._jdf.queryExecution().toString()
    assert "EqualTo(piece,gla)" in plan
    sizes = {r.piece: r.texts for r in store.read("search_piece_size").collect()}
    assert sizes[""] == store.read("search_text").count() == pytest.approx(max(sizes.values()))
