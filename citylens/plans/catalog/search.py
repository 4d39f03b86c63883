"""Text index of the catalog, and keyword search of many terms at once.

A search for any part of a name would otherwise read every name for every term.  The index
lists, for each piece of one to three letters, the texts that hold it.  A term is looked up
by its rarest piece alone, and the few texts found there are then matched in full, so the
answers equal those of a plain search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.text import matches_ci
from citylens.operators.keys import assign_dense_ids
from citylens.plans.catalog.models import ModelB, model_b
from citylens.sources.sinks import SnapshotStore
from citylens.workspace import new_run_folder

PIECE = 3


def text_pieces(text: Column) -> Column:
    """All distinct pieces of up to :data:`PIECE` letters of ``text``, the empty one included."""
    of_size = lambda size: F.when(
        F.length(text) >= size, F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size)))
    ).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(F.lit("")), *[of_size(n) for n in range(1, PIECE + 1)]))


def term_pieces(term: Column) -> Column:
    """Pieces that every text matching ``term`` must hold; ``%`` and ``_`` stand for other text."""
    runs = F.filter(F.split(F.lower(term), "[%_]+"), lambda run: run != "")
    long_run = lambda run: F.transform(F.sequence(F.lit(1), F.length(run) - PIECE + 1), lambda i: F.substring(run, i, F.lit(PIECE)))
    pieces = F.flatten(F.transform(runs, lambda run: F.when(F.length(run) > PIECE, long_run(run)).otherwise(F.array(run))))
    return F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit("")))


def publish_index(store: SnapshotStore, model: ModelB) -> None:
    """Write the albums of ``model`` together with the search index over their genres, titles and artists.

    ``search_text`` numbers the distinct lower-cased texts, ``search_owner`` names the albums of
    each, and ``search_piece`` the texts of each piece, sorted so that a lookup of few pieces
    skips most of the file.  Albums without a genre can't be found, as in the plain search.
    """
    albums = model.album.select("id", "title", "year", "artist_name").join(model.album_genre.select(F.col("album_id").alias("id")), "id", "left_semi")
    named = albums.select(F.col("id").alias("album_id"), F.explode(F.array("title", "artist_name")).alias("text"))
    owned = named.unionByName(model.album_genre.select("album_id", F.col("genre").alias("text")))
    owned = owned.where("text IS NOT NULL").select("album_id", F.lower("text").alias("text")).distinct().checkpoint()
    texts = assign_dense_ids(owned.select("text").distinct(), ["text"], id_col="text_id").select("text_id", "text")
    pieces = texts.select(F.explode(text_pieces(F.col("text"))).alias("piece"), "text_id")
    store.publish(
        {
            "album": albums,
            "search_text": texts,
            "search_owner": owned.join(texts, "text").select("text_id", "album_id"),
            "search_piece": pieces.repartitionByRange("piece", "text_id").sortWithinPartitions("piece", "text_id"),
            "search_piece_size": pieces.groupBy("piece").agg(F.count("*").alias("texts")),
        }
    )


def search_terms(store: SnapshotStore, terms: DataFrame) -> DataFrame:
    """``term, id, title, year, artist_name`` of every album that a keyword search for each term finds.

    ``terms`` has a column ``term``; nulls find nothing and repeats are answered once.
    """
    asked = terms.select("term").where("term IS NOT NULL").distinct()
    sizes = store.read("search_piece_size")
    rarest = (
        asked.select("term", F.explode(term_pieces(F.col("term"))).alias("piece"))
        .join(sizes, "piece", "left")
        .groupBy("term")
        .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "piece")).alias("rarest"))
        .select("term", "rarest.piece")
    )
    candidates = rarest.join(store.read("search_piece"), "piece").join(store.read("search_text"), "text_id")
    hits = candidates.where(matches_ci("text", F.col("term"))).join(store.read("search_owner"), "text_id")
    found = hits.select("term", F.col("album_id").alias("id")).distinct()
    return found.join(store.read("album"), "id").select("term", "id", "title", "year", "artist_name")


def search_many(spark: SparkSession, data_dir: str, terms: DataFrame) -> DataFrame:
    """Index the catalog and answer all ``terms``; the index stays beside the album table for later searches."""
    store = SnapshotStore(spark, new_run_folder(spark, "catalog_search"))
    publish_index(store, model_b(spark, data_dir))
    return search_terms(store, terms)
