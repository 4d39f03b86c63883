"""Album edits replayed one after another, keeping every version an album ever had.

Unlike a batch in which each album may be edited once, a replay lets later edits build on
earlier ones: an album inserted by one change can be modified and deleted by others.  It
still needs no loop over the changes.  Whether an insert or a delete is accepted doesn't
depend on the albums, so ids of new albums and the end of every album follow from ordering
and one aggregate each; a modification is then accepted if it falls within its album's life.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.operators.keys import assign_dense_ids
from citylens.plans.catalog.changes import album_changes, check_values
from citylens.plans.catalog.models import ModelB, model_b
from citylens.sources.sinks import SnapshotStore
from citylens.workspace import new_run_folder, shared_root

VALUES = ["title", "artist_name", "year", "genres"]


@dataclass
class History:
    versions: DataFrame  # album_id, version, title, artist_name, year, genres, valid_from, valid_to
    rejected: DataFrame  # the changes as submitted, and reasons


def first_versions(model: ModelB) -> DataFrame:
    """The albums of ``model`` as ``album_id`` and :data:`VALUES`."""
    genres = model.album_genre.groupBy("album_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    names = model.artist.select(F.col("id").alias("artist_id"), F.col("name").alias("artist_name"))
    albums = model.album.select(F.col("id").alias("album_id"), "artist_id", "title", "year").join(names, "artist_id")
    return albums.join(genres, "album_id", "left").select(
        "album_id", "title", "artist_name", "year", F.coalesce("genres", F.array().cast("array<string>")).alias("genres")
    )


def replay_changes(changes: DataFrame, model: ModelB) -> History:
    """Apply ``changes`` to the albums of ``model`` in order of ``submitted_at``, then ``change_id``.

    A new album gets the highest id ever given plus one.  A modification must name an album
    that exists at that moment; deleting one that doesn't changes nothing.  ``valid_from`` and
    ``valid_to`` are the times of the changes that made and ended a version, null for the
    first albums and for current versions.  Versions are numbered by their place in one
    distributed sort, so an album with very many edits doesn't meet in one task.
    """
    shared_root(changes.sparkSession)
    checked = check_values(changes, model).withColumn("at", F.struct("submitted_at", "change_id")).checkpoint()
    valid = checked.where(F.size("faults") == 0)
    values = ["title", "artist_name", F.col("new_year").alias("year"), F.array_sort("genre_items").alias("genres")]
    old = first_versions(model).withColumn("at", F.lit(None).cast(checked.schema["at"].dataType)).checkpoint()
    added = assign_dense_ids(
        valid.where("op = 'insert'").select("submitted_at", F.col("at.change_id").alias("change_id"), "at", *values),
        ["submitted_at", "change_id"],
        id_col="album_id",
        start=old.agg(F.coalesce(F.max("album_id"), F.lit(0)) + 1).scalar(),
    )
    made = old.unionByName(added.select(*old.columns)).checkpoint()

    lives = made.select("album_id", F.col("at").alias("born"))
    deletes = valid.where("op = 'delete'").select("album_id", "at")
    ends = lives.join(deletes, "album_id").where("born IS NULL OR at > born").groupBy("album_id").agg(F.min("at").alias("ended"))
    lives = lives.withColumn("known", F.lit(True)).join(ends, "album_id", "left")
    alive = F.expr("known AND (born IS NULL OR at > born) AND (ended IS NULL OR at < ended)")
    modifies = checked.where("op = 'modify'").join(lives, "album_id", "left").withColumn("alive", F.coalesce(alive, F.lit(False))).checkpoint()

    edited = modifies.where(F.col("alive") & (F.size("faults") == 0)).select("album_id", *values, "at")
    placed = assign_dense_ids(made.unionByName(edited), ["album_id", F.col("at").asc_nulls_first()], id_col="place")
    firsts = placed.groupBy("album_id").agg(F.min("place").alias("first"))
    following = placed.select("album_id", (F.col("place") - 1).alias("place"), F.col("at.submitted_at").alias("replaced_at"))
    versions = placed.join(firsts, "album_id").join(following, ["album_id", "place"], "left").join(ends, "album_id", "left").select(
        "album_id",
        (F.col("place") - F.col("first") + 1).cast("int").alias("version"),
        *VALUES,
        F.col("at.submitted_at").alias("valid_from"),
        F.coalesce("replaced_at", "ended.submitted_at").alias("valid_to"),
    )

    missing = F.when(F.col("album_id").isNotNull() & ~F.col("alive"), F.lit("unknown_album"))
    reasons = F.array_sort(F.concat("faults", F.array_compact(F.array(missing))))
    judged = modifies.select(*changes.columns, reasons.alias("reasons")).unionByName(
        checked.where("op IS NULL OR op <> 'modify'").select(*changes.columns, F.array_sort("faults").alias("reasons"))
    )
    return History(versions, judged.where(F.size("reasons") > 0))


def album_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every album after all submitted changes; rejected ones are written apart."""
    history = replay_changes(album_changes(spark, data_dir), model_b(spark, data_dir))
    store = SnapshotStore(spark, new_run_folder(spark, "album_history"))
    store.publish({"album_versions": history.versions, "rejected_changes": history.rejected})
    return store.read("album_versions")
