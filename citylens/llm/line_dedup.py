"""Remove lines that an earlier document, or an earlier line, already holds.

Lines that differ by one edit are found by their deletion neighbourhood: two lines differ by
a replaced character exactly when deleting one character at the same place leaves the same
text, and by an added one when deleting a character from the longer leaves the shorter.
Every such variant becomes a hashed key, and equal keys meet in one group.  Only lines
that share an unchanged half with another line can be that close, so only they are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.tables import if_small
from citylens.workspace import shared_root

#: Shorter lines are only compared for equality, unless a caller sets another length.
NEAR_LENGTH = 20


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _halves(line: Column) -> Column:
    """Keys of which two lines within one edit share at least one.

    The edit leaves the first or the second half of the shorter line intact, so each line
    gives the halves it would have as the shorter and as the longer one.
    """
    keys = []
    for size in (F.length(line), F.length(line) - 1):
        half = (size / 2).cast("int")
        keys.append(F.xxhash64(size, F.lit("start"), F.substring(line, F.lit(1), half)))
        keys.append(F.xxhash64(size, F.lit("end"), F.right(line, size - half)))
    return F.array(*keys)


def near_repeats(lines: DataFrame) -> DataFrame:
    """``key`` of every line that is within one edit of an earlier one.

    ``lines`` has distinct lines as ``key`` (long), ``first`` (an ordering value) and
    ``line``.  Groups hold lines equal but for one character, so they stay small.
    """
    cut = F.explode(F.sequence(F.lit(1), F.length("line"))).alias("at")
    rest = F.concat(F.expr("substring(line, 1, at - 1)"), F.expr("substring(line, at + 1)"))
    cuts = lines.select("key", "first", "line", cut).select("key", "first", "at", rest.alias("rest"))
    me = F.struct("first", "key").alias("me")
    replaced = cuts.select(me, F.xxhash64("rest", "at").alias("variant"), F.lit("replaced").alias("role"))
    longer = cuts.select(me, F.xxhash64("rest").alias("variant"), F.lit("longer").alias("role"))
    shorter = lines.select(me, F.xxhash64("line").alias("variant"), F.lit("shorter").alias("role"))
    group = Window.partitionBy("variant")
    partner = F.lit(None)
    for role, other in (("replaced", "replaced"), ("longer", "shorter"), ("shorter", "longer")):
        partner = F.when(F.col("role") == role, F.min(F.when(F.col("role") == other, F.col("me"))).over(group)).otherwise(partner)
    found = (
        replaced.union(longer)
        .union(shorter)
        .withColumn("partner", partner)
        .where(F.col("partner") < F.col("me"))
        .select(F.col("me.key").alias("key"), F.col("partner.key").alias("other"))
        .distinct()
    )
    texts = lines.select("key", "line")
    checked = found.join(texts, "key").join(texts.select(F.col("key").alias("other"), F.col("line").alias("earlier")), "other")
    return checked.where(F.levenshtein("line", "earlier") <= 1).select("key").distinct()


def repeated_lines(docs: DataFrame, near_length: int = NEAR_LENGTH) -> DataFrame:
    """``doc_id`` and ``removed``, the 0-based numbers of its lines that repeat earlier ones."""
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    exploded = texts.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line")).select(
        "doc_id", "at", F.trim("line").alias("line")
    )
    filled = exploded.where("line <> ''").withColumn("key", F.xxhash64("line"))
    place = F.struct("doc_id", "at")
    near = F.when(F.length("line") >= near_length, _halves(F.col("line")))
    distinct = (
        filled.select("key", place.alias("place"), near.alias("halves"))
        .groupBy("key")
        .agg(F.min("place").alias("first"), F.count("*").alias("times"), F.any_value("halves").alias("halves"))
        .checkpoint()
    )
    halves = distinct.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    close = halves.join(shared, "half").select("key").distinct().join(distinct.select("key", "first"), "key").checkpoint()
    wanted = filled.select("key", "line", place.alias("first")).join(if_small(close), ["key", "first"])
    later = near_repeats(wanted.dropDuplicates(["key"]).checkpoint())
    again = (
        distinct.select("key", "first", "times")
        .join(later.withColumn("near", F.lit(True)), "key", "left")
        .where("times > 1 or near")
        .select("key", "near", F.when(F.col("near").isNull(), F.col("first")).alias("kept"))
        .checkpoint()
    )
    repeats = filled.select("key", "doc_id", "at").join(if_small(again), "key")
    gone = repeats.where(F.col("near").isNotNull() | (place != F.col("kept")))
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("removed")).checkpoint()


def dedup_lines(docs: DataFrame, near_length: int = NEAR_LENGTH) -> DataFrame:
    """``docs`` with the same rows and columns, less the lines that repeat an earlier one.

    Lines are compared without outer spaces; of equal lines, and of lines of at least
    ``near_length`` characters within one edit, the first by ``doc_id`` and place stays.  Blank lines stay.  A
    text may end up empty; null texts stay null.  Rows that share a ``doc_id`` count as one
    document, and rows without one are left alone.
    """
    removed = repeated_lines(docs, near_length)
    removed = if_small(removed, removed.agg(F.sum(1 + F.size("removed"))).first()[0] or 0)
    rows = docs.select(F.struct("*").alias("document"), "doc_id")
    # One array holds the lines, so that they are split once and then taken by their numbers.
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    kept = F.transform(F.array(_lines(F.col("document.text"))), lambda lines: F.array_join(F.transform(left(lines), lambda at: lines[at]), "\n"))
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(kept[0])
    joined = rows.join(removed, "doc_id", "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one."""
    return dedup_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
