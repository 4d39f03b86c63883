"""Order documents so that every stretch of the corpus follows target source weights.

Each source is cut into blocks of equal text volume.  Slots of one block each are dealt in
rounds: within a round, the i-th of a source's c blocks is released after i/c of the round
and due after (i+1)/c of it, and every slot goes to the released block that is due first.
That keeps each source less than one block from its share at any time.  A round's schedule
depends only on how many blocks each source puts in, so it is worked out once for all
rounds alike, and documents find their slot by joining two small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.workspace import shared_root

BLOCK_CHARS = 1 << 16
#: Blocks that all sources together put into a full round, about.
ROUND_BLOCKS = 100
#: Documents of one source that are numbered together, on average at most.
ROWS_PER_GROUP = 2000


def balanced_weights(volumes: DataFrame) -> DataFrame:
    """``source, weight``: shares that follow the square root of each source's volume.

    Small sources come to count for more than their volume, large ones for less.
    """
    root = F.sqrt("volume")
    share = root / F.sum(root).over(Window.partitionBy())
    return volumes.select("source", F.greatest(F.lit(1), F.round(share * ROUND_BLOCKS)).cast("long").alias("weight"))


def round_schedules(sources: DataFrame) -> DataFrame:
    """Slots of every kind of round: ``source, first_round, turn, rounds_from, slots, slot``.

    ``sources`` has one row per source with its ``weight`` (blocks per round) and ``blocks``.
    ``first_round`` names the first of a run of equal rounds, ``slots`` their length,
    ``rounds_from`` the slots before that run, and ``turn`` counts the source's blocks in a
    round.  The result has fewer than 2 x sources x weights rows, whatever the corpus.
    """
    listed = sources.agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("all"))
    full = F.transform("all", lambda s: F.floor(s["blocks"] / s["weight"]))
    starts = F.array_distinct(F.flatten(F.array(F.array(F.lit(0).cast("long")), full, F.transform(full, lambda r: r + 1))))
    runs = listed.select("all", F.explode(starts).alias("first_round"))
    left = lambda s: s["blocks"] - F.col("first_round") * s["weight"]
    runs = runs.select(
        "all",
        "first_round",
        F.transform("all", lambda s: F.greatest(F.lit(0), F.least(s["weight"], left(s)))).alias("counts"),
        F.aggregate("all", F.lit(0).cast("long"), lambda n, s: n + F.least(s["blocks"], F.col("first_round") * s["weight"])).alias("rounds_from"),
    ).withColumn("slots", F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + c))
    # One slot after another: the state is how many blocks each source has had, and the order so far.
    earliest_due = F.expr(
        """
        aggregate(
          sequence(0L, slots - 1),
          named_struct('had', transform(counts, c -> 0L), 'order', cast(array() AS array<struct<source: int, turn: bigint>>)),
          (state, t) -> transform(
            array(array_min(transform(
              filter(sequence(0, size(counts) - 1), i -> state.had[i] < counts[i] AND (state.had[i] * slots) div counts[i] <= t),
              i -> named_struct('due', ((state.had[i] + 1) * slots + counts[i] - 1) div counts[i], 'i', i)
            )).i),
            i -> named_struct(
              'had', transform(state.had, (n, k) -> if(k = i, n + 1, n)),
              'order', concat(state.order, array(named_struct('source', i, 'turn', state.had[i])))
            )
          )[0],
          state -> state.order
        )
        """
    )
    dealt = runs.where("slots > 0").select("*", F.posexplode(earliest_due).alias("slot", "next"))
    return dealt.select(
        F.col("all")[F.col("next.source")]["source"].alias("source"),
        "first_round", F.col("next.turn").alias("turn"), "rounds_from", "slots", "slot",
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every row of ``docs`` as ``document``, with its place in the mixed order.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``weights`` has a positive integer
    ``weight`` for each ``source`` (1 where it names none); without it, see
    :func:`balanced_weights`.  Adds ``slot``, the block's place in the corpus, ``progress``,
    the share of all blocks before it, and ``volume_before``, the source's characters before
    this document, which orders a block.
    While all sources last, the first n slots hold each source's share of n to within one
    block; after a source ends, the others keep their proportions.  Documents of a source
    come in a pseudo-random order.  No row is left out or repeated; a null source is a
    source of its own, and null or empty texts count as one character.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("draw"),
    )
    groups = 1 + docs.count() // ROWS_PER_GROUP
    rows = rows.withColumn("part", F.pmod("draw", F.lit(groups)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("volume")).checkpoint()
    volumes = parts.groupBy("source").agg(F.sum("volume").alias("volume"))
    before = F.sum("volume").over(Window.partitionBy("source").orderBy("part")) - F.col("volume")
    weights = balanced_weights(volumes) if weights is None else weights.select(F.coalesce("source", F.lit("")).alias("source"), "weight")
    sources = volumes.join(weights, "source", "left").select(
        "source",
        F.coalesce("weight", F.lit(1)).cast("long").alias("weight"),
        F.expr(f"(volume - 1) div {block_chars} + 1").alias("blocks"),
    ).checkpoint()
    schedule = round_schedules(sources).checkpoint()
    runs = schedule.groupBy("source").agg(F.collect_set("first_round").alias("runs")).join(sources.select("source", "weight"), "source")
    parts = parts.select("source", "part", before.alias("before")).join(runs, "source")
    within = Window.partitionBy("source", "part").orderBy("draw", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        rows.withColumn("within", running)
        .join(parts, ["source", "part"])
        .withColumn("volume_before", F.col("before") + F.col("within"))
        .withColumn("block", F.expr(f"volume_before div {block_chars}"))
        .withColumn("round", F.expr("block div weight"))
        .withColumn("turn", F.expr("block % weight"))
        .withColumn("first_round", F.array_max(F.filter("runs", lambda r: r <= F.col("round"))))
        .join(schedule, ["source", "first_round", "turn"])
    )
    slot = F.col("rounds_from") + (F.col("round") - F.col("first_round")) * F.col("slots") + F.col("slot")
    total = sources.agg(F.sum("blocks")).first()[0] or 1
    return placed.select("document", slot.alias("slot"), (slot / total).alias("progress"), "volume_before")


def with_mixed_place(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mixed_place``, from which :func:`by_mixed_place` restores the mixed order."""
    return mix_sources(docs).select("document.*", F.struct("progress", "slot", "volume_before").alias("mixed_place"))


def by_mixed_place(placed: DataFrame) -> DataFrame:
    """Rows with a ``mixed_place``, laid out in the mixed order from partition to partition.

    Files don't keep an order among themselves when they are read, so readers of a stored
    table call this again.
    """
    partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = placed.repartitionById(partitions, F.floor(F.col("mixed_place.progress") * partitions).cast("int"))
    return laid.sortWithinPartitions("mixed_place.slot", "mixed_place.volume_before")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns, laid out in the mixed order from partition to partition."""
    return by_mixed_place(with_mixed_place(docs)).drop("mixed_place")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a corpus mixed by balanced source weights."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "document.source", "slot", "volume_before")
