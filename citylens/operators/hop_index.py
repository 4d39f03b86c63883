"""A stored index of hop counts: the distance between any two nodes from one join.

Every node keeps a short list of hubs with the hops to each.  Any two nodes that can reach
each other share a hub on a shortest path between them, so the smallest sum over shared
hubs is their distance.  Nodes are ranked, and a node is a hub of another one exactly if no
higher-ranked node lies on any shortest path between the two; no entry is superfluous then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.workspace import join_path, new_run_folder, shared_root

INDEX = "node_id long, hub_id long, hub_rank long, hops int"


def ranked_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node_id, rank``: busy crossings rank highest, and others in a scattered but fixed order.

    The scatter matters: along a road without crossings, ranks in order would give every
    node all later ones as hubs, and scattered ones only a few.
    """
    degree = edges.groupBy(F.col("src").alias("node_id")).agg(F.count_distinct("dst").alias("degree"))
    scatter = F.xxhash64("node_id").bitwiseAND(F.lit((1 << 40) - 1))
    busy = F.greatest(F.least(F.coalesce("degree", F.lit(0)), F.lit(1023)) - 2, F.lit(0))
    ranks = nodes.select(F.col("id").alias("node_id")).join(degree, "node_id", "left")
    return ranks.select("node_id", (F.shiftleft(busy.cast("long"), 40) + scatter).alias("rank"))


def build_hop_index(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node_id, hub_id, hops`` for all ``nodes`` (id) under ``edges`` (src, dst, both ways).

    All hubs search outwards together, one hop a round.  A node that a hub reaches is left out,
    and not searched beyond, if it ranks higher or if hubs found in earlier rounds already
    give a distance that is no longer.  Rounds end when nothing new is found; each is written,
    so a lost executor repeats one round.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    folder = join_path(new_run_folder(spark, "hop_index"), "rounds")
    ranks = ranked_nodes(nodes, edges).checkpoint()
    steps = edges.select("src", "dst").distinct().join(ranks.withColumnsRenamed({"node_id": "dst", "rank": "dst_rank"}), "dst").checkpoint()
    found = ranks.select("node_id", F.col("node_id").alias("hub_id"), F.col("rank").alias("hub_rank"), F.lit(0).alias("hops"))
    hops = 0
    while True:
        found.write.parquet(join_path(folder, f"round={hops}"))
        found = spark.read.schema(INDEX).parquet(join_path(folder, f"round={hops}"))
        index = spark.read.schema(INDEX).parquet(folder)
        if found.isEmpty():
            return index.select("node_id", "hub_id", "hops")
        hops += 1
        higher = (F.col("hub_rank") > F.col("dst_rank")) | ((F.col("hub_rank") == F.col("dst_rank")) & (F.col("hub_id") > F.col("dst")))
        reached = found.join(steps, found["node_id"] == steps["src"]).where(higher).select(F.col("dst").alias("node_id"), "hub_id", "hub_rank").distinct()
        from_hub = index.select(F.col("node_id").alias("hub_id"), F.col("hub_id").alias("via"), F.col("hops").alias("first"))
        to_node = index.select("node_id", F.col("hub_id").alias("via"), F.col("hops").alias("second"))
        known = reached.join(from_hub, "hub_id").join(to_node, ["node_id", "via"]).where(F.col("first") + F.col("second") <= hops)
        found = reached.join(known.select("node_id", "hub_id"), ["node_id", "hub_id"], "left_anti").withColumn("hops", F.lit(hops))


def look_up_hops(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``src, dst, hops`` of each distinct pair, from the index alone; unreachable pairs are absent."""
    asked = pairs.select("src", "dst").distinct()
    start = index.select(F.col("node_id").alias("src"), "hub_id", F.col("hops").alias("first"))
    goal = index.select(F.col("node_id").alias("dst"), "hub_id", F.col("hops").alias("second"))
    return asked.join(start, "src").join(goal, ["dst", "hub_id"]).groupBy("src", "dst").agg(F.min(F.col("first") + F.col("second")).alias("hops"))
