"""Iterative graph algorithms as DataFrame loops.

Each round is a join of the current frontier with the edge table plus a combinable
aggregate; the loop stops when nothing changes, and every round is cut from its
lineage by a reliable checkpoint in the session's shared folder, so a lost executor
recomputes one round, not the whole history.  Only one count per round reaches the
driver.

Graphs are tables ``edges(src, dst)`` of long node ids (directed; add both directions
for an undirected graph) and, for walks, ``nodes(id, lat, lon)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.functions.geometry import planar_distance
from citylens.workspace import join_path, new_run_folder, shared_root

#: Joins that an iterative search chains before it cuts its lineage.
STEPS_PER_CHECKPOINT = 8


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def cheapest_fewest_hops(links: DataFrame, trips: DataFrame) -> DataFrame:
    """For each trip the path with the fewest nodes; among those the cheapest, then the smallest by its ids.

    ``links`` has ``src, dst, costs``, both ways, with one cost for each layer (such as an hour
    of the day); ``trips`` has ``src, dst, layer``.  Returns ``src, dst, layer, path, cost``;
    unreachable trips are absent; src = dst gives a one-node path.

    A search back from all goals at once notes for each node its next one on the way.  It ends
    when every start is reached or nothing new is found.  As links go both ways, only the last
    two rounds can hold a node that turns up again.
    """
    spark = links.sparkSession
    folder = join_path(new_run_folder(spark, "fewest_hops"), "hops")
    ahead = links.select(F.col("dst").alias("node"), F.col("src").alias("before"), "costs").checkpoint()
    cost_type = ahead.schema["costs"].dataType.elementType.simpleString()
    wanted = trips.select("src", "dst", "layer").where("src IS NOT NULL AND dst IS NOT NULL").distinct().checkpoint()
    goal = ["dst", "layer"]
    reader = spark.read.schema(f"dst long, layer int, node long, next long, cost {cost_type}")
    start = [F.col("dst").alias("node"), F.lit(None).cast("long").alias("next"), F.lit(0).cast(cost_type).alias("cost")]
    level, last, pending, hops = wanted.select(*goal, *start).distinct(), None, wanted, 0
    while True:
        level.write.parquet(join_path(folder, f"hops={hops}"))
        level = reader.parquet(join_path(folder, f"hops={hops}"))
        pending = pending.join(level.select(*goal, F.col("node").alias("src")), ["src", *goal], "left_anti").checkpoint()
        if level.isEmpty() or pending.isEmpty():
            break
        step = level.join(pending.select(*goal).distinct(), goal, "left_semi").join(ahead, "node")
        cost = (F.col("cost") + F.get("costs", F.col("layer"))).alias("cost")
        best = F.min(F.struct(cost, F.col("node").alias("next"))).alias("best")
        fresh = step.groupBy(*goal, F.col("before").alias("node")).agg(best).select(*goal, "node", "best.next", "best.cost")
        known = level.select(*goal, "node") if last is None else level.select(*goal, "node").unionByName(last.select(*goal, "node"))
        level, last = fresh.join(known, [*goal, "node"], "left_anti"), level
        hops += 1
    # The next node of a path is always one hop nearer to the goal, so each round needs the nodes of one distance only.
    paths = wanted.select("src", *goal, F.col("src").alias("node"), F.array().cast("array<long>").alias("path"), F.lit(None).cast(cost_type).alias("cost"))
    for distance in range(hops, -1, -1):
        near = reader.parquet(join_path(folder, f"hops={distance}")).select(*goal, "node", "next", F.col("cost").alias("rest"), F.lit(True).alias("reached"))
        paths = paths.join(near, [*goal, "node"], "left").select(
            "src",
            *goal,
            F.when(F.col("reached"), F.col("next")).otherwise(F.col("node")).alias("node"),
            F.when(F.col("reached"), F.concat("path", F.array("node"))).otherwise(F.col("path")).alias("path"),
            F.when(F.size("path") == 0, F.col("rest")).otherwise(F.col("cost")).alias("cost"),
        ).checkpoint()
    return paths.where(F.size("path") > 0).select("src", *goal, "path", "cost")


def fewest_hop_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each (src, dst) of ``pairs``, the path with the fewest nodes, smallest ids first: (src, dst, path)."""
    free = edges.select("src", "dst").distinct().withColumn("costs", F.array(F.lit(0).cast("long")))
    return cheapest_fewest_hops(free, pairs.withColumn("layer", F.lit(0))).select("src", "dst", "path")


def cheapest_walks(links: DataFrame, trips: DataFrame) -> DataFrame:
    """Walks that always take the cheapest link to an unvisited node, cut where they reach a trip's goal.

    Takes and returns the same columns as :func:`cheapest_fewest_hops`; ties go to the smaller
    id, and trips whose walk misses the goal are absent.  The goal never steers a walk, so all
    trips from one start share it.  All walks advance together, one join with the adjacency
    table a step and :data:`STEPS_PER_CHECKPOINT` steps a checkpoint, until no goal is left or
    no node unvisited.
    """
    spark = links.sparkSession
    folder = join_path(new_run_folder(spark, "cheapest_walks"), "walks")
    near = links.groupBy(F.col("src").alias("node")).agg(F.collect_list(F.struct("dst", "costs")).alias("nbrs")).checkpoint()
    cost_type = links.schema["costs"].dataType.elementType.simpleString()
    wanted = trips.select("src", "dst", "layer").where("src IS NOT NULL AND dst IS NOT NULL").distinct().checkpoint()
    start = ["src", "layer"]
    live = wanted.select(*start).distinct().select(
        *start, F.col("src").alias("node"), F.array("src").alias("path"), F.array(F.lit(0).cast(cost_type)).alias("spent")
    )
    while True:
        live = live.checkpoint()
        arrived = wanted.join(live, start).withColumn("n", F.array_position("path", F.col("dst")).cast("int")).where("n > 0")
        arrived = arrived.select(*start, "dst", F.slice("path", F.lit(1), F.col("n")).alias("path"), F.get("spent", F.col("n") - 1).alias("cost"))
        arrived.write.mode("append").parquet(folder)
        wanted = wanted.join(arrived.select(*start, "dst"), [*start, "dst"], "left_anti").checkpoint()
        live = live.where("node IS NOT NULL").join(wanted.select(*start).distinct(), start, "left_semi")
        if live.isEmpty():
            return spark.read.schema(f"src long, layer int, dst long, path array<long>, cost {cost_type}").parquet(folder)
        for _ in range(STEPS_PER_CHECKPOINT):
            unvisited = F.filter("nbrs", lambda n: ~F.array_contains("path", n["dst"]))
            offers = F.transform(unvisited, lambda n: F.struct(F.get(n["costs"], F.col("layer")).alias("cost"), n["dst"].alias("id")))
            stepped = live.join(near, "node", "left").select(*start, "path", "spent", F.array_min(offers).alias("to"))
            spent = F.when(F.col("to").isNotNull(), F.element_at("spent", -1) + F.col("to.cost"))
            live = stepped.select(
                *start,
                F.col("to.id").alias("node"),
                F.concat("path", F.array_compact(F.array("to.id"))).alias("path"),
                F.concat("spent", F.array_compact(F.array(spent))).alias("spent"),
            )


def greedy_walks(nodes: DataFrame, edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Nearest-unvisited-neighbour walks from ``src`` up to ``dst``: (src, dst, path, cost) by planar distance."""
    a = nodes.select(F.col("id").alias("src"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    b = nodes.select(F.col("id").alias("dst"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    dist = planar_distance(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2"))
    links = edges.select("src", "dst").distinct().join(a, "src").join(b, "dst").select("src", "dst", F.array(dist).alias("costs"))
    return cheapest_walks(links, pairs.withColumn("layer", F.lit(0))).select("src", "dst", "path", "cost")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node id reachable, both ways.

    Min-label propagation with pointer jumping: every round each node takes the
    smallest label among itself and its neighbours, then the label of that label.  It
    stops when no label changes; jumping makes the number of rounds grow with the
    logarithm of a component's diameter rather than with the diameter.
    """
    shared_root(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = _cut(both)
    labels = _cut(nodes.select(F.col("id").alias("node"), F.col("id").alias("label")))
    while True:
        offered = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        best = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("label"), F.col("label").alias("_via"))
        jumped = _cut(
            best.join(hop, "label", "left").select("node", F.least("label", F.coalesce("_via", "label")).alias("label"))
        )
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") < F.col("_old"))
        if changed.isEmpty():
            return jumped.select("node", F.col("label").alias("component"))
        labels = jumped
