"""Road graph with the traffic of every hour on its links, and routes by that traffic.

The graph comes from count records alone: each counted stretch links the two corners at its
ends.  Every link carries one volume per hourly slot, so a route can be priced for the hour
of the trip without building a graph for each hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.slots import cell_long
from citylens.functions.streets import street_key, unordered_pair
from citylens.operators.graph import cheapest_fewest_hops, cheapest_walks
from citylens.operators.keys import assign_dense_ids
from citylens.operators.relational import distinct_rows
from citylens.plans.roads.network import resolve_requests, route_requests
from citylens.plans.traffic.counts import STREET_KEY_SQL_EXPR, complete_record, complete_record_sql, counts_wide
from citylens.sources.schemas import COUNTS_WIDE, hourly_slot_names
from citylens.sources.sinks import SnapshotStore
from citylens.sources.tables import read_json_records
from citylens.workspace import new_run_folder

LINK = ["street", "cross_a", "cross_b"]
#: Start of the hour whose traffic counts for trips without a usable hour.
USUAL_HOUR = 21


@dataclass
class CongestionGraph:
    streets: DataFrame  # street_key
    corners: DataFrame  # id, a, b
    links: DataFrame  # street, cross_a, cross_b, volumes (one per hour, from midnight)


def build_congestion_graph(records: DataFrame) -> CongestionGraph:
    """Streets, corners and links of count records, equal records counted once.

    A record links the corners at its two ends, whatever its direction.  If one of its fields
    is missing or no whole number, it still makes its link but adds no vehicles.  Corners
    that are linked to nothing are kept.
    """
    keys = [street_key(c).alias(k) for c, k in (("road", "street"), ("fromroad", "k_from"), ("toroad", "k_to"))]
    volumes = F.when(complete_record(records), F.array(*[cell_long(s) for s in hourly_slot_names()]))
    once = distinct_rows(records, [*keys, volumes.alias("volumes")])
    cross_a, cross_b = unordered_pair(F.col("k_from"), F.col("k_to"))
    stretches = (
        once.select("street", cross_a.alias("cross_a"), cross_b.alias("cross_b"), "volumes")
        .groupBy(*LINK)
        .agg(F.array(*[F.coalesce(F.sum(F.col("volumes")[h]), F.lit(0)) for h in range(24)]).alias("volumes"))
        .checkpoint()
    )
    a, b = unordered_pair(F.col("street"), F.col("cross"))
    corners = stretches.select("street", F.explode(F.array("cross_a", "cross_b")).alias("cross")).select(a.alias("a"), b.alias("b")).distinct()
    streets = stretches.select(F.explode(F.array(*LINK)).alias("street_key")).distinct()
    return CongestionGraph(streets, assign_dense_ids(corners, ["a", "b"]).select("id", "a", "b"), stretches.where("cross_a <> cross_b"))


def congestion_links(spark: SparkSession, records: str) -> DataFrame:
    """Build and write the graph from JSON count records in the files at ``records``; one row per link and slot."""
    graph = build_congestion_graph(read_json_records(spark, records, COUNTS_WIDE))
    store = SnapshotStore(spark, new_run_folder(spark, "congestion_graph"))
    store.publish({"streets": graph.streets, "corners": graph.corners, "links": graph.links})
    slots = F.arrays_zip(F.array(*map(F.lit, hourly_slot_names())).alias("slot"), F.col("volumes").alias("volume"))
    return store.read("links").select(*LINK, F.inline(slots)).toDF(*LINK, "slot", "volume")


def directed_links(graph: CongestionGraph) -> DataFrame:
    """The graph's links both ways between corner ids: ``src, dst, costs``."""
    ends = graph.links
    for end in "ab":
        low, high = unordered_pair(F.col("street"), F.col(f"cross_{end}"))
        ids = graph.corners.select(F.col("id").alias(f"id_{end}"), F.col("a").alias("low"), F.col("b").alias("high"))
        ends = ends.withColumn("low", low).withColumn("high", high).join(ids, ["low", "high"]).drop("low", "high")
    there = ends.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"), F.col("volumes").alias("costs"))
    back = ends.select(F.col("id_b").alias("src"), F.col("id_a").alias("dst"), F.col("volumes").alias("costs"))
    return there.unionByName(back)


def route_congestion_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two routes per request with the traffic on them in the hour of the trip.

    ``greedy`` always takes the emptiest stretch to a new corner; ``fewest_hops`` has the
    fewest corners and of those routes the least traffic.  Without a route the path is empty.
    """
    graph = build_congestion_graph(counts_wide(spark, data_dir))
    links = directed_links(graph).checkpoint()
    hour = F.when(F.col("depart_hour").between(0, 23), F.col("depart_hour")).otherwise(USUAL_HOUR).cast("int")
    trips = resolve_requests(route_requests(spark, data_dir), graph.corners, "depart_hour").select(
        "request_id", F.col("from_node").alias("src"), F.col("to_node").alias("dst"), hour.alias("layer")
    ).checkpoint()
    found = [
        trips.join(search(links, trips), ["src", "dst", "layer"], "left").select(
            "request_id",
            F.lit(method).alias("method"),
            F.coalesce("path", F.array().cast("array<bigint>")).alias("path"),
            F.coalesce("cost", F.lit(0).cast("long")).alias("cost"),
        )
        for method, search in (("greedy", cheapest_walks), ("fewest_hops", cheapest_fewest_hops))
    ]
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEYS = {name: STREET_KEY_SQL_EXPR.replace("raw_name", name) for name in ("road", "fromroad", "toroad")}

CONGESTION_LINKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM counts_wide),
k AS (SELECT *, {_KEYS["road"]} AS street, {_KEYS["fromroad"]} AS f, {_KEYS["toroad"]} AS t, {complete_record_sql()} AS complete FROM d),
long AS (SELECT street, least(f, t) AS cross_a, greatest(f, t) AS cross_b, complete, slot, cell
         FROM (UNPIVOT (SELECT * REPLACE ({", ".join(f"coalesce({s}, '') AS {s}" for s in hourly_slot_names())}) FROM k)
               ON {", ".join(hourly_slot_names())} INTO NAME slot VALUE cell) WHERE f <> t)
SELECT street, cross_a, cross_b, slot, CAST(coalesce(sum(CASE WHEN complete THEN TRY_CAST(cell AS BIGINT) END), 0) AS BIGINT) AS volume
FROM long GROUP BY ALL
"""
