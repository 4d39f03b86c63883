"""Road graph: streets, intersection nodes and edges, node lookup and routes.

A node is an unordered pair of canonical street keys (an intersection); coordinates
come from the geocoded intersections.  Edges link nodes that follow each other along
one street in the sorted list of located intersections, or the two ends of a counted
segment.  Route jobs answer many requests at once: breadth-first search and greedy
walks run for all requested sources together, as DataFrame loops
(:mod:`citylens.operators.graph`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.functions.streets import street_key, unordered_pair
from citylens.operators.graph import connected_components, fewest_hop_paths, greedy_walks
from citylens.operators.hop_index import build_hop_index, look_up_hops
from citylens.operators.keys import assign_dense_ids
from citylens.operators.relational import first_per_key
from citylens.plans.traffic.counts import counts_wide
from citylens.plans.traffic.maps import GEOCODE_INTERSECTIONS_SQL, geocoded
from citylens.plans.traffic.counts import STREET_KEY_SQL_EXPR
from citylens.sources.sinks import SnapshotStore, write_lines, write_parquet
from citylens.sources.tables import read_keyed_coordinates, read_table
from citylens.workspace import join_path, new_run_folder


@dataclass
class RoadGraph:
    streets: DataFrame | None  # id, street_key (built only when the tables are written)
    nodes: DataFrame  # id, a, b, lat, lon, and street_a, street_b with streets
    edges: DataFrame  # src, dst


def located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded intersections that have both coordinates."""
    return geocoded(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def build_graph(located_df: DataFrame, with_streets: bool = False) -> RoadGraph:
    """Nodes and edges (and streets when asked) from located intersections in (road, crossroad) order.

    The sorted list gets dense positions once; consecutive rows are then an equi-join
    of position p with p + 1, so no window runs over the whole list in one task.
    Route queries need no street ids, so the street table is numbered only when
    ``with_streets`` is set.
    """
    keyed = located_df.select(
        "road", "crossroad", "lat", "lon", street_key(F.col("road")).alias("k_road"),
        street_key(F.col("crossroad")).alias("k_cross"),
    )
    a, b = unordered_pair(F.col("k_road"), F.col("k_cross"))
    ordered = assign_dense_ids(keyed.withColumn("a", a).withColumn("b", b), ["road", "crossroad"], id_col="pos")
    firsts = first_per_key(ordered, ["a", "b"], ["pos"], ["lat", "lon"])
    nodes = assign_dense_ids(firsts.select("a", "b", "lat", "lon"), ["a", "b"]).select("id", "a", "b", "lat", "lon")
    streets = None
    if with_streets:
        streets = assign_dense_ids(
            firsts.select(F.explode(F.array("a", "b")).alias("street_key")).distinct(), ["street_key"]
        ).select("id", "street_key")
        sa = streets.select(F.col("id").alias("street_a"), F.col("street_key").alias("a"))
        sb = streets.select(F.col("id").alias("street_b"), F.col("street_key").alias("b"))
        nodes = nodes.join(sa, "a").join(sb, "b").select("id", "a", "b", "street_a", "street_b", "lat", "lon")
    here = ordered.select("pos", F.col("k_road").alias("k1"), F.col("a").alias("a1"), F.col("b").alias("b1"))
    after = ordered.select((F.col("pos") - 1).alias("pos"), F.col("k_road").alias("k2"), F.col("a").alias("a2"), F.col("b").alias("b2"))
    links = here.join(after, "pos").where(F.col("k1") == F.col("k2"))
    n1 = nodes.select(F.col("id").alias("n1"), F.col("a").alias("a1"), F.col("b").alias("b1"))
    n2 = nodes.select(F.col("id").alias("n2"), F.col("a").alias("a2"), F.col("b").alias("b2"))
    pairs = links.join(n1, ["a1", "b1"]).join(n2, ["a2", "b2"]).where(F.col("n1") != F.col("n2"))
    edges = (
        pairs.select(F.col("n1").alias("src"), F.col("n2").alias("dst"))
        .unionByName(pairs.select(F.col("n2").alias("src"), F.col("n1").alias("dst")))
        .distinct()
        .checkpoint(eager=True)
    )
    return RoadGraph(streets, nodes, edges)


def road_graph(spark: SparkSession, data_dir: str, with_streets: bool = False) -> RoadGraph:
    return build_graph(located(spark, data_dir), with_streets)


def named_edges(graph: RoadGraph) -> DataFrame:
    """Edges with each end named by its two street keys."""
    s = graph.nodes.select(F.col("id").alias("src"), F.col("a").alias("src_a"), F.col("b").alias("src_b"))
    d = graph.nodes.select(F.col("id").alias("dst"), F.col("a").alias("dst_a"), F.col("b").alias("dst_b"))
    return graph.edges.join(s, "src").join(d, "dst").select("src_a", "src_b", "dst_a", "dst_b")


def road_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the streets, nodes and edges tables; returns the named edges."""
    g = road_graph(spark, data_dir, with_streets=True)
    store = SnapshotStore(spark, new_run_folder(spark, "road_graph_build"))
    version = store.new_version()
    store.commit(
        version,
        snapshots={
            "streets": store.stage(version, "streets", g.streets),
            "nodes": store.stage(version, "nodes", g.nodes.select("id", "street_a", "street_b", "lat", "lon", "a", "b")),
            "edges": store.stage(version, "edges", g.edges),
        },
    )
    written = RoadGraph(store.read("streets"), store.read("nodes"), store.read("edges"))
    return named_edges(written)


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node and directed edge counts of the graph from geocoded intersections."""
    g = road_graph(spark, data_dir)
    edges = g.edges.agg(F.count(F.lit(1))).scalar()
    return g.nodes.agg(F.count(F.lit(1)).alias("nodes")).select("nodes", edges.alias("edges"))


def import_road_graph(spark: SparkSession, lines: str) -> DataFrame:
    """Nodes of the road graph from keyed coordinate lines in the files at ``lines``, with their number of neighbours.

    Lines that don't have the form are written apart, and so are the nodes and edges.
    """
    read = read_keyed_coordinates(spark, lines).checkpoint()
    folder = new_run_folder(spark, "road_graph_import")
    write_lines(read.where("road IS NULL").select("line"), join_path(folder, "set_aside"))
    # A key that was written twice has one place, whatever order its lines are read in.
    place = F.min(F.struct("lat", "lon")).alias("place")
    located_once = read.where("road IS NOT NULL AND lat IS NOT NULL").groupBy("road", "crossroad").agg(place)
    g = build_graph(located_once.select("road", "crossroad", "place.lat", "place.lon"))
    nodes = spark.read.parquet(write_parquet(g.nodes, join_path(folder, "nodes")))
    edges = spark.read.parquet(write_parquet(g.edges, join_path(folder, "edges")))
    linked = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))
    return nodes.join(linked, "id", "left").select(
        F.col("id").alias("node_id"), F.col("a").alias("street_a"), F.col("b").alias("street_b"), "lat", "lon",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
    )


def edges_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both-way edges between each counted segment's from-corner and to-corner."""
    wide = counts_wide(spark, data_dir)
    k = street_key(F.col("road"))
    fa, fb = unordered_pair(k, street_key(F.col("fromroad")))
    ta, tb = unordered_pair(k, street_key(F.col("toroad")))
    ends = wide.select(fa.alias("fa"), fb.alias("fb"), ta.alias("ta"), tb.alias("tb")).distinct()
    forward = ends.select(F.col("fa").alias("src_a"), F.col("fb").alias("src_b"), F.col("ta").alias("dst_a"), F.col("tb").alias("dst_b"))
    backward = ends.select(F.col("ta").alias("src_a"), F.col("tb").alias("src_b"), F.col("fa").alias("dst_a"), F.col("fb").alias("dst_b"))
    both = forward.unionByName(backward)
    return both.where((F.col("src_a") != F.col("dst_a")) | (F.col("src_b") != F.col("dst_b"))).distinct()


# ---------------------------------------------------------------- requests and routes


def resolve_requests(requests: DataFrame, nodes: DataFrame, *more: str) -> DataFrame:
    """(request_id, from_node, to_node) and ``more``; a corner naming no node, or one street twice, is null."""
    req = requests.dropDuplicates(["request_id"])
    fa, fb = unordered_pair(street_key(F.col("from_street")), street_key(F.col("from_cross")))
    ta, tb = unordered_pair(street_key(F.col("to_street")), street_key(F.col("to_cross")))
    r = req.select("request_id", *more, fa.alias("fa"), fb.alias("fb"), ta.alias("ta"), tb.alias("tb"))
    fn = nodes.select(F.col("id").alias("from_node"), F.col("a").alias("fa"), F.col("b").alias("fb"))
    tn = nodes.select(F.col("id").alias("to_node"), F.col("a").alias("ta"), F.col("b").alias("tb"))
    out = r.join(fn, ["fa", "fb"], "left").join(tn, ["ta", "tb"], "left")
    return out.select(
        "request_id",
        F.when(F.col("fa") != F.col("fb"), F.col("from_node")).alias("from_node"),
        F.when(F.col("ta") != F.col("tb"), F.col("to_node")).alias("to_node"),
        *more,
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests")


def resolve_route_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's start and goal corners as road-graph node ids."""
    return resolve_requests(route_requests(spark, data_dir), road_graph(spark, data_dir).nodes)


def route_fewest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the fewest-node path (smallest ids on ties); empty when none."""
    g = road_graph(spark, data_dir)
    resolved = resolve_requests(route_requests(spark, data_dir), g.nodes).checkpoint(eager=True)
    pairs = resolved.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"))
    paths = fewest_hop_paths(g.edges, pairs)
    joined = resolved.join(
        paths, (resolved["from_node"] == paths["src"]) & (resolved["to_node"] == paths["dst"]), "left"
    )
    path = F.coalesce(F.col("path"), F.array().cast("array<bigint>"))
    return joined.select(
        "request_id",
        path.alias("path"),
        F.when(F.size(path) > 0, F.size(path) - 1).cast("int").alias("hops"),
    )


def route_distance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop counts between all corners as a small stored index; those of all requests are looked up in it and written."""
    folder = new_run_folder(spark, "route_distance_index")
    g = road_graph(spark, data_dir)
    index = spark.read.parquet(write_parquet(build_hop_index(g.nodes, g.edges), join_path(folder, "index")))
    trips = resolve_requests(route_requests(spark, data_dir), g.nodes).withColumnsRenamed({"from_node": "src", "to_node": "dst"})
    hops = trips.join(look_up_hops(index, trips), ["src", "dst"], "left")
    write_parquet(hops.select("request_id", "hops"), join_path(folder, "request_hops"))
    return index


def route_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the greedy walk from the start cut at the goal, with its length."""
    g = road_graph(spark, data_dir)
    resolved = resolve_requests(route_requests(spark, data_dir), g.nodes).checkpoint(eager=True)
    pairs = resolved.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"))
    walks = greedy_walks(g.nodes, g.edges, pairs)
    joined = resolved.join(walks, (resolved["from_node"] == walks["src"]) & (resolved["to_node"] == walks["dst"]), "left")
    return joined.select(
        "request_id",
        F.coalesce("path", F.array().cast("array<bigint>")).alias("path"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's connected component (smallest member id) and its size."""
    g = road_graph(spark, data_dir)
    comp = connected_components(g.nodes, g.edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("node_id"), "component", "size")


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _key(col: str) -> str:
    return STREET_KEY_SQL_EXPR.replace("raw_name", col)


_ORDERED_SQL = f"""
SELECT road, crossroad, lat, lon, {_key("road")} AS k_road, {_key("crossroad")} AS k_cross,
       row_number() OVER (ORDER BY road, crossroad) AS pos
FROM ({GEOCODE_INTERSECTIONS_SQL}) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

_KEYED_SQL = f"""
SELECT *, least(k_road, k_cross) AS a, greatest(k_road, k_cross) AS b FROM ({_ORDERED_SQL})
"""

NODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a, b) AS BIGINT) AS id, * FROM (
  SELECT a, b, arg_min(lat, pos) AS lat, arg_min(lon, pos) AS lon FROM ({_KEYED_SQL}) GROUP BY a, b)
"""

ROAD_GRAPH_BUILD_SQL = f"""
WITH o AS ({_KEYED_SQL}),
l AS (SELECT x.a AS a1, x.b AS b1, y.a AS a2, y.b AS b2 FROM o x JOIN o y ON y.pos = x.pos + 1
      WHERE x.k_road = y.k_road AND NOT (x.a = y.a AND x.b = y.b))
SELECT a1 AS src_a, b1 AS src_b, a2 AS dst_a, b2 AS dst_b FROM l
UNION
SELECT a2, b2, a1, b1 FROM l
"""

# If every exported line can be read back.
ROAD_GRAPH_IMPORT_SQL = f"""
WITH e AS (SELECT src_a AS a, src_b AS b, count(*) AS neighbours FROM ({ROAD_GRAPH_BUILD_SQL}) GROUP BY 1, 2)
SELECT id AS node_id, a AS street_a, b AS street_b, lat, lon, coalesce(neighbours, 0) AS neighbours
FROM ({NODES_SQL}) LEFT JOIN e USING (a, b)
"""

GRAPH_SIZE_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT a, b FROM ({_KEYED_SQL}))) AS nodes,
       (SELECT count(*) FROM ({ROAD_GRAPH_BUILD_SQL})) AS edges
"""

EDGES_FROM_SEGMENTS_SQL = f"""
WITH k AS (SELECT {_key("road")} AS r, {_key("fromroad")} AS f, {_key("toroad")} AS t FROM counts_wide),
e AS (SELECT least(r, f) AS fa, greatest(r, f) AS fb, least(r, t) AS ta, greatest(r, t) AS tb FROM k)
SELECT fa AS src_a, fb AS src_b, ta AS dst_a, tb AS dst_b FROM e WHERE NOT (fa = ta AND fb = tb)
UNION
SELECT ta, tb, fa, fb FROM e WHERE NOT (fa = ta AND fb = tb)
"""

RESOLVE_ROUTE_NODES_SQL = f"""
WITH nodes AS (SELECT row_number() OVER (ORDER BY a, b) AS id, a, b FROM (SELECT DISTINCT a, b FROM ({_KEYED_SQL}))),
r AS (SELECT DISTINCT ON (request_id) request_id,
             {_key("from_street")} AS fs, {_key("from_cross")} AS fc,
             {_key("to_street")} AS ts, {_key("to_cross")} AS tc
      FROM route_requests)
SELECT r.request_id,
       CAST(CASE WHEN fs <> fc THEN f.id END AS BIGINT) AS from_node,
       CAST(CASE WHEN ts <> tc THEN t.id END AS BIGINT) AS to_node
FROM r LEFT JOIN nodes f ON f.a = least(fs, fc) AND f.b = greatest(fs, fc)
       LEFT JOIN nodes t ON t.a = least(ts, tc) AND t.b = greatest(ts, tc)
"""
