import heapq
import math
from collections import deque

import pytest

from citylens.operators.graph import connected_components, fewest_hop_paths, greedy_walks
from citylens.plans.roads import network as rn
from row_comparison import assert_same_rows

CASES = [
    ("road_graph_build", rn.road_graph_build, rn.ROAD_GRAPH_BUILD_SQL),
    ("graph_size", rn.graph_size, rn.GRAPH_SIZE_SQL),
    ("edges_from_segments", rn.edges_from_segments, rn.EDGES_FROM_SEGMENTS_SQL),
    ("resolve_route_nodes", rn.resolve_route_nodes, rn.RESOLVE_ROUTE_NODES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_road_queries_match_reference_sql(spark, sf_dir, name, fn, sql):
    assert_same_rows(fn(spark, sf_dir), sql, sf_dir)


def _graph(spark, sf_dir):
    g = rn.road_graph(spark, sf_dir)
    adj = {}
    for r in g.edges.collect():
        adj.setdefault(r.src, []).append(r.dst)
    coords = {r.id: (r.lat, r.lon) for r in g.nodes.collect()}
    return g, adj, coords


def _bfs(adj, s, t):
    """Brute force: explore every path level by level, keep the smallest shortest."""
    if s == t:
        return [s]
    best = {s: [s]}
    level = [s]
    while level:
        nxt = {}
        for u in level:
            for v in adj.get(u, []):
                if v in best:
                    continue
                cand = best[u] + [v]
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        best.update(nxt)
        if t in nxt:
            return nxt[t]
        level = list(nxt)
    return []


def _walk(adj, coords, s):
    path, costs = [s], [0.0]
    seen = {s}
    while True:
        cur = path[-1]
        opts = []
        for v in adj.get(cur, []):
            if v in seen:
                continue
            (la1, lo1), (la2, lo2) = coords[cur], coords[v]
            d = math.sqrt((lo2 - lo1) * (lo2 - lo1) + (la2 - la1) * (la2 - la1))
            opts.append((d, v))
        if not opts:
            return path, costs
        d, v = min(opts)
        path.append(v)
        seen.add(v)
        costs.append(costs[-1] + d)


def test_fewest_hops_match_brute_force(spark, sf_dir):
    g, adj, coords = _graph(spark, sf_dir)
    resolved = {r.request_id: r for r in rn.resolve_route_nodes(spark, sf_dir).collect()}
    for r in rn.route_fewest_hops(spark, sf_dir).collect():
        q = resolved[r.request_id]
        want = _bfs(adj, q.from_node, q.to_node) if q.from_node and q.to_node else []
        assert list(r.path) == want
        assert r.hops == (len(want) - 1 if want else None)


def test_greedy_routes_match_brute_force(spark, sf_dir):
    g, adj, coords = _graph(spark, sf_dir)
    resolved = {r.request_id: r for r in rn.resolve_route_nodes(spark, sf_dir).collect()}
    for r in rn.route_greedy(spark, sf_dir).collect():
        q = resolved[r.request_id]
        want, cost = [], 0.0
        if q.from_node and q.to_node:
            path, costs = _walk(adj, coords, q.from_node)
            if q.to_node in path:
                i = path.index(q.to_node)
                want, cost = path[: i + 1], costs[i]
        assert list(r.path) == want
        assert r.cost == pytest.approx(cost, abs=1e-12)


def test_components_match_brute_force(spark, sf_dir):
    g, adj, coords = _graph(spark, sf_dir)
    comp = {}
    for s in sorted(coords):
        if s in comp:
            continue
        members, todo = {s}, deque([s])
        while todo:
            u = todo.popleft()
            for v in adj.get(u, []):
                if v not in members:
                    members.add(v)
                    todo.append(v)
        for m in members:
            comp[m] = (min(members), len(members))
    got = {r.node_id: (r.component, r.size) for r in rn.road_components(spark, sf_dir).collect()}
    assert got == comp


def test_hand_made_graph_cases(spark):
    edges = spark.createDataFrame(
        [(a, b) for x, y in [(1, 2), (1, 3), (2, 4), (3, 4)] for a, b in [(x, y), (y, x)]], "src long, dst long"
    )
    pairs = spark.createDataFrame([(1, 4), (1, 5), (1, 1)], "src long, dst long")
    got = {(r.src, r.dst): list(r.path) for r in fewest_hop_paths(edges, pairs).collect()}
    assert got == {(1, 4): [1, 2, 4], (1, 1): [1]}
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 5.0, 0.0)], "id long, lat double, lon double")
    e2 = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1)], "src long, dst long")
    goals = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 3), (2, None)], "src long, dst long")
    walks = {(r.src, r.dst): (list(r.path), r.cost) for r in greedy_walks(nodes, e2, goals).collect()}
    assert walks == {(1, 2): ([1, 2], 1.0), (2, 3): ([2, 1, 3], 6.0), (3, 3): ([3], 0.0)}
    comps = {r.node: r.component for r in connected_components(nodes, e2.limit(2)).collect()}
    assert comps == {1: 1, 2: 1, 3: 3}


def test_routes_on_one_connected_grid(spark):
    # Rows of five nodes: 1-5, 6-10, 11-15.  Steps along a row are shorter than between rows.
    nodes = spark.createDataFrame([(5 * y + x + 1, 2.0 * y, 1.0 * x) for y in range(3) for x in range(5)], "id long, lat double, lon double")
    links = [(n, n + 1) for n in range(1, 15) if n % 5] + [(n, n + 5) for n in range(1, 11)]
    edges = spark.createDataFrame(links + [(b, a) for a, b in links], "src long, dst long")
    pairs = spark.createDataFrame([(1, 15), (15, 1), (1, 6)], "src long, dst long")
    hops = {(r.src, r.dst): list(r.path) for r in fewest_hop_paths(edges, pairs).collect()}
    assert hops == {(1, 15): [1, 2, 3, 4, 5, 10, 15], (15, 1): [15, 10, 5, 4, 3, 2, 1], (1, 6): [1, 6]}
    walks = {(r.src, r.dst): (list(r.path), r.cost) for r in greedy_walks(nodes, edges, pairs).collect()}
    around = [1, 2, 3, 4, 5, 10, 9, 8, 7, 6, 11, 12, 13, 14, 15]
    assert walks == {(1, 15): (around, 16.0), (15, 1): ([15, 14, 13, 12, 11, 6, 7, 8, 9, 10, 5, 4, 3, 2, 1], 16.0), (1, 6): (around[:10], 10.0)}


def test_long_paths_are_not_put_together_in_one_task(spark):
    # A street of eight corners.
    edges = spark.createDataFrame([(a, b) for n in range(1, 8) for a, b in [(n, n + 1), (n + 1, n)]], "src long, dst long")
    paths = fewest_hop_paths(edges, spark.createDataFrame([(1, 8), (5, 8), (1, 9)], "src long, dst long"))
    assert paths._jdf.queryExecution().executedPlan().toString().count("Join") <= 1
    assert {(r.src, r.dst): list(r.path) for r in paths.collect()} == {(1, 8): list(range(1, 9)), (5, 8): [5, 6, 7, 8]}
