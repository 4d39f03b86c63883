from itertools import pairwise

import pytest

from citylens.plans.roads import congestion as cg
from citylens.plans.roads import network as rn
from citylens.plans.traffic.counts import counts_wide
from citylens.plans.traffic.maps import geocoded, keyed_coordinate_lines
from citylens.sources.sinks import write_lines
from row_comparison import assert_same_rows


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_links_from_json_records_match_reference_sql(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    counts_wide(spark, data_dir).write.json(str(tmp_path / "records"))
    assert_same_rows(cg.congestion_links(spark, str(tmp_path / "records")), cg.CONGESTION_LINKS_SQL, data_dir)


def shortest(adj, hour, start, goal):
    """Brute force: extend the best path of every corner level by level."""
    best, level = {start: (0, [start])}, {start: (0, [start])}
    while level and goal not in best:
        found = {}
        for node, (cost, path) in level.items():
            for to, costs in adj.get(node, {}).items():
                if to not in best:
                    found[to] = min(found.get(to, (float("inf"), [])), (cost + costs[hour], [*path, to]))
        best |= found
        level = found
    return best.get(goal, (0, []))


def walk(adj, hour, start, goal):
    path, total = [start], 0
    while path[-1] != goal:
        options = [(costs[hour], to) for to, costs in adj.get(path[-1], {}).items() if to not in path]
        if not options:
            return 0, []
        cost, to = min(options)
        path, total = [*path, to], total + cost
    return total, path


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_routes_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    graph = cg.build_congestion_graph(counts_wide(spark, data_dir))
    adj = {}
    for r in cg.directed_links(graph).collect():
        adj.setdefault(r.src, {})[r.dst] = r.costs
    trips = {r.request_id: r for r in rn.resolve_requests(rn.route_requests(spark, data_dir), graph.corners, "depart_hour").collect()}
    got = cg.route_congestion_cost(spark, data_dir).collect()
    assert len(got) == 2 * len(trips)
    for r in got:
        q = trips[r.request_id]
        hour = q.depart_hour if q.depart_hour in range(24) else 21
        search = {"greedy": walk, "fewest_hops": shortest}[r.method]
        cost, path = search(adj, hour, q.from_node, q.to_node) if q.from_node and q.to_node else (0, [])
        assert (r.cost, list(r.path)) == (cost, path)
        assert r.cost == sum(adj[a][b][hour] for a, b in pairwise(r.path))
    assert any(len(r.path) > 3 for r in got)


def test_graph_from_exported_lines(spark, sf_dir, tmp_path):
    lines = keyed_coordinate_lines(geocoded(spark, sf_dir))
    odd = ["'A,B,C': [1.0, 2.0]", "'A B': [1.0, 2.0]", "A,B: [1.0, 2.0]", "'A,B': [1.0]", "'A,B': [x, 2.0]", "", "'A,B': [1.0, 2.0] "]
    path = write_lines(lines.union(spark.createDataFrame([(o,) for o in odd], "line string")), str(tmp_path / "lines"))
    assert_same_rows(rn.import_road_graph(spark, path), rn.ROAD_GRAPH_IMPORT_SQL, sf_dir)
    read = rn.read_keyed_coordinates(spark, path)
    assert sorted(r.line for r in read.where("road IS NULL").collect()) == sorted(odd)
    assert rn.import_road_graph(spark, write_lines(lines.limit(0), str(tmp_path / "none"))).count() == 0
