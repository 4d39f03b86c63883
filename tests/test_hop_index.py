from collections import deque

import numpy as np
import pytest

from citylens.operators.hop_index import build_hop_index, look_up_hops
from citylens.plans.roads import network as rn


def all_hops(nodes, links):
    adj = {n: set() for n in nodes}
    for a, b in links:
        adj[a].add(b)
        adj[b].add(a)
    hops = {}
    for start in nodes:
        hops[start, start], todo = 0, deque([start])
        while todo:
            at = todo.popleft()
            for to in adj[at]:
                if (start, to) not in hops:
                    hops[start, to] = hops[start, at] + 1
                    todo.append(to)
    return hops


def sums(index, a, b):
    return [h + index[b][hub] for hub, h in index[a].items() if hub in index[b]]


@pytest.mark.parametrize("shape", ["line", "random", "grid"])
def test_index_is_complete_and_has_no_spare_entry(spark, shape):
    rng = np.random.default_rng(5)
    links = {
        "line": [(n, n + 1) for n in range(1, 30)],
        "random": [tuple(sorted(rng.choice(40, 2, replace=False).tolist())) for _ in range(45)],
        "grid": [(n, n + 1) for n in range(1, 25) if n % 5] + [(n, n + 5) for n in range(1, 21)],
    }[shape]
    nodes = sorted({n for link in links for n in link} | {99})
    edges = spark.createDataFrame([e for a, b in links for e in ((a, b), (b, a))], "src long, dst long")
    rows = build_hop_index(spark.createDataFrame([(n,) for n in nodes], "id long"), edges)
    index = {n: {} for n in nodes}
    for r in rows.collect():
        index[r.node_id][r.hub_id] = r.hops
    want = all_hops(nodes, links)
    for a in nodes:
        for b in nodes:
            assert min(sums(index, a, b), default=None) == want.get((a, b))
    # Without an entry, the distance between its node and its hub is lost.
    for a in nodes:
        for hub in index[a]:
            others = [h + index[hub][k] for k, h in index[a].items() if k != hub and k in index[hub]]
            assert min(others, default=99) > want[a, hub]
    if shape == "line":
        assert rows.count() < 10 * len(nodes)
    pairs = spark.createDataFrame([(a, b) for a in nodes[:5] for b in nodes], "src long, dst long")
    assert {(r.src, r.dst): r.hops for r in look_up_hops(rows, pairs).collect()} == {(a, b): want[a, b] for a in nodes[:5] for b in nodes if (a, b) in want}


def test_requests_find_the_hops_of_their_routes(spark, small_dir):
    index = rn.route_distance_index(spark, small_dir)
    trips = rn.resolve_route_nodes(spark, small_dir).withColumnsRenamed({"from_node": "src", "to_node": "dst"})
    looked_up = trips.join(look_up_hops(index, trips), ["src", "dst"], "left")
    routes = {r.request_id: r.hops for r in rn.route_fewest_hops(spark, small_dir).collect()}
    assert {r.request_id: r.hops for r in looked_up.collect()} == routes
