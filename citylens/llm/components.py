"""Connected components of a large undirected graph by repeated contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.workspace import shared_root


#: Edges that one task settles in memory at a time.
LOCAL_EDGES = 500_000


def _forests(batches: Iterator) -> Iterator:
    """The edges of one task as stars: every node with the smallest node it leads to."""
    import pyarrow as pa

    held: list = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(map(len, held)) >= LOCAL_EDGES):
            edges = pa.Table.from_batches(held)
            held = []
            nodes, place = np.unique([edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True)
            parent = np.arange(len(nodes))
            merge(parent, *place.reshape(2, -1))
            root = nodes[roots(parent, np.arange(len(nodes)))]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(root)], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node named in ``edges`` (long columns ``a`` and ``b``).

    ``component`` is the smallest id of the node's component.  Tasks first reduce their own
    edges to stars, a bounded number at a time, which settles a graph that fits one task.
    Otherwise rounds follow, in which every node merges into the neighbour (or itself) that
    comes first, in turn by id and in a pseudo-random order, so the number of nodes falls by
    a constant factor whatever the shape of the graph.  Those rounds are grouping and
    equi-joins: groups are pre-aggregated, and the joins keep one row per node on one side,
    so a node with very many edges can be split between tasks.
    """
    shared_root(edges.sparkSession)
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").checkpoint()
    tasks = 1 + edges.count() // LOCAL_EDGES
    stars = edges.coalesce(tasks).mapInArrow(_forests, "a long, b long").checkpoint()
    if tasks == 1:
        return stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    edges = stars.where("a <> b").distinct()
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.xxhash64("near", F.lit(len(steps))) if len(steps) % 2 else F.lit(0)
        first = F.min(F.struct(rank, "near"))["near"]
        pairs = [("a", "b"), ("b", "a"), ("a", "a"), ("b", "b")]
        ends = edges.select(F.inline(F.array(*[F.struct(F.col(i).alias("id"), F.col(n).alias("near")) for i, n in pairs])))
        step = ends.groupBy("id").agg(first.alias("into")).checkpoint()
        steps.append(step)
        edges = (
            edges.join(step.select(F.col("id").alias("a"), F.col("into").alias("to_a")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("into").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    found = steps.pop()
    while steps:
        later = found.select(F.col("id").alias("into"), F.col("into").alias("root"))
        found = steps.pop().join(later, "into", "left").select("id", F.coalesce("root", "into").alias("into"))
    smallest = found.groupBy("into").agg(F.min("id").alias("component"))
    return found.join(smallest, "into").select("id", "component")


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The representatives of ``nodes`` in a forest of parent positions."""
    found = parent[nodes]
    while (found != parent[found]).any():
        found = parent[found]
    parent[nodes] = found
    return found


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair; the smallest position of a tree stays its root."""
    while len(a):
        u, v = roots(parent, a), roots(parent, b)
        apart = u != v
        a, b, u, v = a[apart], b[apart], u[apart], v[apart]
        np.minimum.at(parent, np.maximum(u, v), np.minimum(u, v))
