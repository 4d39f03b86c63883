"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors with cosine ``t`` lie at squared distance ``2 - 2t``.  After a rotation
the dimensions are cut into blocks; if two vectors are that close, then in at least one
block they are within the block's proportional share of the squared distance.  Each block
is therefore joined on its own by range (a grid over its leading dimensions), and the pairs
it proposes are verified with the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.components import connected_components, merge, roots
from citylens.llm.vector_search import is_finite
from citylens.workspace import shared_root

MIN_COSINE = 0.93
BLOCKS = 4
GRID_DIMENSIONS = 2
#: A grid cell with more rows is split, and its parts are compared pair by pair.
ROWS_PER_PART = 4096
#: Rotated coordinates are whole multiples of 1 / SCALE, so all tasks agree on distances.
SCALE = 1 << 20
SLACK = 1e-4

CELLS = "g long, id long, copies long, vector binary, spot binary, block int, cell array<int>, home boolean"


def _rotation(dims: int):
    import numpy as np

    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _bounds(dims: int, blocks: int):
    """Start and end of each block; vectors with fewer dimensions get fewer blocks."""
    import numpy as np

    edges = np.linspace(0, dims, min(blocks, dims) + 1).astype(int)
    return list(zip(edges[:-1], edges[1:]))


def _place(batches: Iterator, min_cosine: float, blocks: int, grid: int) -> Iterator:
    """Each vector once in its own cell of every block, and in later cells within reach."""
    import itertools

    import numpy as np
    import pyarrow as pa

    for batch in batches:
        sizes = np.array([len(v) for v in batch.column(3)])
        for dims in np.unique(sizes):
            rows = batch.take(pa.array(np.flatnonzero(sizes == dims)))
            flat = rows.column(3).flatten().to_numpy(zero_copy_only=False)
            for lo in range(0, len(rows), 1000):
                part = rows.slice(lo, 1000)
                raw = flat[lo * dims : (lo + len(part)) * dims].reshape(-1, dims)
                x = raw.astype(np.float64)
                top = np.abs(x).max(1, keepdims=True)
                unit = x / top
                unit /= np.sqrt((unit**2).sum(1, keepdims=True))
                spots = np.rint(np.einsum("ij,jk->ik", unit, _rotation(dims)) * SCALE).astype(np.int32)
                bounds = _bounds(dims, blocks)
                reach = np.sqrt((2 - 2 * min_cosine + SLACK) / len(bounds)) * SCALE
                for b, (start, end) in enumerate(bounds):
                    used = spots[:, start : min(end, start + grid)].astype(np.float64)
                    own = np.floor(used / (2 * reach)).astype(np.int64)
                    low = np.floor((used - reach) / (2 * reach)).astype(np.int64)
                    for move in itertools.product((0, 1), repeat=used.shape[1]):
                        cell = low + np.array(move)
                        ahead = np.zeros(len(cell), dtype=bool)
                        same = np.ones(len(cell), dtype=bool)
                        for d in range(used.shape[1]):  # in lexicographic order
                            ahead |= same & (cell[:, d] > own[:, d])
                            same &= cell[:, d] == own[:, d]
                        at = np.flatnonzero(ahead | same)
                        if len(at):
                            yield pa.RecordBatch.from_arrays(
                                [
                                    *[part.column(c).take(pa.array(at)) for c in range(3)],
                                    pa.array([raw[i].tobytes() for i in at], pa.binary()),
                                    pa.array([spots[i].tobytes() for i in at], pa.binary()),
                                    pa.array(np.full(len(at), b), pa.int32()),
                                    pa.array(cell[at].tolist(), pa.list_(pa.int32())),
                                    pa.array(same[at]),
                                ],
                                ["g", "id", "copies", "vector", "spot", "block", "cell", "home"],
                            )


def _links(table, min_cosine: float, blocks: int):
    """Per vector of one cell: how many rows it links to, and one member of its component."""
    import numpy as np
    import pyarrow as pa

    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    home, part, b = table["home"].to_numpy(), table["part"].to_numpy(), table["block"][0].as_py()
    across = table["i"][0].as_py() != table["j"][0].as_py()
    spots = np.frombuffer(b"".join(table["spot"].to_pylist()), np.int32).reshape(len(ids), -1).astype(np.float64)
    x = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(len(ids), -1).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    norm = np.sqrt((x**2).sum(1))
    bounds = _bounds(x.shape[1], blocks)
    share = (2 - 2 * min_cosine + SLACK) / len(bounds) * float(SCALE) ** 2
    start, end = bounds[b]
    here = np.ascontiguousarray(spots[:, start:end])
    length = (here**2).sum(1)
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for lo in range(0, len(ids), 512):
        rows = slice(lo, lo + 512)
        near = length[rows, None] + length[None, lo:] - 2 * (here[rows] @ here[lo:].T) <= share
        near &= home[rows, None] | home[None, lo:]
        near &= np.arange(lo, lo + len(near))[:, None] < np.arange(lo, len(ids))[None, :]
        if across:
            near &= part[rows, None] != part[None, lo:]
        i, j = np.nonzero(near)
        i, j = i + lo, j + lo
        for s, e in bounds[:b]:  # an earlier block has already found these
            apart = ((spots[i, s:e] - spots[j, s:e]) ** 2).sum(1) > share
            i, j = i[apart], j[apart]
        for at in range(0, len(i), 1 << 16):
            p, q = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            linked = np.einsum("ij,ij->i", x[p], x[q]) / (norm[p] * norm[q]) >= min_cosine
            p, q = p[linked], q[linked]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            merge(parent, p, q)
    at = np.flatnonzero(links)
    return pa.table({"id": ids[at], "links": links[at], "root": ids[roots(parent, at)]})


def link_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    blocks: int = BLOCKS,
    grid: int = GRID_DIMENSIONS,
) -> DataFrame:
    """Links between vectors of one group whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id`` (long, unique), ``embedding`` (array of float) and
    ``label`` (the group); other columns are ignored.  One row per input row:
    ``vec_id, n_links, component_id, kept`` as the number of other rows linked directly,
    the smallest ``vec_id`` reachable by links, and whether that is the row itself.  Rows
    without a group, and null, empty, all-zero or non-finite vectors, link with nothing.

    Equal vectors are compared once and counted by their number.  A crowded cell is split
    into parts that are compared in pairs.  Tasks return one row per vector, not per pair.
    """
    shared_root(vectors.sparkSession)
    usable = F.col("label").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("g"), usable.eqNullSafe(True).alias("usable"))
    distinct = (
        rows.where("usable").groupBy("g", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    )

    def place(batches: Iterator) -> Iterator:
        return _place(batches, min_cosine, blocks, grid)

    def links(table):
        return _links(table, min_cosine, blocks)

    placed = distinct.select("g", "id", "copies", "embedding").mapInArrow(place, CELLS)
    cell = ["g", "block", "cell"]
    placed = placed.withColumn("cell", F.concat("cell", F.array(F.length("vector"))))
    crowded = placed.groupBy(cell).count().where(F.col("count") > ROWS_PER_PART)
    parts = crowded.select(*cell, F.ceil(F.col("count") / ROWS_PER_PART).cast("int").alias("parts"))
    dealt = (
        placed.join(parts, cell, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .drop("parts", "other")
    )
    found = dealt.groupBy(*cell, "i", "j").applyInArrow(links, "id long, links long, root long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    merged = (
        distinct.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select("g", "embedding", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    linked = rows.where("usable").join(merged, ["g", "embedding"]).select(
        "vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings that share a label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
