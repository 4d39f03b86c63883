"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie in memory dimension by dimension.  For each query the inner products grow
by one block of dimensions at a time; after each block, the lengths of what remains of
both vectors bound what a candidate can still gain, and candidates that can no longer
reach the current k-th score are compacted away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that meet in one task: this many candidates and queries at most, on average.
CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 8192
DIMENSIONS_PER_STEP = 16


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    usual = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(usual, F.lit(False))


def _matrix(column, dims: int):
    import numpy as np

    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), dims)


def _best_of_block(queries, candidates, k: int):
    """The k best candidates of one block for each query of one block."""
    import numpy as np
    import pyarrow as pa

    empty = pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
    if not len(queries) or not len(candidates):
        return empty
    dims = queries["dims"][0].as_py()
    wanted, ids = _matrix(queries["vector"], dims), candidates["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, columns = ids[order], np.ascontiguousarray(_matrix(candidates["vector"], dims)[order].T)
    steps = range(0, dims, DIMENSIONS_PER_STEP)
    left = [np.sqrt((columns[s:] ** 2).sum(0)) for s in steps]
    first = min(len(ids), 64 * k)
    found = []
    for query_id, query in zip(queries["query_id"].to_numpy(), wanted):
        seen = (query @ columns[:, :first])[ids[:first] != query_id]
        floor = np.partition(seen, -k)[-k] if len(seen) >= k else -np.inf
        alive, score = np.flatnonzero(ids != query_id), 0.0
        for s, rest in zip(steps, left):
            reach = score + np.sqrt(query[s:] @ query[s:]) * rest[alive]
            keep = reach * (1 + 1e-12 * np.sign(reach)) + 1e-6 >= floor
            alive, score = alive[keep], score[keep] if s else score
            part = slice(s, s + DIMENSIONS_PER_STEP)
            score = score + query[part] @ columns[part, alive]
        top = np.argsort(-np.asarray(score), kind="stable")[:k] if dims else np.arange(min(k, len(alive)))
        scores = np.asarray(score)[top] if dims else np.zeros(len(top))
        found.append((np.full(len(top), query_id), ids[alive[top]], scores.astype(np.int64)))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For every query, its ``k`` largest inner products with the other rows of ``vectors``.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); other columns are
    ignored.  Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``,
    and a query with fewer other rows gets them all.  Null vectors take no part; a repeated
    ``vec_id`` counts once, with the smallest of its vectors; vectors of different lengths
    aren't compared.  Scores must stay below 2^53.  Queries and candidates are dealt into
    blocks of bounded size, and each pair of blocks is one group.
    """
    rows = (
        vectors.where(F.col("vector").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dims", F.size("vector"))
        .withColumn("asks", is_query)
    )
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    many, asking = 1 + sizes.n // CANDIDATES_PER_BLOCK, 1 + sizes.asking // QUERIES_PER_BLOCK
    own, all_of = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "vector", "dims", own(many, 1).cast("int").alias("c"), all_of(asking).alias("q"))
    queries = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", "dims", own(asking, 2).cast("int").alias("q"), all_of(many).alias("c")
    )

    def best(asked, offered):
        return _best_of_block(asked, offered, k)

    found = (
        queries.groupBy("dims", "q", "c")
        .cogroup(candidates.groupBy("dims", "q", "c"))
        .applyInArrow(best, "query_id long, vec_id long, score long")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others.

    Components are scaled by 256 and rounded down, so scores are exact integers.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(is_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_inner_products(embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5)
