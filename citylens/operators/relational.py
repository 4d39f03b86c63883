"""Relational building blocks that Spark has no single call for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """For each key, the payload of the row that comes first in ``order``.

    Built as ``min(struct(order..., payload...))`` per key: a hash aggregate with a
    partial aggregation on the map side, so a key holding a large share of the rows is
    reduced before the shuffle instead of sorted whole inside one window partition.
    Ties in ``order`` go to the smallest payload.
    """
    first = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_first")[c].alias(c) for c in order + payload])


def distinct_rows(df: DataFrame, keep: list[Column | str]) -> DataFrame:
    """``keep`` of each distinct row of ``df``; a row that repeats in all columns counts once.

    Rows are told apart by two 64-bit hashes of all their values, so only those and ``keep``
    are shuffled, not the whole width of the table.
    """
    values = [F.col(c) for c in df.columns]
    # Hashing skips nulls, so where they stand is hashed too.
    nulls = F.concat(*[v.isNull().cast("int").cast("string") for v in values])
    prints = [F.xxhash64(F.lit(seed), nulls, *values).alias(f"_print{seed}") for seed in (1, 2)]
    names = [f"_print{seed}" for seed in (1, 2)]
    return df.select(*keep, *prints).dropDuplicates(names).drop(*names)


def _years(lo: Column, hi: Column) -> Column:
    """Whole years lo..hi; empty when the range is reversed or a bound is null."""
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo <= hi), F.sequence(lo, hi)).otherwise(
        F.array().cast("array<int>")
    )


def interval_overlap_join(
    left: DataFrame,
    right: DataFrame,
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
) -> DataFrame:
    """Pairs whose closed integer intervals overlap: ``l.lo <= r.hi and l.hi >= r.lo``.

    A null bound never overlaps.  Instead of a nested-loop theta join this runs two
    equi-joins keyed by the first common year ``max(l.lo, r.lo)``:
    either ``l.lo`` lies in ``[r.lo, r.hi]`` (explode each right interval into its
    years), or ``r.lo`` lies in ``(l.lo, l.hi]`` (explode each left interval).  The cases
    are disjoint, so each overlapping pair appears once.  Explosion is bounded by the
    interval lengths in years, and both joins shuffle on a year key.
    Column names of the two sides must not clash.
    """
    l_lo, l_hi = (F.col(c).cast("int") for c in left_bounds)
    r_lo, r_hi = (F.col(c).cast("int") for c in right_bounds)
    right_years = right.withColumn("_y", F.explode(_years(r_lo, r_hi)))
    case_a = left.join(right_years, l_lo == F.col("_y")).where(l_hi >= r_lo).drop("_y")
    left_years = left.withColumn("_y", F.explode(_years(l_lo + 1, l_hi)))
    case_b = left_years.join(right, r_lo == F.col("_y")).where(l_lo <= r_hi).drop("_y")
    return case_a.unionByName(case_b)


def not_in(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """SQL ``key NOT IN (right_key)``: a NULL on either side excludes, unless right is empty."""
    sub = right.select(F.col(right_key).alias("_k"))
    return left.where(~F.col(key).isin(sub))
