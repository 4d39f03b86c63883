"""Dense surrogate ids and find-or-create key assignment.

A global ``row_number()`` would pull every row through one task, and
``monotonically_increasing_id`` is neither dense nor stable.  :func:`assign_dense_ids`
instead range-partitions the rows on their order, materializes that layout once with a
reliable checkpoint (range bounds come from sampling, so a second evaluation could
split differently), counts each partition, and adds the running offsets.  Only one
number per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylens.workspace import shared_root


def _sort_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def assign_dense_ids(
    df: DataFrame,
    order: list[Column | str],
    id_col: str = "id",
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order`` (nulls last unless given).

    The order must be total over the rows (make rows distinct first) for the ids to be
    stable; equal rows then get consecutive ids in an unspecified order.  ``start`` may
    be a Column holding one value, e.g. a scalar subquery for ``max(id) + 1``.
    """
    spark = df.sparkSession
    shared_root(spark)
    sort_cols = _sort_columns(order)
    # Without an explicit count, adaptive execution may merge small adjacent ranges,
    # which keeps their order, so small inputs are not spread over many tiny files.
    ranged = df.repartitionByRange(max(partitions, 1), *sort_cols) if partitions else df.repartitionByRange(*sort_cols)
    laid_out = ranged.sortWithinPartitions(*sort_cols).checkpoint(eager=True)
    part = F.spark_partition_id()
    counts = dict(
        (r["p"], r["n"]) for r in laid_out.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n_parts = laid_out.rdd.getNumPartitions()
    sizes = [counts.get(p, 0) for p in range(n_parts)]
    offsets = [0, *accumulate(sizes)][:-1]
    start_col = start if isinstance(start, Column) else F.lit(start)
    if not offsets or sum(sizes) == 0:
        return laid_out.withColumn(id_col, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), part + 1)
    within = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return laid_out.withColumn(id_col, (offset + within + start_col).cast("long"))


def upsert_keys(
    existing: DataFrame,
    batch: DataFrame,
    key_cols: list[str],
    id_col: str,
    order: list[Column | str] | None = None,
    flag_col: str | None = None,
) -> DataFrame:
    """Find or create ids for the distinct keys of ``batch`` against ``existing``.

    Existing keys keep their ids; keys not yet present get ``max(id)+1, +2, ...`` in
    ``order`` (the key columns by default).  NULL key parts compare equal, as they do in
    a DISTINCT.  Running it again with the same batch adds nothing.
    """
    keys = batch.select(*key_cols).distinct()
    known = existing.select(*[F.col(c).alias(f"_known_{c}") for c in key_cols])
    match = [F.col(f"_known_{c}").eqNullSafe(keys[c]) for c in key_cols]
    fresh = keys.join(known, match, "left_anti")
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).scalar()
    added = assign_dense_ids(fresh, order or list(key_cols), id_col=id_col, start=start)
    old = existing.select(id_col, *key_cols)
    if flag_col:
        old = old.withColumn(flag_col, F.lit(False))
        added = added.withColumn(flag_col, F.lit(True))
    return old.unionByName(added.select(*old.columns))
