"""Declarative integrity checks: not-null, unique keys and references.

Each check is one aggregation and returns one row per checked rule with the number of
violating rows, so a whole report is a union of small aggregates and never brings
table rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name STRING, check_name STRING, columns STRING, violations LONG"


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: rows where it is NULL."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)])
    rows = [
        agg.select(
            F.lit(table).alias("table_name"),
            F.lit("not_null").alias("check_name"),
            F.lit(c).alias("columns"),
            F.col(f"_{i}").cast("long").alias("violations"),
        )
        for i, c in enumerate(cols)
    ]
    return reduce(DataFrame.unionByName, rows)


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (rows beyond the first of each key)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("unique").alias("check_name"),
        F.lit(",".join(keys)).alias("columns"),
        "violations",
    )


def check_foreign_key(child: DataFrame, table: str, keys: list[str], parent: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    ref = child.select(*keys).where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    par = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).distinct()
    orphans = ref.join(par, keys, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("references").alias("check_name"),
        F.lit(",".join(keys)).alias("columns"),
        "violations",
    )


def union_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def assert_clean(report: DataFrame) -> None:
    """Raise when any rule of a report has violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        details = "; ".join(f"{r.table_name}.{r.check_name}({r.columns})={r.violations}" for r in bad)
        raise ValueError(f"integrity check failed: {details}")
