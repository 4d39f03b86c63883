import pytest
from pyspark.sql import functions as F
from row_comparison import assert_same_rows


def test_overlap_join_matches_nested_loop(spark):
    from citylens.operators.relational import interval_overlap_join

    left = spark.createDataFrame(
        [(1, 1985, 1992), (2, 1994, 2000), (3, 1990, None), (4, 1995, 1990), (5, 1993, 1993)],
        "lid int, lo int, hi int",
    )
    right = spark.createDataFrame([(10, 1992, 1993), (11, 1999, 1990), (12, 1980, 2010)], "rid int, rlo int, rhi int")
    got = interval_overlap_join(left, right, ("lo", "hi"), ("rlo", "rhi")).select("lid", "rid")
    want = (
        left.crossJoin(right)
        .where((F.col("lo") <= F.col("rhi")) & (F.col("hi") >= F.col("rlo")))
        .select("lid", "rid")
        .collect()
    )
    assert_same_rows(got, want)


def test_not_in_is_null_aware(spark):
    from citylens.operators.relational import not_in

    left = spark.createDataFrame([(1,), (None,), (3,)], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in not_in(left, "k", right, "k").collect()] == [3]
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(left, "k", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k int")
    assert sorted((r.k is None, r.k or 0) for r in not_in(left, "k", empty, "k").collect()) == [
        (False, 1),
        (False, 3),
        (True, 0),
    ]
