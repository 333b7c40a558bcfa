"""Consecutive keys equal a global ROW_NUMBER whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.keys import consecutive_keys


def _triples(rows):
    return sorted((r.k, r.a, r.b) for r in rows)


def _check(spark, rows, partitions):
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    order = [F.col("a").asc_nulls_last(), F.col("b").desc_nulls_last()]
    got = consecutive_keys(df, order, "k", partitions).collect()
    keys = sorted(r.k for r in got)
    assert keys == list(range(1, len(rows) + 1))
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()
    assert _triples(got) == _triples(expected)


def test_keys_match_row_number(spark):
    rows = [(i % 7 if i % 11 else None, f"v{i % 5}" if i % 13 else None) for i in range(200)]
    for partitions in (1, 4, 9):
        _check(spark, rows, partitions)


def test_hot_block_of_identical_rows_is_split(spark):
    rows = [(1, "same")] * 300 + [(0, "x"), (2, "y")]
    df = spark.createDataFrame(rows, "a int, b string")
    keyed = consecutive_keys(df, [F.col("a").asc(), F.col("b").asc()], "k", 6)
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 303))
    assert keyed.where("a = 0").first().k == 1 and keyed.where("a = 2").first().k == 302


def test_empty_input(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert consecutive_keys(df, [F.col("a").asc()], "k").count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "é", ""]))),
                max_size=40), st.integers(1, 5))
def test_keys_property(spark, rows, partitions):
    if rows:
        _check(spark, rows, partitions)


def test_content_only_partitioning_for_distinct_rows(spark):
    names = [f"name{i:03d}" for i in range(300)] + [None]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "n string").repartition(5)
    keyed = consecutive_keys(df, [F.col("n").asc_nulls_last()], "k", 7, split_ties=False)
    got = sorted((r.k, r.n) for r in keyed.collect())
    assert got == [(i + 1, n) for i, n in enumerate(names)]
