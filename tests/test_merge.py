"""Upsert cases: keep, update, insert, NULL values and keys, repeated keys."""

from __future__ import annotations

import pytest

from tessera.operators.merge import MergeConflictError, change_summary, merge_upsert

SCHEMA = "k string, v string"


def _merge(spark, target, source, null_safe=False):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    return sorted(merge_upsert(t, s, "k", null_safe=null_safe).collect(),
                  key=lambda r: (r.k is None, r.k, r.v is None, r.v))


def test_keep_update_insert(spark):
    got = _merge(spark, [("1", "a"), ("2", "b")], [("2", "x"), ("3", "y")])
    assert [tuple(r) for r in got] == [("1", "a"), ("2", "x"), ("3", "y")]


def test_null_value_overwrites(spark):
    assert [tuple(r) for r in _merge(spark, [("1", "a")], [("1", None)])] == [("1", None)]


def test_null_key_plain_and_null_safe(spark):
    plain = _merge(spark, [(None, "a")], [(None, "b")])
    assert [tuple(r) for r in plain] == [(None, "a"), (None, "b")]
    safe = _merge(spark, [(None, "a")], [(None, "b")], null_safe=True)
    assert [tuple(r) for r in safe] == [(None, "b")]


def test_repeated_source_key(spark):
    with pytest.raises(MergeConflictError):
        _merge(spark, [("G", "Group")], [("G", "Group"), ("G", "Gold")])
    got = _merge(spark, [], [("G", "Group"), ("G", "Gold")])
    assert sorted(tuple(r) for r in got) == [("G", "Gold"), ("G", "Group")]


def test_repeated_target_key_and_empty_source(spark):
    got = _merge(spark, [("1", "a"), ("1", "b")], [("1", "x")])
    assert [tuple(r) for r in got] == [("1", "x"), ("1", "x")]
    assert [tuple(r) for r in _merge(spark, [("1", "a")], [])] == [("1", "a")]


def test_change_summary(spark):
    t = spark.createDataFrame([("1", "a"), ("2", "b"), ("4", None)], SCHEMA)
    s = spark.createDataFrame([("2", "x"), ("3", "y"), ("4", None)], SCHEMA)
    r = change_summary(t, s, "k").first()
    assert (r.inserted, r.updated, r.unchanged, r.kept) == (1, 1, 1, 1)


def test_typed_table_raises_on_overflow(spark):
    from pyspark.sql import types as T

    from tessera.operators.checks import key_profile, typed_table

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    ok = spark.createDataFrame([("abc", "1"), (None, "1"), ("x", None)], "v string, k string")
    out = typed_table(ok, schema, {"v": 3})
    assert out.columns == ["k", "v"] and out.count() == 3
    prof = key_profile(out, "k").first()
    assert (prof.row_count, prof.null_keys, prof.repeated_keys) == (3, 1, 1)
    with pytest.raises(Exception, match="longer than 3"):
        typed_table(spark.createDataFrame([("1", "abcd")], SCHEMA), schema, {"v": 3}).collect()


def test_temp_snapshot_is_frozen(spark, scratch):
    import os

    from tessera.sources.tables import temp_snapshot

    src = os.path.join(scratch, "src")
    spark.createDataFrame([("1", "a")], SCHEMA).write.parquet(src)
    snap = temp_snapshot(spark.read.parquet(src), "snap_test", os.path.join(scratch, "snap"))
    spark.createDataFrame([("2", "b")], SCHEMA).write.mode("append").parquet(src)
    assert snap.count() == 1 and spark.table("snap_test").count() == 1


def test_few_keys_join_without_a_shuffle_of_whole_rows(spark):
    """Most target rows are matched, so only keys need to meet and the rows stay where they are."""
    t = spark.range(100).selectExpr("id AS k", "'old' AS v")
    s = spark.range(95).selectExpr("id AS k", "'new' AS v")
    merged = merge_upsert(t, s, "k")
    assert sorted((r.k, r.v) for r in merged.collect()) == [(k, "new" if k < 95 else "old") for k in range(100)]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "FullOuter" in line or "SortMergeJoin" in line and "v#" in line]
