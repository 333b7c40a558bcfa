"""Upserts that rewrite only some files of a table, and the erasure that uses them."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators.merge import MergeConflictError, merge_upsert
from tessera.plans.retention import PERSONAL, expired_records
from tessera.schemas import PROD_TABLES
from tessera.sources.filetables import FileTable

KV = "k long, v string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def table(spark, scratch):
    found = FileTable(spark, f"{scratch}/a table", ("k",))
    found.create(spark.createDataFrame([(None, "none"), *((i, f"v{i}") for i in range(400))], KV), 8)
    return found


def test_an_upsert_of_one_key_rewrites_one_file(spark, table):
    before, old = table.files(), table.read()
    assert len(before) == 8
    change = spark.createDataFrame([(123, "new")], KV)
    expected = _rows(merge_upsert(old, change, "k"))
    assert table.upsert(change, "k") == 1
    after = table.files()
    assert len(after) == 8 and len(set(before) & set(after)) == 7
    assert _rows(table.read()) == expected
    assert _rows(old) == _rows(table.read(0)) and (123, "v123") in _rows(old)


def test_upserts_insert_and_match_null_keys(spark, table):
    change = spark.createDataFrame([(None, "known"), (7, None), (399, "last"), (1000, "added")], KV)
    expected = _rows(merge_upsert(table.read(), change, "k", null_safe=True))
    assert 2 <= table.upsert(change, "k") <= 3
    assert _rows(table.read()) == expected
    kept = table.files()
    assert table.upsert(spark.createDataFrame([(2000, "only new")], KV), "k") == 0
    assert set(kept) < set(table.files()) and table.read().count() == 403


def test_conflicts_and_empty_sources_leave_the_table(spark, table):
    with pytest.raises(MergeConflictError):
        table.upsert(spark.createDataFrame([(5, "a"), (5, "b")], KV), "k")
    assert table.upsert(spark.createDataFrame([], KV), "k") == 0
    assert table.version() == 0 and table.read().count() == 401


def test_an_empty_table_takes_rows(spark, scratch):
    table = FileTable(spark, f"{scratch}/empty", ("k",))
    table.create(spark.createDataFrame([], KV))
    assert table.read().count() == 0
    table.upsert(spark.createDataFrame([(1, "a"), (None, "b")], KV), "k")
    assert _rows(table.read()) == [(1, "a"), (None, "b")]


def test_only_customers_long_gone_are_erased(spark):
    schema = PROD_TABLES["dim_customer"][0]

    def record(sk, customer, bought, **values):
        known = {"customer_sk": sk, "source_customer_id": customer, "last_purchase_date": bought, "gender": "Female", **values}
        return tuple(known.get(f.name) for f in schema.fields)

    old, limit, new = dt.date(2015, 1, 1), dt.date(2019, 6, 30), dt.date(2024, 6, 30)
    rows = spark.createDataFrame([
        record(1, 10, old), record(2, 10, None), record(3, 11, old), record(4, 11, new), record(5, 12, limit),
        record(6, None, old), record(7, None, None), record(8, 13, None), record(9, 14, old, gender=None)], schema)
    found = expired_records(rows).collect()
    assert sorted(r["customer_sk"] for r in found) == [1, 2, 6]
    assert all(r[c] is None for r in found for c in PERSONAL)
    assert expired_records(rows.limit(0)).count() == 0
