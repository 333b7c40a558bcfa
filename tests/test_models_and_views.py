"""Queries without an exact SQL statement: schema listing, preview, models."""

from __future__ import annotations

import os
from collections import Counter

from tessera.plans import profiling
from tessera.plans.star import raw_table
from tessera.schemas import RAW_COLUMNS


def test_column_types_lists_schema(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    rows = profiling.column_types(spark, sf).collect()
    assert [(r.position, r.column_name, r.data_type, r.is_numeric) for r in rows] == [
        (i + 1, n, t.simpleString(), t.simpleString() == "bigint")
        for i, (n, t) in enumerate(RAW_COLUMNS)]


def test_preview_is_a_sub_multiset(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    preview = profiling.preview_rows(spark, sf)
    assert preview.schema == raw_table(spark, sf).schema
    got = Counter(map(tuple, preview.collect()))
    assert sum(got.values()) == 5
    table = Counter(map(tuple, raw_table(spark, sf).collect()))
    assert all(table[row] >= n for row, n in got.items())
