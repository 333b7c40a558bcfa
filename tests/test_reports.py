"""Reports over hand-made raw tables."""

from __future__ import annotations

from helpers import raw_rows
from tessera.plans import reports


def test_only_records_that_may_repeat_are_grouped_whole(spark, scratch):
    raw_rows(spark, [{"age": 30}, {"age": 30}, {"age": None}, {"age": None}, {"age": None}, {"age": 31},
                     {"gender": None, "marital_status": "Female"}, {"gender": "Female", "marital_status": None}]
             ).write.parquet(f"{scratch}/segmentation_raw.parquet")
    found = reports.raw_duplicate_rows(spark, scratch)
    assert {(r["age"], r["copies"]) for r in found.collect()} == {(30, 2), (None, 3)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
