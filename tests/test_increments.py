"""Newly landed records added to a published star, and landing files that are rewritten."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from helpers import DEFAULTS
from tessera.plans import increments
from tessera.plans.publish import PROD, QUARANTINE
from tessera.schemas import FACT_TABLE, PROD_TABLES, RAW_NAMES
from tessera.sources.tables import Warehouse


def _line(**values):
    return ",".join(str({**DEFAULTS, **values}[c]) for c in RAW_NAMES)


def _lines(spark, files):
    """Landed lines of (path, version, data lines), each file with a header line."""
    rows = [(p, v, i + 1, line) for p, v, data in files for i, line in enumerate(["header", *data])]
    return spark.createDataFrame(rows, "file_path string, file_version int, line_no int, line string")


def _star(spark):
    """A small published star, made up for the tests: two ids for Goa, and a fact with the highest key."""
    wh = Warehouse.fresh(spark, "increment")
    rows = {"dim_geography": [("IN-10", "Goa", "IN"), ("IN-9", "Goa", "IN"), ("IN-2", None, "IN")],
            "dim_policy": [("G", "Group"), (None, None)],
            "dim_date": [(20200101, dt.date(2020, 1, 1))],
            FACT_TABLE: [(70, "IN-9", "G", 20200101, "policy1", 1, 1)]}
    for table, (schema, _, _) in PROD_TABLES.items():
        wh.replace(PROD, table, spark.createDataFrame(rows.get(table, []), schema))
    return wh


def test_landed_records_continue_the_published_keys(spark):
    wh = _star(spark)
    first = _lines(spark, [("a", 1, [_line(), _line(geographic_information="Zion", policy_type="Gold"),
                                     _line(geographic_information="Agra", policy_type="Auto", gender="x" * 300),
                                     _line(geographic_information="")])])
    increments.add_landed(wh, first, 0)
    facts = {r["customer_sk"]: r for r in increments.published(wh, FACT_TABLE, 1).collect()}
    assert len(facts) == 4 and set(facts) <= {70, 71, 72, 73, 74}
    assert Counter(r["geographic_id"] for r in facts.values()) == {"IN-9": 2, "IN-11": 1, "IN-12": 1}
    places = {r["subdivision_name"]: r["subdivision_id"] for r in increments.published(wh, "dim_geography", 1).collect()}
    assert (places["Agra"], places["Zion"]) == ("IN-11", "IN-12")
    assert {r["policy_id"] for r in increments.published(wh, "dim_policy", 1).collect()} == {"A", "G", None}
    assert increments.published(wh, "dim_policy", 1).count() == 3
    assert increments.published(wh, "dim_customer", 1).count() == 3
    assert spark.read.parquet(wh.folder(QUARANTINE, "width_violations")).count() == 1

    increments.add_landed(wh, first, 1)
    assert {t: increments.published(wh, t, 2).count() for t in PROD_TABLES} == {
        t: increments.published(wh, t, 1).count() for t in PROD_TABLES}

    both = first.unionByName(_lines(spark, [("b", 1, [_line(geographic_information="Zion")])]))
    increments.add_landed(wh, both, 2)
    increments.add_landed(wh, both, 2)
    new = increments.published(wh, FACT_TABLE, 3).where("customer_sk > 74").collect()
    assert [(r["customer_sk"], r["geographic_id"]) for r in new] == [(75, "IN-12")]


def test_rows_of_a_run_without_its_report_do_not_count(spark):
    wh = _star(spark)
    increments.add_landed(wh, _lines(spark, [("a", 1, [_line()])]), 0)
    increments.published(wh, FACT_TABLE, 1).write.parquet(f"{wh.folder(increments.ADDED, FACT_TABLE)}/run=1")
    assert increments.published(wh, FACT_TABLE, 2).count() == 2
