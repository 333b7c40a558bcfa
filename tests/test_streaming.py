"""Auto-ingest: each file once, restarts, rewrites, redeliveries; running totals."""

from __future__ import annotations

import datetime as dt
import os

from tessera.plans import streams
from tessera.schemas import LANDED_LINE_SCHEMA, NOTIFICATION_SCHEMA, RAW_HEADER_NAMES

HEADER = ",".join(RAW_HEADER_NAMES)


def _record(i, place="Goa"):
    # A made-up raw record.
    return (f"{i},30,Female,Single,BA,{place},Clerk,500,loyal,01-05-2020,Phone,cover1,"
            f"1000,{i},Group,Email,Email,Morning,English,Segment1")


def _lines(spark):
    rows = []
    files = {("f1.csv", 1): [_record(1), _record(2), _record(3)],
             ("f1.csv", 2): [_record(9)],
             ("f2.csv", 1): [_record(4, "Assam")],
             ("bad.csv", 1): ["too,few"]}
    for (path, version), body in files.items():
        for i, line in enumerate([HEADER] + body):
            rows.append((path, version, i + 1, line))
    return spark.createDataFrame(rows, LANDED_LINE_SCHEMA)


def _notice(event_id, path, version, minute):
    t = dt.datetime(2025, 1, 1, 10, minute)
    return (event_id, "ObjectCreated:Put", path, version, t, 100, t + dt.timedelta(seconds=30))


def _drop(spark, folder, name, notices):
    spark.createDataFrame(notices, NOTIFICATION_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, name))


def _folder_tables(spark, scratch):
    """Input tables that are folders of several files, as Spark writes them."""
    notices = [_notice(1, "f1.csv", 1, 0), _notice(1, "f1.csv", 1, 0), _notice(2, "f2.csv", 1, 7)]
    spark.createDataFrame(notices, NOTIFICATION_SCHEMA).repartition(2).write.parquet(
        os.path.join(scratch, "landed_files.parquet"))
    _lines(spark).write.parquet(os.path.join(scratch, "landed_lines.parquet"))
    return scratch


def test_hourly_arrivals_of_a_folder_table(spark, scratch):
    rows = streams.landing_hourly_arrivals(spark, _folder_tables(spark, scratch)).collect()
    assert [(r.files, r.bytes) for r in rows] == [(2, 200)]


def test_deliveries_of_a_folder_table(spark, scratch):
    rows = streams.notification_dedup(spark, _folder_tables(spark, scratch)).collect()
    assert {r.event_id: r.deliveries for r in rows} == {1: 2, 2: 1}


def test_premium_by_place_of_a_folder_table(spark, scratch):
    rows = streams.stream_premium_by_place(spark, _folder_tables(spark, scratch)).collect()
    assert {r.geographic_information: (r.row_count, r.total_premium) for r in rows} == {"Goa": (3, 6), "Assam": (1, 4)}
