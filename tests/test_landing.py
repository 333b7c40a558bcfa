"""Landed CSV files: validation, strict load, reports, folder reading and round trips."""

from __future__ import annotations

import os

import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from tessera.schemas import LANDED_LINE_SCHEMA, RAW_HEADER_NAMES, RAW_NAMES, RAW_SCHEMA
from tessera.sources import landing
from tessera.sources import csv_files
from tessera.sources.csv_files import (count_csv_rows, export_csv_gzip, land_csv, read_csv_typed,
                                       scan_csv_infer)

HEADER = ",".join(RAW_HEADER_NAMES)
# Made-up records for the tests; the second has a quoted comma and doubled quotes.
GOOD = "10,30,Female,Single,BA,Goa,Clerk,500,loyal,01-05-2020,Phone,cover1,1000,10,Group,Email,Email,Morning,English,Segment1"
QUOTED = '11,31,Male,Married,"BA, Hons",Goa,Clerk,,loyal,01-05-2020,Phone,cover1,1000,10,Group,"Prefers ""no calls""",Email,Morning,English,Segment2'
EMPTY_ID = ",31,Male,Married,BA,Goa,Clerk,1,loyal,01-05-2020,Phone,cover1,1000,10,Group,x,Email,Morning,English,Segment2"
SHORT = "12,30,Female"
BAD_INT = GOOD.replace(",500,", ",12k,")
PLUS_INT = GOOD.replace(",500,", ",+500,")


def _lines(spark, files):
    rows = []
    for (path, version), body in files.items():
        for i, line in enumerate([HEADER] + body):
            rows.append((path, version, i + 1, line))
    return spark.createDataFrame(rows, LANDED_LINE_SCHEMA)


def test_parse_and_skip_bad_files(spark):
    lines = _lines(spark, {("a.csv", 1): [GOOD, QUOTED, EMPTY_ID],
                           ("b.csv", 1): [GOOD, SHORT, BAD_INT, PLUS_INT],
                           ("c.csv", 1): [BAD_INT], ("c.csv", 2): [GOOD]})
    rows = landing.loadable_rows(landing.current_versions(lines)).collect()
    assert len(rows) == 4
    quoted = [r for r in rows if r.customer_id == 11][0]
    assert quoted.education_level == "BA, Hons" and quoted.income_level is None
    assert quoted.customer_preferences == 'Prefers "no calls"'
    assert sum(1 for r in rows if r.customer_id is None) == 1
    rej = {(r.file_path, r.file_version, r.line_no): (r.field_count, r.reason)
           for r in landing.rejected_lines(lines).collect()}
    assert rej == {("b.csv", 1, 3): (3, "FIELD_COUNT"), ("b.csv", 1, 4): (20, "BAD_INTEGER"),
                   ("b.csv", 1, 5): (20, "BAD_INTEGER"), ("c.csv", 1, 2): (20, "BAD_INTEGER")}
    report = {r.file_path: (r.file_version, r.status, r.data_lines, r.bad_lines, r.rows_loaded,
                            r.first_bad_line) for r in landing.load_report(lines).collect()}
    assert report == {"a.csv": (1, "LOADED", 3, 0, 3, None),
                      "b.csv": (1, "SKIPPED", 4, 3, 0, 3),
                      "c.csv": (2, "LOADED", 1, 0, 1, None)}


def test_strict_load_names_bad_file(spark):
    lines = _lines(spark, {("a.csv", 1): [GOOD], ("b.csv", 1): [GOOD, SHORT]})
    with pytest.raises(landing.BadFileError, match="b.csv"):
        landing.strict_rows(lines)
    ok = _lines(spark, {("a.csv", 1): [GOOD, GOOD]})
    assert landing.strict_rows(ok).count() == 2


def test_folder_reader_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, n in (("one.csv", 5), ("two.csv", 3000)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join([HEADER] + [f"line {i}" for i in range(2, n + 1)]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_landing_folder(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_path), []).append((r.line_no, r.line))
    for name, n in (("one.csv", 5), ("two.csv", 3000)):
        rows = sorted(by_file[name])
        assert [no for no, _ in rows] == list(range(1, n + 1))
        assert rows[0][1] == HEADER and all(line == f"line {no}" for no, line in rows[1:])


def _odd_raw(spark):
    # Made-up rows with commas, quotes, blanks, accents, empty text and NULLs.
    rows = [(1, 20, " Female", "a,b", 'say "x"', "Vélmora", None, None, "", "01-05-2020",
             "Phone ", "cover1", 5, 6, "Group", "p", "c", "t", "l", "Segment1"),
            (None,) * 20, (2,) + (None,) * 19]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _as_set(rows):
    """Rows as sortable tuples; empty text and NULL compare equal (CSV cannot tell them)."""
    return sorted(tuple((True, "") if v is None or v == "" else (False, v) for v in r)
                  for r in rows)


def test_land_csv_round_trip(spark, scratch):
    df = _odd_raw(spark)
    folder = os.path.join(scratch, "inbound")
    land_csv(df, folder, RAW_HEADER_NAMES)
    land_csv(df, folder, RAW_HEADER_NAMES)
    back = read_csv_typed(spark, folder, RAW_SCHEMA, header=True).collect()
    assert _as_set(back) == _as_set(df.collect() * 2)
    inferred = scan_csv_infer(spark, folder)
    assert inferred.columns == RAW_HEADER_NAMES
    assert dict(inferred.dtypes)["Customer ID"] in ("int", "bigint")


def test_export_gzip_round_trip(spark, scratch):
    df = _odd_raw(spark)
    path = os.path.join(scratch, "export", "t")
    export_csv_gzip(df, path)
    assert any(f.endswith(".gz") for f in os.listdir(path))
    back = read_csv_typed(spark, path, RAW_SCHEMA, header=False)
    assert _as_set(back.collect()) == _as_set(df.collect())
    assert back.select(*RAW_NAMES).where(F.col("gender") == " Female").count() == 1


def test_export_layer_skips_temporary_views(spark, scratch):
    from tessera.plans.files import export_layer
    from tessera.sources.tables import Warehouse

    wh = Warehouse.fresh(spark, "test")
    wh.replace("prod", "dim_policy", spark.createDataFrame([("G", "Group,x"), (None, None)],
                                                           "policy_id string, policy_type string"))
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("scratch_view")
    got = {r.table_name: r.row_count for r in export_layer(wh, "prod",
                                                             os.path.join(scratch, "out")).collect()}
    assert got == {"dim_policy": 2}


def test_strict_job_loads_everything_when_clean(spark, scratch):
    from tessera.plans.files import raw_file_ingest_strict

    lines = _lines(spark, {("a.csv", 1): [GOOD, QUOTED], ("b.csv", 1): [SHORT],
                           ("b.csv", 2): [EMPTY_ID]})
    lines.write.parquet(os.path.join(scratch, "landed_lines.parquet"))
    rows = raw_file_ingest_strict(spark, scratch).collect()
    assert sorted(r.customer_id or 0 for r in rows) == [0, 10, 11]


def test_second_upload_adds_new_files_and_keeps_old_ones(spark, scratch):
    folder = os.path.join(scratch, "inbound")
    df = _odd_raw(spark)

    def snapshot():
        out = {}
        for root, _, names in os.walk(folder):
            for n in names:
                if n.endswith(".csv"):
                    path = os.path.join(root, n)
                    with open(path, "rb") as fh:
                        out[path] = fh.read()
        return out

    land_csv(df, folder, RAW_HEADER_NAMES)
    first = snapshot()
    land_csv(df, folder, RAW_HEADER_NAMES)
    second = snapshot()
    assert set(first) < set(second)
    assert all(second[p] == body for p, body in first.items())
    assert all(body.decode().splitlines()[0] == HEADER for body in second.values() if body)


def test_folder_ingest_skips_bad_files(spark, scratch):
    from tessera.plans.files import ingest_landing_folder

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, body in (("good.csv", [GOOD, QUOTED]), ("bad.csv", [GOOD, SHORT]),
                       ("empty.csv", [])):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join([HEADER] + body) + "\n")
    rows = ingest_landing_folder(spark, folder).collect()
    assert sorted(r.customer_id for r in rows) == [10, 11]


def test_line_breaks_survive_uploads_and_exports(spark, scratch):
    values = ["a\nb", "a\rb", "a\r\nb", "\r", " x ", 'q"\n"', None, ""]
    df = raw_rows(spark, [{"customer_id": i, "occupation": v, "gender": v} for i, v in enumerate(values)]).coalesce(3)
    land_csv(df, f"{scratch}/inbound", RAW_HEADER_NAMES, 3)
    export_csv_gzip(df, f"{scratch}/plain")
    export_csv_gzip(df, f"{scratch}/headed", header=True)
    for folder, header in (("inbound", True), ("plain", False), ("headed", True)):
        back = read_csv_typed(spark, f"{scratch}/{folder}", RAW_SCHEMA, header=header).collect()
        assert {r["customer_id"]: r["occupation"] or None for r in back} == {i: v or None for i, v in enumerate(values)}


def test_rows_of_a_one_column_table_with_nulls_are_counted(spark, scratch):
    df = spark.createDataFrame([("a",), (None,), ("b\n\nc",), (None,)], "v string")
    export_csv_gzip(df.where("v IS NULL OR v = 'a'"), f"{scratch}/one")
    assert count_csv_rows(spark, f"{scratch}/one", df.schema) == 3


def test_landed_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    df = spark.range(0, 25, 1, 1).selectExpr("id", "concat('a\n', id) AS name")
    land_csv(df, f"{scratch}/inbound", ["id", "name"])
    back = read_csv_typed(spark, f"{scratch}/inbound", df.schema, header=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert len(back.inputFiles()) == 3
