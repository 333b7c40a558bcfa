"""Loads that remember their files, snapshots, and widths that stop a job."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from helpers import DEFAULTS, raw_rows
from tessera.plans import governance, loads, star
from tessera.schemas import RAW_NAMES
from tessera.sources.tables import TEXT_OPTIONS, Warehouse, read_table

GOOD = ",".join(str(DEFAULTS[c]) for c in RAW_NAMES)


def _lines(spark, files):
    """Landed lines of (path, version, data lines), each file with a header line."""
    rows = [(p, v, i + 1, line) for p, v, data in files for i, line in enumerate(["header", *data])]
    return spark.createDataFrame(rows, "file_path string, file_version int, line_no int, line string")


def test_a_path_loads_once_and_a_bad_file_is_tried_again(spark):
    wh = Warehouse.fresh(spark, "load")
    loads.load_new_files(wh, _lines(spark, [("a", 1, [GOOD, GOOD]), ("b", 1, [GOOD, "bad"])]), 0)
    found = loads.loaded_rows(wh).select(*loads.ORIGIN).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2), ("a", 1, 3)]
    now = _lines(spark, [("a", 2, [GOOD]), ("b", 2, [GOOD])])
    log = {r["file_path"]: r["status"] for r in loads.load_new_files(wh, now, 1).collect()}
    assert log == {"b": "LOADED"}
    loads.load_new_files(wh, now, 2)
    found = loads.loaded_rows(wh).select(*loads.ORIGIN).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2), ("a", 1, 3), ("b", 2, 2)]


def test_rows_of_an_interrupted_load_do_not_count(spark):
    wh = Warehouse.fresh(spark, "load")
    loads.load_new_files(wh, _lines(spark, [("a", 1, [GOOD])]), 0)
    loads.loaded_rows(wh).write.parquet(f"{wh.folder(loads.RAW, loads.LOADED)}/run=1")
    assert loads.loaded_rows(wh).count() == 1
    loads.load_new_files(wh, _lines(spark, [("a", 1, [GOOD]), ("c", 1, [GOOD])]), 1)
    assert sorted(r["file_path"] for r in loads.loaded_rows(wh).collect()) == ["a", "c"]


def test_landing_folder_loaded_month_by_month(spark, tmp_path):
    lines = _lines(spark, [("a", 1, [GOOD]), ("a", 2, [GOOD, GOOD]), ("b", 1, ["bad"]), ("b", 2, [GOOD]), ("c", 1, [GOOD])])
    lines.write.parquet(f"{tmp_path}/landed_lines.parquet")
    spark.sql("""SELECT * FROM VALUES ('a', 1, TIMESTAMP '2025-01-31 23:59:59Z'), ('a', 2, TIMESTAMP '2025-02-01 00:00:00Z'),
                 ('b', 1, TIMESTAMP '2025-01-05 00:00:00Z'), ('b', 2, TIMESTAMP '2025-03-05 00:00:00Z')
                 AS t(file_path, file_version, event_time)""").write.parquet(f"{tmp_path}/landed_files.parquet")
    found = loads.incremental_batch_load(spark, str(tmp_path)).select(*loads.ORIGIN).collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2), ("b", 2, 2), ("c", 1, 2)]


def test_stage_snapshot_outlives_the_staged_tables(spark, data_dir):
    rows = governance.stage_snapshot(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 6 and all(r["snapshot_rows"] > 0 and r["stage_rows"] == 0 for r in rows)


def test_a_member_wider_than_declared_stops_the_job(spark):
    staged = star.staged_rows(raw_rows(spark, [{"policy_type": "Family and friends"}]))
    members = governance.bounded_members(star.build_dim_policy(staged), star.build_dim_insurance_products(staged))
    with pytest.raises(PySparkException, match="policy_type longer than 10"):
        members.collect()


def test_text_copies_keep_every_value(spark, tmp_path):
    texts = [None, "", " a ", 'say "hi"', "x;y", "line\nbreak", "carriage\rreturn", "both\r\n", "é漢😀", "\\", '"', "back\\\"slash"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, value string")
    table.coalesce(1).write.options(**TEXT_OPTIONS).csv(f"{tmp_path}/t")
    found = read_table(spark, "csv", f"{tmp_path}/t", table.schema, TEXT_OPTIONS).collect()
    assert [r["value"] for r in sorted(found)] == texts
