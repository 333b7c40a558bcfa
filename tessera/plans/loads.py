"""Batch loads that remember their files, and checks of the landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sizing import broadcast_if_small
from tessera.plans.files import landed_lines
from tessera.schemas import DIM_CUSTOMER_SCHEMA, RAW_NAMES
from tessera.sources import landing
from tessera.sources.tables import TEXT_OPTIONS, Warehouse, new_run_root, read_source, read_table

RAW = "raw"
LOAD_LOG = "load_log"
LOADED = "incremental_loaded"
ORIGIN = ("file_path", "file_version", "line_no")


def load_new_files(wh: Warehouse, lines: DataFrame, run: int) -> DataFrame:
    """Load the files of ``lines`` whose path has not loaded before; return this run's log.

    Skipped files (with a bad line) are logged too and are tried again by later runs.  The log
    entry is written last: until then a run has not happened, and repeating it writes its rows anew."""
    log, rows = wh.folder(RAW, LOAD_LOG), wh.folder(RAW, LOADED)
    if run > 0:
        done = wh.spark.read.parquet(log).where((F.col("run") < run) & (F.col("status") == "LOADED"))
        lines = lines.join(broadcast_if_small(done.select("file_path").distinct()), "file_path", "left_anti")
    wh.replace(RAW, "load_status", landing.file_status(landing.parse_lines(lines), landing.files_of(lines)))
    status = wh.read(RAW, "load_status")
    landing.loadable_rows(lines, status, ORIGIN).write.mode("overwrite").parquet(f"{rows}/run={run}")
    status.coalesce(1).write.mode("overwrite").parquet(f"{log}/run={run}")
    return status


def loaded_rows(wh: Warehouse) -> DataFrame:
    """Rows of all logged runs, with the file and line that each comes from."""
    runs = wh.spark.read.parquet(wh.folder(RAW, LOAD_LOG)).select("run").distinct()
    rows = wh.spark.read.parquet(wh.folder(RAW, LOADED))
    return rows.join(F.broadcast(runs), "run", "left_semi").select(*ORIGIN, *RAW_NAMES)


def _utc_month(time: str) -> Column:
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def incremental_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landing folder as it stood at the end of each month, then once more as it is.

    A path loads once, at the first run that finds it without a bad line."""
    wh = Warehouse.fresh(spark, "load")
    lines = landed_lines(spark, source_dir)
    first = (read_source(spark, source_dir, "landed_files").groupBy("file_path", "file_version")
             .agg(F.min(_utc_month("event_time")).alias("month")))
    months = sorted(r["month"] for r in first.select("month").distinct().collect())
    wh.replace(RAW, "versions", landing.files_of(lines).join(first, ["file_path", "file_version"], "left"))
    for run, month in enumerate([*months, *months[-1:]] or [""]):
        there = wh.read(RAW, "versions").where(F.col("month").isNull() | (F.col("month") <= month))
        latest = there.groupBy("file_path").agg(F.max("file_version").alias("file_version"))
        load_new_files(wh, lines.join(broadcast_if_small(latest), ["file_path", "file_version"], "left_semi"), run)
    return loaded_rows(wh)


def landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every notified or present file version: announced and actual bytes, lines and a status."""
    notified = (read_source(spark, source_dir, "landed_files").groupBy("file_path", "file_version")
                .agg(F.max("size_bytes").alias("notified_bytes")))
    present = landed_lines(spark, source_dir).groupBy("file_path", "file_version").agg(
        F.sum(F.octet_length("line") + 1).alias("actual_bytes"), F.count_if(F.col("line_no") != 1).alias("data_lines"))
    status = (F.when(F.col("notified_bytes").isNull(), "NOT_NOTIFIED").when(F.col("actual_bytes").isNull(), "MISSING")
              .when(F.col("notified_bytes") != F.col("actual_bytes"), "SIZE_DIFFERS").otherwise("OK"))
    return notified.join(present, ["file_path", "file_version"], "full").select(
        "file_path", "file_version", "notified_bytes", "actual_bytes",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"), status.alias("status"))


def table_read_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published customers stored as Parquet, ORC, JSON lines and text, each read back."""
    customers = read_source(spark, source_dir, "prior_dim_customer")
    root, out = new_run_root(spark, "formats"), None
    for fmt in ("parquet", "orc", "json", "csv"):
        options = TEXT_OPTIONS if fmt == "csv" else {}
        customers.write.format(fmt).options(**options).save(f"{root}/{fmt}")
        copy = read_table(spark, fmt, f"{root}/{fmt}", DIM_CUSTOMER_SCHEMA, options).select(F.lit(fmt).alias("format"), "*")
        out = copy if out is None else out.unionByName(copy)
    return out


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

LANDING_RECONCILIATION_SQL = """
WITH n AS (SELECT file_path, file_version, max(size_bytes) AS notified_bytes FROM landed_files GROUP BY ALL),
p AS (SELECT file_path, file_version, CAST(sum(strlen(line) + 1) AS BIGINT) AS actual_bytes,
        count(*) FILTER (WHERE line_no <> 1) AS data_lines FROM landed_lines GROUP BY ALL)
SELECT file_path, file_version, notified_bytes, actual_bytes, coalesce(data_lines, 0) AS data_lines,
  CASE WHEN notified_bytes IS NULL THEN 'NOT_NOTIFIED' WHEN actual_bytes IS NULL THEN 'MISSING'
       WHEN notified_bytes <> actual_bytes THEN 'SIZE_DIFFERS' ELSE 'OK' END AS status
FROM n FULL JOIN p USING (file_path, file_version)
"""

TABLE_READ_FORMATS_SQL = """
SELECT f.format, c.* FROM prior_dim_customer c, (VALUES ('parquet'), ('orc'), ('json'), ('csv')) f(format)
"""
