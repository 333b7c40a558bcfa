"""Streaming jobs over the landing notifications and landed file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.files import PARSED_LINES_SQL, landed_lines, loaded_rows_sql
from tessera.plans.star import raw_table
from tessera.sources.tables import new_run_root
from tessera.streaming import aggregates
from tessera.streaming.ingest import (StreamLayout, load_history, notification_table,
                                      run_ingest)
from tessera.streaming.reload import run_reload


def _notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """The notification table of the input folder, read as a stream."""
    return notification_table(spark, source_dir, "landed_files")


def ingest_notified(spark: SparkSession, source_dir: str, root: str | None = None
                    ) -> tuple[StreamLayout, DataFrame]:
    """Run the auto-ingest over every notification so far; return its folders and rows."""
    layout = StreamLayout(root or new_run_root(spark, "stream"))
    rows = run_ingest(spark, _notifications(spark, source_dir), landed_lines(spark, source_dir), layout)
    return layout, rows


def raw_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """RAW rows loaded by the auto-ingest: each notified path once, at its first notice."""
    return ingest_notified(spark, source_dir)[1]


def stream_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing path: version the auto-ingest took, when, notifications, rows loaded."""
    layout, _ = ingest_notified(spark, source_dir)
    return load_history(spark, layout)


def raw_table_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """RAW as one table over the batch-loaded rows and the stream-loaded rows, each loader
    keeping its own folder."""
    _, streamed = ingest_notified(spark, source_dir)
    return raw_table(spark, source_dir).unionByName(streamed)


def rewritten_file_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """RAW rows that follow rewritten landing files: each path's latest good version."""
    return run_reload(spark, _notifications(spark, source_dir), landed_lines(spark, source_dir),
                      StreamLayout(new_run_root(spark, "reload")))


def stream_premium_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running rows and premium per place over the RAW rows the auto-ingest loads."""
    layout, _ = ingest_notified(spark, source_dir)
    out = f"{layout.root}/premium_by_place"
    q = aggregates.premium_by_place_stream(spark, layout, out, f"{layout.root}/_checkpoints/premium_by_place")
    q.awaitTermination()
    return aggregates.premium_by_place_totals(spark, out)


def notification_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per notification event with its deliveries and arrival lag."""
    root = new_run_root(spark, "notify")
    out = f"{root}/dedup"
    q = aggregates.notification_dedup_stream(_notifications(spark, source_dir), out,
                                             f"{root}/_checkpoints/dedup")
    q.awaitTermination()
    return aggregates.newest_rows(spark, out, "event_id")


def landing_hourly_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and bytes landed per hour of write time, redeliveries counted once."""
    root = new_run_root(spark, "notify")
    out = f"{root}/hourly"
    q = aggregates.hourly_arrivals_stream(_notifications(spark, source_dir), out,
                                          f"{root}/_checkpoints/hourly")
    q.awaitTermination()
    return aggregates.latest_snapshot(spark, out)


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

NOTIFICATION_DEDUP_SQL = """
SELECT event_id, min(event_name) AS event_name, min(file_path) AS file_path,
  min(file_version) AS file_version, min(event_time) AS event_time,
  min(size_bytes) AS size_bytes, min(received_at) AS first_received_at,
  count(*) AS deliveries,
  (epoch_us(min(received_at)) - epoch_us(min(event_time))) / 1e6 AS lag_seconds
FROM landed_files GROUP BY 1
"""

LANDING_HOURLY_ARRIVALS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, count(*) AS files,
  CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (event_id) event_id, event_time, size_bytes FROM landed_files)
GROUP BY 1
"""

FIRST_NOTIFICATIONS_SQL = """
SELECT file_path, file_version, received_at AS first_received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY received_at, event_id) AS rn
  FROM landed_files) WHERE rn = 1
"""

NOTIFIED_LINES_SQL = f"""
SELECT l.* FROM landed_lines l
JOIN ({FIRST_NOTIFICATIONS_SQL}) n USING (file_path, file_version)
"""

RAW_STREAM_INGEST_SQL = loaded_rows_sql(f"({NOTIFIED_LINES_SQL})")

REWRITTEN_FILE_RELOAD_SQL = f"""
WITH good AS ({loaded_rows_sql("(SELECT l.* FROM landed_lines l SEMI JOIN landed_files n USING (file_path, file_version))",
                               "file_path, file_version, line_no,")})
SELECT * FROM good WHERE (file_path, file_version) IN (
  SELECT (file_path, max(file_version)) FROM landed_lines SEMI JOIN landed_files USING (file_path, file_version)
  WHERE (file_path, file_version) NOT IN (SELECT (file_path, file_version) FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL)
  GROUP BY file_path)
"""

RAW_TABLE_UNION_SQL = f"""
SELECT * FROM segmentation_raw
UNION ALL
SELECT * FROM ({RAW_STREAM_INGEST_SQL})
"""

STREAM_PREMIUM_BY_PLACE_SQL = f"""
SELECT geographic_information, count(*) AS row_count,
  CAST(sum(premium_amount) AS BIGINT) AS total_premium
FROM ({RAW_STREAM_INGEST_SQL}) GROUP BY 1
"""

STREAM_LOAD_HISTORY_SQL = f"""
WITH p AS ({PARSED_LINES_SQL.replace("FROM landed_lines", f"FROM ({NOTIFIED_LINES_SQL})")}),
st AS (SELECT file_path, count(*) AS data_lines, count(reason) AS bad_lines FROM p GROUP BY 1)
SELECT n.file_path, n.file_version, n.first_received_at,
  (SELECT count(*) FROM landed_files f WHERE f.file_path = n.file_path) AS notifications,
  CASE WHEN coalesce(st.bad_lines, 0) = 0 THEN 'LOADED' ELSE 'SKIPPED' END AS status,
  CASE WHEN coalesce(st.bad_lines, 0) = 0 THEN coalesce(st.data_lines, 0) ELSE 0 END
    AS rows_loaded
FROM ({FIRST_NOTIFICATIONS_SQL}) n LEFT JOIN st USING (file_path)
"""
