"""Profiling jobs over the RAW table: the quality report and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import profile
from tessera.plans.star import raw_table
from tessera.schemas import RAW_INTEGER_COLUMNS, RAW_NAMES
from tessera.sources.tables import Warehouse

REPORTS = "reports"


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values, numeric statistics and value counts of RAW, stored as a table."""
    wh = Warehouse.fresh(spark, "profile")
    wh.replace(REPORTS, "data_quality_report", profile.quality_report(raw_table(spark, source_dir)))
    return wh.read(REPORTS, "data_quality_report")


def profile_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percentage per RAW column."""
    return profile.profile_missing(raw_table(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, stddev, min, max of every numeric RAW column."""
    return profile.profile_numeric(raw_table(spark, source_dir))


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact value frequencies of every text RAW column."""
    return profile.profile_value_counts(raw_table(spark, source_dir))


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of RAW rows."""
    return profile.row_count(raw_table(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five RAW rows for a quick look."""
    return profile.preview_rows(raw_table(spark, source_dir), 5)


def column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """RAW columns split into numeric and other, with their types."""
    return profile.column_types(raw_table(spark, source_dir))


def filter_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """RAW rows without an income level."""
    return profile.filter_missing(raw_table(spark, source_dir), "income_level")


def approx_distinct_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values per RAW column (relative standard deviation 1%)."""
    return profile.approx_distinct_by_column(raw_table(spark, source_dir), 0.01)


def approx_numeric_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric RAW column."""
    return profile.approx_numeric_quantiles(raw_table(spark, source_dir))


def hot_customer_ids(spark: SparkSession, source_dir: str, min_share: float = 0.01
                     ) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all RAW rows (NULL ids count in the
    total only).  The total is one scalar; the per-id counts aggregate partially per task."""
    raw = raw_table(spark, source_dir)
    total = raw.count()
    counts = raw.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    return (counts.where(F.col("row_count") >= F.lit(min_share * total))
            .select("customer_id", "row_count",
                    (F.col("row_count") / F.lit(float(total))).alias("share")))


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM segmentation_raw"

FILTER_MISSING_SQL = "SELECT * FROM segmentation_raw WHERE income_level IS NULL"

HOT_CUSTOMER_IDS_SQL = """
SELECT customer_id, count(*) AS row_count,
  count(*)::DOUBLE / (SELECT count(*) FROM segmentation_raw) AS share
FROM segmentation_raw WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM segmentation_raw)
"""

PROFILE_MISSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0), 2) AS missing_pct "
    f"FROM segmentation_raw" for c in RAW_NAMES)

PROFILE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS count FROM segmentation_raw "
    f"GROUP BY {c}" for c in RAW_NAMES if c not in RAW_INTEGER_COLUMNS)

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM segmentation_raw" for c in RAW_INTEGER_COLUMNS)

DATA_QUALITY_REPORT_SQL = f"""
SELECT column_name, 'missing_count' AS metric, NULL::VARCHAR AS value,
  missing_count::DOUBLE AS measure FROM ({PROFILE_MISSING_SQL})
UNION ALL
SELECT column_name, 'missing_pct', NULL, missing_pct::DOUBLE FROM ({PROFILE_MISSING_SQL})
UNION ALL
SELECT column_name, metric, NULL, measure FROM (
  SELECT column_name, 'count' AS metric, count::DOUBLE AS measure FROM ({PROFILE_NUMERIC_SQL})
  UNION ALL SELECT column_name, 'mean', mean FROM ({PROFILE_NUMERIC_SQL})
  UNION ALL SELECT column_name, 'stddev', stddev FROM ({PROFILE_NUMERIC_SQL})
  UNION ALL SELECT column_name, 'min', min FROM ({PROFILE_NUMERIC_SQL})
  UNION ALL SELECT column_name, 'max', max FROM ({PROFILE_NUMERIC_SQL}))
UNION ALL
SELECT column_name, 'value_count', value, count::DOUBLE FROM ({PROFILE_VALUE_COUNTS_SQL})
"""

COLUMN_TYPES_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
    ELSE lower(data_type) END AS data_type,
  data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
    OR data_type LIKE 'DECIMAL%' AS is_numeric
FROM duckdb_columns() WHERE table_name = 'segmentation_raw'
"""
