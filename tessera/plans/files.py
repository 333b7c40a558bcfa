"""File jobs: batch ingest of landed CSV files, landing uploads, exports and table writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.publish import PRIOR_TABLES, PROD, register_published
from tessera.plans.star import raw_table
from tessera.schemas import FACT_TABLE, PROD_TABLES, RAW_COLUMNS, RAW_HEADER_NAMES, RAW_SCHEMA
from tessera.sources import landing
from tessera.sources.csv_files import count_csv_rows, export_csv_gzip, land_csv, read_csv_typed
from tessera.sources.tables import Warehouse, clustered, interleaved, read_source, write_modes_table

RAW = "raw"
QUARANTINE = "quarantine"
REPORTS = "reports"
BATCH_TABLE = "batch_loaded"


def landed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every landed file version."""
    return read_source(spark, source_dir, "landed_lines").select(
        "file_path", "file_version", "line_no", "line")


def ingest_batch(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load the landing folder's current files into RAW; files with a bad line are skipped
    whole and reported.  The rows are appended (new part files) to the batch loader's own
    folder; returns the batch-loaded RAW table."""
    current = landing.current_versions(lines)
    wh.replace(REPORTS, "raw_load_report",
               landing.file_status(landing.parse_lines(current), landing.files_of(current)))
    folder = wh.folder(RAW, BATCH_TABLE)
    status = wh.read(REPORTS, "raw_load_report")
    landing.loadable_rows(current, status).write.mode("append").parquet(folder)
    wh.point(RAW, BATCH_TABLE, folder)
    return wh.read(RAW, BATCH_TABLE)


def raw_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-load every file in the landing folder into RAW, skipping files with bad lines."""
    wh = Warehouse.fresh(spark, "ingest")
    return ingest_batch(wh, landed_lines(spark, source_dir))


def ingest_landing_folder(spark: SparkSession, folder: str, wh: Warehouse | None = None
                          ) -> DataFrame:
    """Batch-load the CSV files under a landing folder into RAW (files with a bad line are
    skipped whole and reported); lines are numbered per file from the files themselves."""
    wh = wh or Warehouse.fresh(spark, "ingest")
    return ingest_batch(wh, landing.read_landing_folder(spark, folder))


def raw_file_ingest_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing load: every data line of every current file, or nothing if one is bad.

    The error naming the bad file is kept in the load log; the result is then empty.
    """
    wh = Warehouse.fresh(spark, "ingest")
    current = landing.current_versions(landed_lines(spark, source_dir))
    try:
        rows = landing.strict_rows(current)
    except landing.BadFileError as err:
        wh.replace(REPORTS, "strict_load_log", spark.createDataFrame(
            [("FAILED", str(err))], "status string, message string"))
        return landing.empty_raw(spark)
    wh.replace(RAW, BATCH_TABLE, rows)
    return wh.read(RAW, BATCH_TABLE)


def raw_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: version examined, LOADED/SKIPPED, line counts, first bad line."""
    return landing.load_report(landed_lines(spark, source_dir))


def rejected_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bad data line of every file version, stored in a quarantine table."""
    wh = Warehouse.fresh(spark, "ingest")
    wh.replace(QUARANTINE, "rejected_csv_lines",
               landing.rejected_lines(landed_lines(spark, source_dir)))
    return wh.read(QUARANTINE, "rejected_csv_lines")


def land_raw_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upload RAW records as header-bearing CSV files into a new landing folder and read
    them back by position."""
    wh = Warehouse.fresh(spark, "landing")
    folder = f"{wh.root}/landing/inbound"
    land_csv(raw_table(spark, source_dir), folder, RAW_HEADER_NAMES)
    return read_csv_typed(spark, folder, RAW_SCHEMA, header=True)


def export_layer(wh: Warehouse, layer: str, root: str) -> DataFrame:
    """Export every catalog table of ``layer`` (temporary views excluded) as gzip CSV under
    ``<root>/<layer>/<table>/`` and report the rows read back from each folder."""
    counts = []
    for table in wh.tables(layer):
        df = wh.read(layer, table)
        path = f"{root}/{layer}/{table}"
        export_csv_gzip(df, path)
        counts.append((table, count_csv_rows(wh.spark, path, df.schema)))
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_prod_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the production layer, found from the catalog, as gzip CSV folders."""
    wh = Warehouse.fresh(spark, "export")
    register_published(wh, source_dir)
    return export_layer(wh, PROD, f"{wh.root}/export")


def export_table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the published customer dimension as gzip CSV and read it back by position."""
    wh = Warehouse.fresh(spark, "export")
    df = read_source(spark, source_dir, "prior_dim_customer")
    schema = PROD_TABLES["dim_customer"][0]
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    path = f"{wh.root}/export/prod/dim_customer"
    export_csv_gzip(df, path)
    return read_csv_typed(spark, path, schema, header=False)


def clustered_dim_customer_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the customer dimension clustered by segment and product at once, and the fact by product."""
    wh = Warehouse.fresh(spark, "clustered")
    for table, prior in (("dim_customer", "prior_dim_customer"),
                         (FACT_TABLE, "prior_fact_transactions")):
        schema, key, cluster = PROD_TABLES[table]
        df = read_source(spark, source_dir, prior).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        wh.replace(PROD, table, (interleaved if len(cluster) > 1 else clustered)(df, cluster, key))
    return wh.read(PROD, "dim_customer")


def table_write_modes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a table under error-if-exists, append, ignore and error-if-exists again (which
    must fail without writing), report each row's copies, then overwrite it."""
    wh = Warehouse.fresh(spark, "modes")
    df = read_source(spark, source_dir, "prior_dim_date").select("date_key", "date")
    path = f"{wh.root}/modes/dim_date"
    write_modes_table(df, path, "errorifexists")
    write_modes_table(df, path, "append")
    write_modes_table(df, path, "ignore")
    try:
        write_modes_table(df, path, "errorifexists")
        raise RuntimeError("error-if-exists wrote into an existing table")
    except AnalysisException:
        pass
    copies = (spark.read.parquet(path).groupBy("date_key", "date")
              .agg(F.count(F.lit(1)).alias("copies")))
    wh.replace(REPORTS, "write_modes", copies)
    write_modes_table(df, path, "overwrite")
    if spark.read.parquet(path).count() != df.count():
        raise RuntimeError("overwrite did not leave every row once")
    return wh.read(REPORTS, "write_modes")


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

PARSED_LINES_SQL = """
SELECT file_path, file_version, line_no, line, len(f) AS field_count, f,
  CASE WHEN len(f) <> 20 THEN 'FIELD_COUNT'
       WHEN NOT (list_bool_and(list_transform([f[1], f[2], f[8], f[13], f[14]],
              lambda v: v IS NULL OR (regexp_full_match(v, '-?[0-9]+')
                                  AND TRY_CAST(v AS BIGINT) IS NOT NULL))))
         THEN 'BAD_INTEGER' END AS reason
FROM (SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
        lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                         THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END, ''))
        AS f
      FROM landed_lines WHERE line_no > 1)
"""

CURRENT_LINES_SQL = """
SELECT l.* FROM landed_lines l
JOIN (SELECT file_path, max(file_version) AS v FROM landed_lines GROUP BY 1) m
  ON l.file_path = m.file_path AND l.file_version = m.v
"""

REJECTED_CSV_LINES_SQL = f"""
SELECT file_path, file_version, line_no, line, CAST(field_count AS INTEGER) AS field_count, reason
FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

RAW_LOAD_REPORT_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
files AS (SELECT DISTINCT file_path, file_version FROM cur),
p AS (SELECT * FROM ({PARSED_LINES_SQL.replace('FROM landed_lines', 'FROM cur')})),
agg AS (SELECT file_path, file_version, count(*) AS data_lines, count(reason) AS bad_lines,
          min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line
        FROM p GROUP BY 1, 2)
SELECT f.file_path, f.file_version,
  CASE WHEN coalesce(bad_lines, 0) = 0 THEN 'LOADED' ELSE 'SKIPPED' END AS status,
  coalesce(data_lines, 0) AS data_lines, coalesce(bad_lines, 0) AS bad_lines,
  CASE WHEN coalesce(bad_lines, 0) = 0 THEN coalesce(data_lines, 0) ELSE 0 END AS rows_loaded,
  CAST(first_bad_line AS INTEGER) AS first_bad_line
FROM files f LEFT JOIN agg a USING (file_path, file_version)
"""

def loaded_rows_sql(lines_relation: str, origin: str = "") -> str:
    """RAW rows of the files in ``lines_relation`` that have no bad line, after the columns of ``origin``."""
    parsed = PARSED_LINES_SQL.replace("FROM landed_lines", f"FROM {lines_relation}")
    return f"""
WITH p AS ({parsed})
SELECT {origin} CAST(f[1] AS BIGINT) AS customer_id, CAST(f[2] AS BIGINT) AS age, f[3] AS gender,
  f[4] AS marital_status, f[5] AS education_level, f[6] AS geographic_information,
  f[7] AS occupation, CAST(f[8] AS BIGINT) AS income_level, f[9] AS behavioral_data,
  f[10] AS purchase_history, f[11] AS interactions_with_customer_service,
  f[12] AS insurance_products_owned, CAST(f[13] AS BIGINT) AS coverage_amount,
  CAST(f[14] AS BIGINT) AS premium_amount, f[15] AS policy_type,
  f[16] AS customer_preferences, f[17] AS preferred_communication_channel,
  f[18] AS preferred_contact_time, f[19] AS preferred_language, f[20] AS segmentation_group
FROM p
WHERE (file_path, file_version) NOT IN (SELECT file_path, file_version FROM p
                                        WHERE reason IS NOT NULL)
"""


RAW_FILE_INGEST_SQL = loaded_rows_sql(f"({CURRENT_LINES_SQL})")

RAW_FILE_INGEST_STRICT_SQL = f"""
SELECT * FROM ({RAW_FILE_INGEST_SQL})
WHERE NOT EXISTS (SELECT 1 FROM ({PARSED_LINES_SQL.replace("FROM landed_lines",
                                                           f"FROM ({CURRENT_LINES_SQL})")})
                  WHERE reason IS NOT NULL)
"""


def _text_as_csv_reads_it(table: str, columns: list[tuple[str, object]]) -> str:
    """A table's rows as they read back from CSV: empty text comes back as NULL."""
    from pyspark.sql import types as T

    cols = [f"nullif({n}, '') AS {n}" if isinstance(t, T.StringType) else n for n, t in columns]
    return f"SELECT {', '.join(cols)} FROM {table}"


LAND_RAW_CSV_SQL = _text_as_csv_reads_it("segmentation_raw", RAW_COLUMNS)

EXPORT_TABLE_ROUNDTRIP_SQL = _text_as_csv_reads_it(
    "prior_dim_customer", [(f.name, f.dataType) for f in PROD_TABLES["dim_customer"][0].fields])

CLUSTERED_DIM_CUSTOMER_WRITE_SQL = "SELECT * FROM prior_dim_customer"

TABLE_WRITE_MODES_SQL = """
SELECT date_key, date, 2 * count(*) AS copies FROM prior_dim_date GROUP BY 1, 2
"""

EXPORT_PROD_LAYER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {p}"
    for t, p in PRIOR_TABLES.items())
