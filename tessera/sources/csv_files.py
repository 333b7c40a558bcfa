"""Comma-separated files in and out: landing uploads, typed loads, inference and export.

NULL is an empty field; empty text is written as ``""``.  Exports without a header are text lines
from built-in expressions (:func:`tessera.functions.csvtext.csv_line`), which also quote values with
surrounding blanks; files with a header come from Spark's CSV writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.csvtext import csv_line


def _reader(spark: SparkSession, header: bool):
    return (spark.read.option("header", str(header).lower())
            .option("escape", '"')
            .option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("recursiveFileLookup", "true"))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool,
                   fail_fast: bool = True) -> DataFrame:
    """Read CSV files by position into a declared schema (skipping one header line per file
    when ``header``); a value that does not fit its type fails the read.  Quoted values may hold
    line breaks, so each file is read by one task."""
    r = _reader(spark, header).schema(schema).option("multiLine", "true")
    if fail_fast:
        r = r.option("mode", "FAILFAST")
    return r.csv(path)


def count_csv_rows(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Rows of headerless CSV files, read back by type.  Readers skip empty lines, but in a table of
    one column these are its NULLs."""
    rows = read_csv_typed(spark, path, schema, header=False).count()
    if len(schema) == 1:
        lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
        rows += lines.where("value = ''").count()
    return rows


def scan_csv_infer(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files taking names from the header and inferring each column's type."""
    return _reader(spark, True).option("inferSchema", "true").csv(path)


def export_csv_gzip(df: DataFrame, path: str, header: bool = False) -> None:
    """Write ``df`` as gzip-compressed CSV part files under ``path`` (one line per row)."""
    if header:
        _write_with_headers(df, path, df.columns, "gzip")
    else:
        df.select(csv_line(list(df.columns)).alias("value")).write.mode("errorifexists").option("compression", "gzip").text(path)


def land_csv(df: DataFrame, folder: str, header_names: list[str], files: int | None = None
             ) -> None:
    """Write ``df`` into ``folder`` as header-bearing CSV files with names never used before;
    files already in the folder are left untouched."""
    _write_with_headers(df, folder, header_names, None, files)


# A file whose values may hold line breaks is read by one task, so a file has no more rows than this.
ROWS_PER_FILE = 1_000_000


def _write_with_headers(df: DataFrame, folder: str, header: list[str], compression: str | None,
                        files: int | None = None) -> None:
    """Append ``df`` as CSV part files that each start with ``header``.

    Values are quoted where a line break, comma or quote needs it, and inner quotes are doubled.
    Part-file names carry the job's unique id, so an append never touches existing files.
    """
    out = df.toDF(*header)
    w = ((out.repartition(files) if files else out).write.mode("append").option("header", "true").option("escape", '"')
         .option("lineSep", "\n").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if compression:
        w = w.option("compression", compression)
    w.option("maxRecordsPerFile", ROWS_PER_FILE).csv(folder)
