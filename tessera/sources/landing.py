"""Loading landed CSV files into RAW.

A landed file is seen as its lines: (file_path, file_version, line_no, line).  Lines are
split into fields with a regular expression (JVM side, no Python per row), checked, and
bound by position to the 20 raw columns.  Line 1 of every file is a header and is skipped.

A line is bad when it does not give exactly 20 fields, or when a non-empty integer field is
not an optional minus and digits within the 64-bit range.  A file with any bad line loads
nothing (per-file status is a partial aggregate, joined back by file), or, in the strict
load, the whole load fails.

:func:`read_landing_folder` turns a folder of real files into the same line table, numbering
lines without moving a file into one task: each file split is read in order, and a small
per-split count gives every split its offset within the file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.csvtext import csv_values, is_bigint_text
from tessera.operators.sizing import broadcast_if_small
from tessera.schemas import RAW_COLUMNS, RAW_INTEGER_COLUMNS, RAW_NAMES, RAW_SCHEMA

HEADER_LINES = 1
FIELD_COUNT = len(RAW_COLUMNS)


class BadFileError(RuntimeError):
    """A strict load met a bad line."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, field count and the reason a line is bad (or NULL).

    Output: file_path, file_version, line_no, line, field_count, reason, then the 20 raw
    columns (integers as bigint; NULL where the line is bad).  The work is split into
    projections (split, unquote, check and cast) so each field is unquoted once and every
    step stays small enough for whole-stage code generation.
    """
    keep = ["file_path", "file_version", "line_no", "line"]
    split = lines.where(F.col("line_no") > HEADER_LINES).select(
        *keep, csv_values("line").alias("_values"))
    texts = split.select(
        *keep, F.size("_values").cast("int").alias("field_count"),
        *[F.get(F.col("_values"), i).alias(f"_t{i}") for i in range(len(RAW_NAMES))])
    idx = {name: i for i, name in enumerate(RAW_NAMES)}
    ints_ok = reduce(lambda a, b: a & b,
                     [is_bigint_text(F.col(f"_t{idx[c]}")) for c in RAW_INTEGER_COLUMNS])
    reason = (F.when(F.col("field_count") != FIELD_COUNT, F.lit("FIELD_COUNT"))
              .when(~ints_ok, F.lit("BAD_INTEGER")))
    typed: list[Column] = []
    for name, dt in RAW_COLUMNS:
        c = F.col(f"_t{idx[name]}")
        typed.append((c.try_cast("bigint") if name in RAW_INTEGER_COLUMNS else c)
                     .cast(dt).alias(name))
    return texts.select(*keep, "field_count", reason.alias("reason"), *typed)


def current_versions(lines: DataFrame) -> DataFrame:
    """Lines of the highest version of each file path (what the landing folder now holds).

    The per-file table has one row per landed path; it is broadcast when its size is
    checked, so the lines are not shuffled by file (a large file would skew that shuffle).
    """
    latest = lines.groupBy("file_path").agg(F.max("file_version").alias("file_version"))
    return lines.join(broadcast_if_small(latest), ["file_path", "file_version"], "left_semi")


def file_status(parsed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per file version: data lines, bad lines, first bad line, status and rows loaded.

    ``files`` (file_path, file_version) lists files to report even when they have no data
    line; by default the files present in ``parsed``.
    """
    agg = parsed.groupBy("file_path", "file_version").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count("reason").alias("bad_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"))
    if files is not None:
        agg = files.join(agg, ["file_path", "file_version"], "left").select(
            "file_path", "file_version",
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"), "first_bad_line")
    loaded = F.col("bad_lines") == 0
    return agg.select(
        "file_path", F.col("file_version").cast("int").alias("file_version"),
        F.when(loaded, F.lit("LOADED")).otherwise(F.lit("SKIPPED")).alias("status"),
        F.col("data_lines").cast("long").alias("data_lines"),
        F.col("bad_lines").cast("long").alias("bad_lines"),
        F.when(loaded, F.col("data_lines")).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"))


def files_of(lines: DataFrame) -> DataFrame:
    return lines.select("file_path", "file_version").distinct()


def loadable_rows(lines: DataFrame, status: DataFrame | None = None,
                  origin: tuple[str, ...] = ()) -> DataFrame:
    """RAW rows of every file version in ``lines`` that has no bad line, after the columns of
    ``origin`` (file_path, file_version, line_no).

    ``status`` is an already stored :func:`file_status` of the same lines; when given, the
    skipped files come from it (one row per file) instead of from another parse.
    """
    parsed = parse_lines(lines)
    if status is not None:
        bad_files = status.where(F.col("status") == "SKIPPED").select(
            "file_path", "file_version")
    else:
        bad_files = parsed.where(F.col("reason").isNotNull()).select(
            "file_path", "file_version").distinct()
    good = parsed.where(F.col("reason").isNull()).join(
        broadcast_if_small(bad_files), ["file_path", "file_version"], "left_anti")
    return good.select(*origin, *RAW_NAMES)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line with its field count and reason (FIELD_COUNT or BAD_INTEGER)."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_path", "file_version", "line_no", "line", "field_count", "reason")


def load_report(lines: DataFrame) -> DataFrame:
    """Per file path, about its current version: status, line counts, first bad line."""
    current = current_versions(lines)
    return file_status(parse_lines(current), files_of(current))


def strict_rows(lines: DataFrame) -> DataFrame:
    """All data lines of all files as RAW rows, or :class:`BadFileError` naming a bad file."""
    parsed = parse_lines(lines)
    bad = (parsed.where(F.col("reason").isNotNull())
           .groupBy("file_path").agg(F.min("line_no").alias("line_no"))
           .orderBy("file_path").limit(1).collect())
    if bad:
        raise BadFileError(f"bad line {bad[0]['line_no']} in file {bad[0]['file_path']}")
    return parsed.select(*RAW_NAMES)


def read_landing_folder(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    """Lines of every file under ``folder`` as (file_path, file_version, line_no, line).

    Each file split is read in order; ``monotonically_increasing_id`` gives positions inside
    a split, and one row per split (its line count) gives the split's offset in its file.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    splits = text.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.min("_pos").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = text.join(offsets.select("file_path", "_block", "_first", "_offset"),
                         ["file_path", "_block"])
    return numbered.select(
        "file_path", F.lit(version).cast("int").alias("file_version"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")


def empty_raw(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMA)
