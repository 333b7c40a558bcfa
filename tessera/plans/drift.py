"""How far newly landed records depart from RAW, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.totals import running_totals
from tessera.plans.files import RAW_FILE_INGEST_SQL, raw_file_ingest
from tessera.plans.star import raw_table
from tessera.schemas import RAW_COLUMNS, RAW_NAMES
from tessera.sources.tables import Warehouse

_NUMBERS = [n for n, t in RAW_COLUMNS if t.simpleString() == "bigint"]
# Counts of two tables multiplied with each other exceed 64 bits.
_EXACT = "decimal(38,0)"


def value_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """(column_name, text, number, old, new): how many rows of each table hold each value of each raw column."""
    entries = F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), (F.lit(None).cast("string") if c in _NUMBERS else F.col(c)).alias("text"),
        (F.col(c) if c in _NUMBERS else F.lit(None).cast("long")).alias("number")) for c in RAW_NAMES]))
    sides = old.select(entries, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(entries, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    return sides.groupBy("column_name", "text", "number").agg(F.sum("_old").alias("old"), F.sum("_new").alias("new"))


def drift(counts: DataFrame) -> DataFrame:
    """Missing shares, unseen values and drift of every column, from stored :func:`value_counts`.

    Text: half the summed differences between the shares of each value.  Numbers: the largest
    difference between the shares of values up to any number.  The differences, scaled to whole
    numbers, sum up to nothing over a column, so one running total over all columns in turn
    starts afresh at each; no task holds a whole column."""
    is_number = F.col("column_name").isin(_NUMBERS)
    known = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.coalesce(F.sum(F.when(known, F.col("old"))), F.lit(0)).alias("old_known"),
        F.coalesce(F.sum(F.when(known, F.col("new"))), F.lit(0)).alias("new_known"),
        F.count_if(known & (F.col("old") == 0)).alias("unseen_values"))
    totals = totals.withColumns({"old_all": F.when(is_number, F.col("old_known")).otherwise(F.col("old_rows")),
                                 "new_all": F.when(is_number, F.col("new_known")).otherwise(F.col("new_rows"))})
    # One row per column of the raw table, however large it is.
    apart = counts.where(known | ~is_number).join(F.broadcast(totals), "column_name").withColumn(
        "apart", (F.col("new").cast(_EXACT) * F.col("old_all") - F.col("old").cast(_EXACT) * F.col("new_all")).cast(_EXACT))
    text = apart.where(~is_number).groupBy("column_name").agg((F.sum(F.abs("apart")) / 2).cast("double").alias("apart"))
    number = (running_totals(apart.where(is_number).select("column_name", "number", "apart"),
                             [F.col("column_name"), F.col("number")], {"so_far": "apart"})
              .groupBy("column_name").agg(F.max(F.abs("so_far")).cast("double").alias("apart")))
    share = F.expr("IF(old_all > 0 AND new_all > 0, apart / (CAST(old_all AS DOUBLE) * new_all), NULL)")
    return totals.join(text.unionByName(number), "column_name", "left").select(
        "column_name", F.expr("try_divide(old_rows - old_known, old_rows)").alias("raw_missing"),
        F.expr("try_divide(new_rows - new_known, new_rows)").alias("landed_missing"), "unseen_values", share.alias("drift"))


def drift_report(wh: Warehouse, old: DataFrame, new: DataFrame) -> DataFrame:
    """:func:`drift` between two raw tables, one row per raw column even if both are empty."""
    wh.replace("reports", "value_counts", value_counts(old, new))
    columns = wh.spark.createDataFrame([(c,) for c in RAW_NAMES], "column_name string")
    return columns.join(drift(wh.read("reports", "value_counts")), "column_name", "left").fillna(0, ["unseen_values"])


def landing_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the records that the landing folder's files load with all of RAW."""
    return drift_report(Warehouse.fresh(spark, "drift"), raw_table(spark, source_dir), raw_file_ingest(spark, source_dir))


# --- the same result in SQL (DuckDB, input tables as views), used by the tests -----------

def _drift_sql(column: str) -> str:
    number = column in _NUMBERS
    total = f"count({column})" if number else "count(*)"
    apart = ("max(abs(so_far))" if number else "sum(abs(apart)) / 2")
    keep = f"WHERE {column} IS NOT NULL" if number else ""
    return f"""
SELECT '{column}' AS column_name, (SELECT count(*) - count({column}) FROM segmentation_raw) / (SELECT nullif(count(*), 0) FROM segmentation_raw) AS raw_missing,
  (SELECT count(*) - count({column}) FROM landed) / (SELECT nullif(count(*), 0) FROM landed) AS landed_missing,
  (SELECT count(DISTINCT {column}) FROM landed WHERE {column} NOT IN (SELECT {column} FROM segmentation_raw WHERE {column} IS NOT NULL)) AS unseen_values,
  (SELECT {apart} FROM (SELECT apart, sum(apart) OVER (ORDER BY v) AS so_far FROM (SELECT v, sum(share) AS apart FROM (
    SELECT {column} AS v, 1 / (SELECT {total} FROM landed) AS share FROM landed {keep} UNION ALL
    SELECT {column}, -1 / (SELECT {total} FROM segmentation_raw) FROM segmentation_raw {keep}) GROUP BY v))) AS drift"""


LANDING_DRIFT_REPORT_SQL = f"WITH landed AS MATERIALIZED ({RAW_FILE_INGEST_SQL})" + "\nUNION ALL\n".join(map(_drift_sql, RAW_NAMES))
