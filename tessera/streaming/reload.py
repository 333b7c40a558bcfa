"""Keeping RAW true to landing files that are rewritten.

A notified version of a file that has no bad line takes the place of the rows that RAW holds of
that path, unless those are of the same or a later version.  Each micro-batch writes only the rows
of the versions that it loads, into a folder of its own, and a log entry per notified version last.
Readers follow the log to the latest loaded version of each path: rows of other files are not
touched, no path shows two versions, and a batch cut short leaves nothing to see and is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.sizing import broadcast_if_small
from tessera.schemas import LANDED_LINE_SCHEMA, RAW_NAMES, RAW_SCHEMA
from tessera.sources import landing
from tessera.streaming.ingest import ORIGIN, StreamLayout, is_stored, lines_of

LOG_SCHEMA = "file_path string, file_version int, held_version int, status string, data_lines bigint, batch int"


def reload_log(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """What became of every notified version: LOADED, REPLACED (an earlier one), SKIPPED or OUTDATED."""
    if not is_stored(spark, layout.log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.parquet(layout.log)


def held_files(log: DataFrame) -> DataFrame:
    """The version of each path whose rows RAW holds, and the batch that wrote them."""
    loaded = log.where(F.col("status").isin("LOADED", "REPLACED"))
    return loaded.groupBy("file_path").agg(F.max(F.struct("file_version", "batch")).alias("_held")).select(
        "file_path", "_held.file_version", "_held.batch")


def held_rows(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """RAW: the rows of the latest good version of each path, after their file, version and line."""
    if not is_stored(spark, layout.raw):
        kinds = [f for f in LANDED_LINE_SCHEMA.fields if f.name in ORIGIN]
        return spark.createDataFrame([], T.StructType([*kinds, *RAW_SCHEMA.fields]))
    held = broadcast_if_small(held_files(reload_log(spark, layout)))
    return spark.read.parquet(layout.raw).join(held, ["file_path", "file_version", "batch"], "left_semi").select(*ORIGIN, *RAW_NAMES)


def reload_batch(lines: DataFrame, layout: StreamLayout, batch: DataFrame, batch_id: int) -> None:
    """Load the best version of each path notified in this micro-batch, if it is better than the held one."""
    spark = batch.sparkSession
    log_out = f"{layout.log}/batch={batch_id}"
    if is_stored(spark, log_out):
        return
    held = held_files(reload_log(spark, layout).where(F.col("batch") < batch_id))
    notified = batch.select("file_path", "file_version").distinct().join(
        held.select("file_path", F.col("file_version").alias("held_version")), "file_path", "left")
    newer = F.col("held_version").isNull() | (F.col("file_version") > F.col("held_version"))
    read = lines_of(lines, notified.where(newer).select("file_path", "file_version"))
    # A version without any line has no status: nothing of it has landed.
    found = landing.file_status(landing.parse_lines(read), landing.files_of(read)).select(
        "file_path", "file_version", F.col("status").alias("_found"), "data_lines")
    good = F.col("_found") == "LOADED"
    best = F.max(F.when(good, F.col("file_version"))).over(Window.partitionBy("file_path"))
    status = (F.when(~newer | (good & (F.col("file_version") < F.col("_best"))), "OUTDATED")
              .when(~F.coalesce(good, F.lit(False)), "SKIPPED")
              .when(F.col("held_version").isNull(), "LOADED").otherwise("REPLACED"))
    status_out = f"{layout.root}/file_status/batch={batch_id}"
    (notified.join(found, ["file_path", "file_version"], "left").withColumn("_best", best)
     .select("file_path", "file_version", "held_version", status.alias("status"), "data_lines")
     .write.mode("overwrite").parquet(status_out))
    verdicts = spark.read.parquet(status_out)
    taken = verdicts.where(F.col("status").isin("LOADED", "REPLACED")).select("file_path", "file_version")
    landing.parse_lines(lines_of(lines, taken)).select(*ORIGIN, *RAW_NAMES).write.mode("overwrite").parquet(
        f"{layout.raw}/batch={batch_id}")
    verdicts.coalesce(1).write.mode("overwrite").parquet(log_out)


def run_reload(spark: SparkSession, notifications: DataFrame, lines: DataFrame, layout: StreamLayout) -> DataFrame:
    """Handle everything notified so far and return RAW."""
    query = (notifications.writeStream.foreachBatch(lambda df, batch_id: reload_batch(lines, layout, df, batch_id))
             .option("checkpointLocation", layout.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return held_rows(spark, layout)
