"""Running aggregates over streams, with state kept in the stream checkpoint.

Results are written by ``foreachBatch`` under ``<out>/batch=<id>`` (overwritten if the batch is
replayed).  Small results are written whole each time; results that grow with the stream write only
what a micro-batch changed, and the reader puts the current answer together.  Aggregation state lives
in the checkpoint, so a restart resumes counting where the last committed batch left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.schemas import RAW_SCHEMA
from tessera.streaming.ingest import LOG_SCHEMA, StreamLayout


def _snapshot_writer(out: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot written by the last micro-batch."""
    snaps = spark.read.parquet(out)
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch")


def newest_rows(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Each key's row as the last micro-batch that changed it left it."""
    rows = spark.read.parquet(out)
    row = F.struct(*[c for c in rows.columns if c != "batch"])
    return rows.groupBy(key).agg(F.max_by(row, "batch").alias("_row")).select("_row.*")


def _run(agg: DataFrame, out: str, checkpoint: str, available_now: bool, mode: str = "complete") -> StreamingQuery:
    w = (agg.writeStream.outputMode(mode).foreachBatch(_snapshot_writer(out))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def premium_by_place_stream(spark: SparkSession, layout: StreamLayout, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Row counts and premium totals per place over RAW rows as they are loaded.

    The stream follows the load log, whose entry completes a batch: rows that an interrupted
    load left behind never count.  Each micro-batch writes the totals of the batches logged since
    the last one; :func:`premium_by_place_totals` adds them up."""
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("batch", T.LongType(), True)])

    def write(log: DataFrame, batch_id: int) -> None:
        done = log.select(F.col("batch_id").alias("batch")).distinct()
        # One row for each loaded batch, so the broadcast is small; it also prunes the folders read.
        rows = log.sparkSession.read.schema(schema).parquet(layout.raw).join(F.broadcast(done), "batch", "left_semi")
        (rows.groupBy("geographic_information")
         .agg(F.count(F.lit(1)).alias("row_count"), F.sum("premium_amount").alias("total_premium"))
         .write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))

    writer = (spark.readStream.schema(LOG_SCHEMA).parquet(layout.log).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def premium_by_place_totals(spark: SparkSession, out: str) -> DataFrame:
    """Rows and premium per place so far."""
    return spark.read.parquet(out).groupBy("geographic_information").agg(
        F.sum("row_count").alias("row_count"), F.sum("total_premium").alias("total_premium"))


def notification_dedup_stream(n: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """One row per event id: its body, first arrival, deliveries and arrival lag.

    State holds one entry per event (one per landed file version), so it grows with the
    number of files, not with their rows; no late notification is dropped.
    """
    agg = n.groupBy("event_id").agg(
        F.min("event_name").alias("event_name"), F.min("file_path").alias("file_path"),
        F.min("file_version").alias("file_version"), F.min("event_time").alias("event_time"),
        F.min("size_bytes").alias("size_bytes"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"))
    lag = (F.unix_micros("first_received_at") - F.unix_micros("event_time")) / F.lit(1e6)
    return _run(agg.withColumn("lag_seconds", lag.cast("double")), out, checkpoint,
                available_now, "update")


def hourly_arrivals_stream(n: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Distinct events and their bytes per one-hour window of write time.

    Redeliveries are removed with a per-event-id state (one entry per file version); the
    windows are kept without a watermark, so a notification arriving hours late still
    updates its hour.
    """
    n = n.dropDuplicates(["event_id"])
    agg = n.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    return _run(agg.select(F.col("window.start").alias("window_start"), "files", "bytes"),
                out, checkpoint, available_now)
