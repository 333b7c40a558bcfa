"""Web archives (WARC 1.1) written and read by Spark, with payloads of any size.

Between a page and its archive stands a table of chunks: one row per record and chunk number,
none longer than ``CHUNK_BYTES``.  Each chunk becomes one segment of a WARC record.  Writing cuts a
payload where its page is, so it needs room for one whole page and its chunks; reading never holds
more than a chunk, and digests of records in several segments are carried from chunk to chunk.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sizing import broadcast_if_small
from tessera.sources.tables import new_run_root, read_source

CHUNK_BYTES = 256 * 1024
SEGMENTS_PER_FILE = 20_000
VERSION = "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits are four of base32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Decide for each page (page_id, url, html) whether its payload is stored or referred to.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest page_id
    is the response and the others revisit it.  Pages that repeat that id or have none are
    responses too.  Adds payload, payload_bytes, payload_digest and refers_to."""
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = (records.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
               .withColumn("payload_digest", base32_sha1(F.col("payload"))))
    # Only repeated digests are looked up, so that copies of a common page don't meet in one task.
    first = (records.where(F.col("payload_bytes") >= least_bytes)
             .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").drop("_n"))
    return (records.join(broadcast_if_small(first), "payload_digest", "left")
            .withColumn("refers_to", F.when((F.col("page_id") > F.col("first_id"))
                                            & (F.col("payload_bytes") >= least_bytes), F.col("first_id")))
            .drop("first_id"))


def chunk_table(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per record and chunk: ``record`` (unique), ``segment`` (from 1) and ``chunk``.

    No chunk holds the words that start a WARC record, as a payload with them is also cut in their
    middle; a reader can thus find the records by them.  Revisits have one empty chunk."""
    parts = F.split(F.col("payload").cast("string"), r"(?<=WARC)(?=/1\.1)", -1)
    chunks = F.flatten(F.transform(parts, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(p) - 1, F.lit(0)) / chunk_bytes).cast("int")),
        lambda i: F.substring(p.cast("binary"), i * chunk_bytes + 1, F.lit(chunk_bytes)))))
    stored = F.when(F.col("refers_to").isNull(), chunks).otherwise(F.array(F.lit("").cast("binary")))
    return (records.withColumn("record", F.expr("uuid()")).withColumn("_chunks", stored)
            .withColumn("segments", F.size("_chunks"))
            .select("record", "page_id", "url", "payload_bytes", "payload_digest", "refers_to", "segments",
                    F.posexplode("_chunks").alias("_at", "chunk"))
            .withColumn("segment", F.col("_at") + 1).drop("_at"))


def write_archive(chunks: DataFrame, path: str) -> None:
    """Write a chunk table as gzipped WARC files, one WARC record per chunk."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def field(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    first, revisit, several = F.col("segment") == 1, F.col("refers_to").isNotNull(), F.col("segments") > 1
    head = F.concat(
        F.lit(VERSION),
        field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.col("record"),
                                         F.when(first, "").otherwise(F.concat(F.lit(":"), F.col("segment"))), F.lit(">"))),
        field("WARC-Date", F.lit(now)),
        field("WARC-Target-URI", F.replace(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
                                                       F.lit("WARC/1.1"), F.lit("WARC%2F1.1"))),
        field("WARC-Page-ID", F.col("page_id")),
        field("WARC-Profile", F.lit(PROFILE), revisit),
        field("WARC-Refers-To-Page-ID", F.col("refers_to")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Payload-Length", F.col("payload_bytes")),
        field("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")), ~first),
        field("WARC-Segment-Number", F.col("segment"), several),
        field("WARC-Segment-Total-Length", F.col("payload_bytes"), several & (F.col("segment") == F.col("segments"))),
        field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.octet_length("chunk")),
        F.lit("\r\n"))
    text = F.concat(head.cast("binary"), F.col("chunk"), F.lit("\r\n").cast("binary")).cast("string")
    (chunks.select(text.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of an archive; a record whose length is not as declared is an error."""
    value = F.col("value")
    head = F.substring_index(value, "\r\n\r\n", 1)

    def field(name: str) -> Column:
        found = F.regexp_extract(F.col("head"), rf"(?:^|\r\n){name}: ([^\r]*)", 1)
        return F.when(found != "", found)

    whole = F.octet_length(value) == F.octet_length("head") + F.col("length") + 8
    chunk = F.substring(value.cast("binary"), F.octet_length("head") + 5, F.col("length"))
    record = F.regexp_extract(F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")), "<(.*)>", 1)
    return (spark.read.option("lineSep", VERSION).text(path).where(value != "")
            .withColumn("head", head).withColumn("length", field("Content-Length").cast("int"))
            .select(record.alias("record"), field("WARC-Page-ID").cast("long").alias("page_id"),
                    field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
                    F.coalesce(field("WARC-Segment-Number"), F.lit("0")).cast("int").alias("segment"),
                    field("WARC-Payload-Length").cast("long").alias("payload_bytes"),
                    F.substring(field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
                    F.when(whole, chunk).otherwise(F.raise_error(F.lit("damaged WARC record"))).alias("chunk")))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks in the order of record and segment -> one row per record with its own digest."""
    record, digest, size, about = None, None, 0, None

    def done() -> tuple:
        return (*about, size, base64.b32encode(digest.digest()).decode())

    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.record != record:
                if record is not None:
                    out.append(done())
                record, digest, size = row.record, hashlib.sha1(), 0
                about = (row.page_id, row.payload_bytes, row.payload_digest)
            digest.update(row.chunk)
            size += len(row.chunk)
        yield _rows(out)
    if record is not None:
        yield _rows([done()])


def _rows(out: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(out, columns=["page_id", "payload_bytes", "payload_digest", "read_bytes", "read_digest"])
    return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "read_bytes": "Int64"})


def archive_index(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table read from an archive, its payload checked.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  Payloads in
    one chunk are digested where they are; the others' chunks are brought together in order
    and digested one by one.  A payload that differs from its declared digest is an error."""
    revisits = chunks.where("refers_to IS NOT NULL").select(
        "page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to")
    single = chunks.where("refers_to IS NULL AND segment = 0").select(
        "page_id", "payload_bytes", "payload_digest", F.octet_length("chunk").cast("long").alias("read_bytes"),
        base32_sha1(F.col("chunk")).alias("read_digest"))
    several = (chunks.where("refers_to IS NULL AND segment > 0")
               .select("record", "segment", "page_id", "payload_bytes", "payload_digest", "chunk")
               .repartition("record").sortWithinPartitions("record", "segment")
               .mapInPandas(_digests, "page_id long, payload_bytes long, payload_digest string, "
                                      "read_bytes long, read_digest string"))
    same = (F.col("read_bytes") == F.col("payload_bytes")) & (F.col("read_digest") == F.col("payload_digest"))
    responses = single.unionByName(several).select(
        "page_id", F.col("read_bytes").alias("payload_bytes"),
        F.when(same, F.col("read_digest")).otherwise(F.raise_error(F.lit("payload differs from its digest")))
        .alias("payload_digest"), F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    return responses.unionByName(revisits)


def archive_pages(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as an archive at ``path`` and read it back.

    One row per page as :func:`archive_index` gives it.  A null html is an empty payload; no
    pages give no rows."""
    write_archive(chunk_table(page_records(pages), chunk_bytes), path)
    return archive_index(read_chunks(pages.sparkSession, path))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages through a web archive and back."""
    return archive_pages(read_source(spark, sf_dir, "pages"), new_run_root(spark, "warc"))
