"""Consecutive surrogate keys without a single-partition sort.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no partition makes Spark move every row into one
task.  Instead the rows are range-partitioned on the full ordering (plus a final
tie-breaker, so even a block of identical rows is split across tasks), sorted inside each
partition and tagged with ``monotonically_increasing_id`` (partition index in the upper 31
bits, position in the lower 33).  The tagged rows are written once to a work folder in the
shared storage (one pass; a lost executor recomputes from the input, never from a local
copy): from then on the tags are data, whatever a re-run sample would choose.  A
per-partition count (one row per partition, a proven small size) gives each partition its
offset, and ``key = offset + position + 1``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.codes import concat_key
from tessera.sources.tables import shared_dir

POSITION_BITS = 33


def range_tagged(df: DataFrame, order: list[Column], partitions: int | None = None,
                 split_ties: bool = True) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with ``_tessera_row``
    (partition index in the upper bits, position in the lower bits)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = "_tessera_tie"
    full = [*order, F.col(tie)] if split_ties else list(order)
    base = df.withColumn(tie, F.monotonically_increasing_id()) if split_ties else df
    tagged = (base.repartitionByRange(n, *full)
              .sortWithinPartitions(*full)
              .withColumn("_tessera_row", F.monotonically_increasing_id()))
    return tagged.drop(tie) if split_ties else tagged


def consecutive_keys(df: DataFrame, order: list[Column], key: str,
                     partitions: int | None = None, work_dir: str | None = None,
                     split_ties: bool = True) -> DataFrame:
    """Add ``key`` = 1..N following ``order``; ties beyond ``order`` are broken arbitrarily.

    ``order`` should be a total order of the distinct rows that matter; fully equal rows
    are interchangeable.  The result has the input columns followed by ``key``.  The
    tagged rows are stored under ``work_dir`` (default: a new folder in the shared
    working folder).

    With ``split_ties`` a position-based tie-breaker spreads a block of identical rows over
    several partitions; positions are reproducible when the input is read in a fixed order
    per partition, as a file scan is.  Turn it off for inputs whose rows are already
    distinct under ``order`` (for example after ``distinct()``), so the partitioning depends
    on content alone.
    """
    spark = df.sparkSession
    cols = df.columns
    tagged = range_tagged(df, order, partitions, split_ties)
    work = work_dir or f"{shared_dir(spark)}/tessera/_keys-{uuid.uuid4().hex[:12]}"
    tagged.write.mode("errorifexists").parquet(work)
    frozen = spark.read.parquet(work)
    block = F.shiftright(F.col("_tessera_row"), POSITION_BITS)
    blocks = (frozen.groupBy(block.alias("_tessera_block"))
              .agg(F.count(F.lit(1)).alias("_tessera_n"),
                   F.min("_tessera_row").alias("_tessera_first")))
    running = Window.orderBy("_tessera_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn(
        "_tessera_offset", F.coalesce(F.sum("_tessera_n").over(running), F.lit(0)).cast("long"))
    # One row per partition: its size is bounded by the partition count, not the data.
    keyed = frozen.withColumn("_tessera_block", block).join(
        F.broadcast(offsets.select("_tessera_block", "_tessera_offset", "_tessera_first")),
        "_tessera_block")
    sk = (F.col("_tessera_offset") + F.col("_tessera_row") - F.col("_tessera_first") + 1)
    return keyed.select(*[F.col(c) for c in cols], sk.cast("long").alias(key))


def prefixed_sequence(df: DataFrame, order: list[Column], prefix: str, id_column: str,
                      partitions: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Number rows 1..M by ``order`` and write the number as ``<prefix>-<n>``, unpadded.

    The rows must be distinct under ``order`` (dimension members are)."""
    tmp = "_tessera_seq"
    keyed = consecutive_keys(df, order, tmp, partitions, work_dir, split_ties=False)
    return keyed.withColumn(id_column, concat_key(prefix, tmp)).drop(tmp)


def place_in_group(numbered: DataFrame, group: list[str], number: str, out: str) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... inside each group, where ``number`` numbers a group's rows without gaps.

    Subtracting a group's smallest number needs no sort, and no task has to hold a large group.
    NULLs are equal to each other."""
    first = numbered.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.min(number).alias("_first"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return numbered.join(first, same).select(*numbered.columns, (F.col(number) - F.col("_first")).alias(out))


def surviving_keys(rows: DataFrame, published: DataFrame, match: list[str], key: str, out: str = "stable_sk") -> DataFrame:
    """Keys for ``rows`` that earlier runs published keep, where ``key`` only numbers the rows by position.

    ``match`` says which published rows a row can be: of the rows and the published rows that are equal
    there (NULLs too), the first row takes the smallest published ``key``, the second the next, and so
    on.  All other rows are new and continue after the largest published key, in the order of ``key``.
    ``key`` must number the rows of a match group without gaps.  Returns ``key``, ``out`` and ``is_new``."""
    spark = rows.sparkSession
    mine = place_in_group(rows.select(key, *match), match, key, "_nth")
    old = consecutive_keys(published.select(*match, F.col(key).alias("_old")), [*map(F.col, match), F.col("_old")],
                           "_n", split_ties=False)
    old = place_in_group(old, match, "_n", "_nth").select(*[F.col(c).alias(f"_{c}") for c in match], "_old",
                                                          F.col("_nth").alias("_old_nth"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in match])
    work = f"{shared_dir(spark)}/tessera/_matches-{uuid.uuid4().hex[:12]}"
    mine.join(old, same & (F.col("_nth") == F.col("_old_nth")), "left").select(key, "_old").write.parquet(work)
    matched = spark.read.parquet(work)
    last = published.agg(F.max(key)).first()[0] or 0
    new = consecutive_keys(matched.where("_old IS NULL").select(key), [F.col(key)], "_n", split_ties=False)
    return (matched.where("_old IS NOT NULL").select(key, F.col("_old").alias(out), F.lit(False).alias("is_new"))
            .unionByName(new.select(key, (F.col("_n") + last).alias(out), F.lit(True).alias("is_new"))))
