"""Work tables in the shared folder, and row numbers inside groups of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import new_run_root

# Rows that one task numbers at most, on average.
ROWS_PER_SLICE = 500_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, never the work before it, and what
    was drawn or numbered before the write stays as it was."""
    path = new_run_root(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, groups: list[str], order: list[str], out: str,
             total: int) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... without gaps inside each group of ``rows``.

    A group may hold most of the rows: it is dealt into slices by a hash of ``order``, each
    slice is numbered by itself, and the slices' counts give their offsets.  ``total`` is
    about how many rows there are.  Rows equal in ``order`` are interchangeable."""
    slices = max(64, math.ceil(total / ROWS_PER_SLICE))
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(*groups, "_slice").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = Window.partitionBy(*groups, "_slice").orderBy(*order)
    return (cut.join(offsets, [*groups, "_slice"])
            .withColumn(out, F.col("_before") + F.row_number().over(within) - 1)
            .drop("_slice", "_before"))
