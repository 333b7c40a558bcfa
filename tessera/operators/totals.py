"""Running totals over a whole table without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import POSITION_BITS, range_tagged
from tessera.sources.tables import new_run_root


def running_totals(df: DataFrame, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add, for each ``new: column`` of ``totals``, the column's sum over all rows up to this one in ``order``.

    ``order`` must tell all rows apart.  Each task sums its own range of the order; the ranges'
    sums, one row per partition, give the rest.  A sum has its column's type."""
    spark = df.sparkSession
    work = new_run_root(spark, "totals")
    range_tagged(df, order, split_ties=False).write.mode("errorifexists").parquet(work)
    frozen = spark.read.parquet(work).withColumn("_tessera_block", F.shiftright("_tessera_row", POSITION_BITS))
    earlier = Window.orderBy("_tessera_block").rowsBetween(Window.unboundedPreceding, -1)
    before = frozen.groupBy("_tessera_block").agg(*[F.sum(c).alias(f"_sum_{new}") for new, c in totals.items()]).select(
        "_tessera_block", *[F.coalesce(F.sum(f"_sum_{new}").over(earlier), F.lit(0)).alias(f"_before_{new}") for new in totals])
    within = Window.partitionBy("_tessera_block").orderBy("_tessera_row").rowsBetween(Window.unboundedPreceding, 0)
    kinds = dict(df.dtypes)
    return frozen.join(F.broadcast(before), "_tessera_block").select(*df.columns, *[
        (F.col(f"_before_{new}") + F.sum(c).over(within)).cast(kinds[c]).alias(new) for new, c in totals.items()])
