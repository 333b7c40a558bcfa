"""One common spelling for text values that differ only in case or surrounding white space."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.sizing import BROADCAST_ROW_LIMIT, BROADCAST_TEXT_LIMIT
from tessera.sources.tables import shared_dir


def trimmed(value: Column | str) -> Column:
    """The text without white space at its ends, line breaks and wide blanks included."""
    return F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def respellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value of ``columns`` that should be written otherwise: column_name, value, common.

    The common spelling is the trimmed one that most rows hold, the first in code-point order on a
    tie.  Rows are counted in each task first, so a value that fills a column costs no more than others."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = df.select(pairs).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spelled = counts.withColumn("trimmed", trimmed("value")).withColumn("same", F.lower("trimmed"))
    common = (spelled.groupBy("column_name", "same", "trimmed").agg(F.sum("n").alias("n"))
              .groupBy("column_name", "same").agg(F.min(F.struct(-F.col("n"), "trimmed")).alias("best"))
              .select("column_name", "same", F.col("best.trimmed").alias("common")))
    return spelled.join(common, ["column_name", "same"]).where("value != common").select("column_name", "value", "common")


def conform_spellings(df: DataFrame) -> DataFrame:
    """``df`` with each value of its text columns in the common spelling; NULLs and other columns stay.

    Only values to be changed are looked up, and only in the columns that have any."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return df
    work = f"{shared_dir(df.sparkSession)}/tessera/_spellings-{uuid.uuid4().hex[:12]}"
    respellings(df, texts).write.parquet(work)
    changes = df.sparkSession.read.parquet(work)
    sizes = changes.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("value")).alias("text")).collect()
    out = df
    for i, r in enumerate(sorted(sizes, key=lambda r: r["column_name"])):
        name = r["column_name"]
        mine = changes.where(F.col("column_name") == name).select(F.col("value").alias(f"_value{i}"), F.col("common").alias(f"_common{i}"))
        if r["rows"] <= BROADCAST_ROW_LIMIT and 2 * r["text"] <= BROADCAST_TEXT_LIMIT:
            mine = F.broadcast(mine)
        out = (out.join(mine, F.col(name) == F.col(f"_value{i}"), "left")
               .withColumn(name, F.coalesce(f"_common{i}", name)).drop(f"_value{i}", f"_common{i}"))
    return out
