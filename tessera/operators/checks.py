"""Validation of tables before they are published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.codes import bounded_text_error


def width_violations(df: DataFrame, widths: dict[str, int], key: str) -> DataFrame:
    """One row per (key, column) whose text is longer than its width in characters.

    Values are never cut or padded; NULL never violates.
    """
    entries = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(w).alias("max_length"))
        for c, w in widths.items()]))
    return (df.select(key, entries)
            .withColumn("value_length", F.length("value"))
            .where(F.col("value_length") > F.col("max_length"))
            .select(key, "column_name", "value", "value_length", "max_length"))


def width_report(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One row per column in ``widths``: its width, its longest value and how many are too long."""
    stats = df.agg(*[F.max(F.length(c)).alias(f"longest_{c}") for c in widths],
                   *[F.count_if(F.length(c) > w).alias(f"too_long_{c}") for c, w in widths.items()])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("max_length"),
                 F.col(f"longest_{c}").alias("longest"), F.col(f"too_long_{c}").alias("too_long"))
        for c, w in widths.items()])))


def fits_widths(widths: dict[str, int]):
    """A predicate true when every listed column fits its width (NULL fits)."""
    cond = F.lit(True)
    for c, w in widths.items():
        cond = cond & (F.col(c).isNull() | (F.length(c) <= w))
    return cond


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """row_count, null_keys and repeated_keys (non-NULL values held by several rows).

    The per-key counts are a partial aggregate, so a repeated hot key is reduced per task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("long").alias("repeated_keys"))


def typed_table(df: DataFrame, schema: T.StructType, widths: dict[str, int] | None = None
                ) -> DataFrame:
    """Fit rows to a declared table: column order and types of ``schema``; text columns in
    ``widths`` fail the job (never cut or padded) when a value is longer than its width."""
    widths = widths or {}
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in widths:
            c = bounded_text_error(c, widths[f.name], f.name)
        cols.append(c.alias(f.name))
    return df.select(*cols)


# Groups of rows whose checksums are compared before the rows are.
CHECKSUMS = 4096


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row, ``_h1`` and ``_h2``: equal rows agree in both, NULL being equal to NULL.

    ``xxhash64`` passes over NULLs, so each value comes with a mark that says whether it is there."""
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*marked).alias("_h1"), F.xxhash64(F.lit(1), *marked).alias("_h2")]


def differing_rows(one: DataFrame, other: DataFrame, by: list[str] | None = None) -> DataFrame:
    """How many rows, repeats counted, only one of two tables with equal columns holds: ``differing_rows``.

    Rows are compared in all columns, NULL equal to NULL, by a 128-bit digest of each, so no whole row
    is shuffled.  With ``by``, one row per value of these columns that either table has.  Without, only
    digests from groups of rows whose checksums differ are shuffled: for equal tables, none."""
    each = reduce(DataFrame.unionByName, [
        df.select(*(by or []), *row_digest(one.columns), F.lit(n).cast("long").alias("_n")) for df, n in ((one, 1), (other, -1))])
    if not by:
        each = each.withColumn("_group", F.pmod("_h1", F.lit(CHECKSUMS)))
        # The halves of a hash are added up apart, so that no sum outgrows a long.
        halves = [half for h in ("_h1", "_h2") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(0xFFFFFFFF))]
        sums = each.groupBy("_group").agg(F.sum("_n").alias("_rows"), *[
            F.sum(half * F.col("_n")).alias(f"_sum{i}") for i, half in enumerate(halves)])
        unequal = sums.where(" OR ".join(f"{c} <> 0" for c in sums.columns[1:])).select("_group")
        each = each.join(F.broadcast(unequal), "_group", "left_semi")
    sums = each.groupBy(*(by or []), "_h1", "_h2").agg(F.sum("_n").alias("_n"))
    return sums.groupBy(*(by or [])).agg(F.coalesce(F.sum(F.abs("_n")), F.lit(0)).alias("differing_rows"))
