"""Type-1 upsert (MERGE) on plain Parquet tables: the source rows and the target rows without one.

Matched target rows take every source value, NULLs included; new source keys are inserted;
target-only rows are kept; nothing is deleted.  Keys match by ``=`` or, optionally, null-safely (``<=>``) so
that re-running with the same source changes nothing.  Several source rows matching one
target row is an error, detected before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import broadcast_if_small


class MergeConflictError(RuntimeError):
    """Several source rows share a key that a target row has."""


def _key_match(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else (left == right)


def _sides(target: DataFrame, source: DataFrame, key: str, null_safe: bool
           ) -> tuple[DataFrame, list[str]]:
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{i}") for i, c in enumerate(cols)],
                      F.lit(True).alias("_in_target"))
    s = source.select(*[F.col(c).alias(f"s_{i}") for i, c in enumerate(cols)],
                      F.lit(True).alias("_in_source"))
    k = cols.index(key)
    joined = t.join(s, _key_match(t[f"t_{k}"], s[f"s_{k}"], null_safe), "full_outer")
    return joined, cols


def source_key_conflicts(target: DataFrame, source: DataFrame, key: str, null_safe: bool
                         ) -> DataFrame:
    """Source keys held by several source rows that also occur in the target."""
    repeated = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 1).select(F.col(key).alias("_k"))
    if not null_safe:
        repeated = repeated.where(F.col("_k").isNotNull())
    tk = target.select(F.col(key).alias("_tk"))
    return repeated.join(tk, _key_match(repeated["_k"], tk["_tk"], null_safe), "left_semi")


def check_source_keys(target: DataFrame, source: DataFrame, key: str, null_safe: bool) -> None:
    """Raise :class:`MergeConflictError` when a target row would match several source rows."""
    bad = source_key_conflicts(target, source, key, null_safe).limit(1).collect()
    if bad:
        raise MergeConflictError(
            f"several source rows share {key} = {bad[0]['_k']!r}, which the target has")


def merge_upsert(target: DataFrame, source: DataFrame, key: str, null_safe: bool = False,
                 check: bool = True) -> DataFrame:
    """The target after upserting ``source`` by ``key`` (columns and order of the target).

    Only keys are compared across the two tables.  Whole rows are shuffled only if more target rows
    stay, or more target keys are repeated, than a broadcast takes."""
    if check:
        check_source_keys(target, source, key, null_safe)
    source = source.select(*target.columns)
    new_keys, old_keys = source.select(F.col(key).alias("_k")), target.select(F.col(key).alias("_tk"))
    only_old = broadcast_if_small(old_keys.join(new_keys, _key_match(old_keys["_tk"], new_keys["_k"], null_safe),
                                                "left_anti").distinct())
    kept = target.join(only_old, target[key].eqNullSafe(only_old["_tk"]), "left_semi")
    # Every target row that a source row matches takes its values, also where several share a key.
    repeated = broadcast_if_small(old_keys.groupBy("_tk").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    again = source.join(repeated, _key_match(source[key], repeated["_tk"], null_safe)).select(
        *source.columns, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_nth")).drop("_nth")
    return source.unionByName(kept).unionByName(again)


def change_summary(target: DataFrame, source: DataFrame, key: str, null_safe: bool = True
                   ) -> DataFrame:
    """Counts of inserted, updated, unchanged (source rows) and kept (target rows)."""
    joined, cols = _sides(target, source, key, null_safe)
    ins = F.col("_in_source").isNotNull()
    tgt = F.col("_in_target").isNotNull()
    same = reduce(lambda a, b: a & b,
                  [F.col(f"s_{i}").eqNullSafe(F.col(f"t_{i}")) for i in range(len(cols))])
    return joined.agg(
        F.count_if(ins & ~tgt).alias("inserted"),
        F.count_if(ins & tgt & ~same).alias("updated"),
        F.count_if(ins & tgt & same).alias("unchanged"),
        F.count_if(tgt & ~ins).alias("kept"))
