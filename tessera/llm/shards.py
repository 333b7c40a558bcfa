"""Shards of nearly equal bytes that never split a group of equal texts.

The groups stand in the order of their text's hash.  The smallest capacity with which the
ordered groups fit into the shards is found by binary search; each trial fills shard after
shard greedily.  The groups themselves stay distributed: the driver searches over a summary
of where groups end (a few thousand bins), then looks closer at the bins that the trials
could not settle, until the cuts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import numbered, stored
from tessera.sources.tables import read_source

# Bins of one look at the group ends: 16 bytes each on the driver.
SUMMARY_BINS = 8192


@dataclass
class Ends:
    """Known about where groups end, in bytes: sorted bins, each from its first to its last end."""

    first: np.ndarray
    last: np.ndarray

    def reach(self, limit: int, hopeful: bool) -> int:
        """The last group end up to ``limit``; in an unsettled bin the most (``hopeful``) or
        the least it can be."""
        k = int(np.searchsorted(self.last, limit, side="right"))
        if k < len(self.first) and self.first[k] <= limit:
            return limit if hopeful else int(self.first[k])
        return int(self.last[k - 1]) if k else 0

    def fill(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where the shards end if each takes all that fits."""
        ends, at = [], 0
        for _ in range(shards):
            at = self.reach(at + capacity, hopeful)
            ends.append(at)
        return ends

    def smallest(self, low: int, high: int, shards: int, hopeful: bool) -> int:
        """The smallest capacity in [low, high] that places every group; high if none does."""
        while low < high:
            mid = (low + high) // 2
            if self.fill(mid, shards, hopeful)[-1] >= self.last[-1]:
                high = mid
            else:
                low = mid + 1
        return low

    def in_reach(self, low: int, high: int, shards: int) -> np.ndarray:
        """Which bins a shard can end in if the capacity is in [low, high]."""
        found = np.zeros(len(self.first), bool)
        least, most = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for _ in range(shards):
            # The smallest limit lies in its bin or, between two bins, makes the shard end with the one before.
            begin = np.maximum(np.searchsorted(self.first, least + low, side="right") - 1, 0)
            stop = np.searchsorted(self.first, most + high, side="right")
            here = np.zeros(len(self.first), bool)
            for a, b in zip(begin, stop, strict=True):
                here[a:b] = True
            found |= here
            least, most = self.first[here], self.last[here]
        return found


def _look(groups: DataFrame, windows: list[tuple[int, int]]) -> Ends:
    """First and last group end in each bin of the given windows of bytes."""
    width = max(1, sum(b - a + 1 for a, b in windows) // SUMMARY_BINS)
    window = F.coalesce(*[F.when(F.col("end").between(a, b), F.lit(k)) for k, (a, b) in enumerate(windows)])
    bins = (groups.withColumn("window", window).where("window IS NOT NULL")
            .groupBy("window", F.floor(F.col("end") / width))
            .agg(F.min("end").alias("first"), F.max("end").alias("last")).toPandas())
    bins = bins.sort_values("last")
    return Ends(bins["first"].to_numpy(np.int64), bins["last"].to_numpy(np.int64))


def minimax_cuts(groups: DataFrame, total: int, shards: int) -> list[int]:
    """Ends (in ``groups.end``) of the first ``shards - 1`` shards for the smallest capacity."""
    ends = _look(groups, [(1, total)])
    low, high = 1, total
    while True:
        low = ends.smallest(low, high, shards, hopeful=True)
        high = ends.smallest(low, high, shards, hopeful=False)
        unsettled = ends.in_reach(low, high, shards)
        if not (unsettled & (ends.first < ends.last)).any():
            return ends.fill(high, shards, False)[:-1]
        # Bins that follow one another are one window, so there are few windows however many bins are open.
        edge = np.flatnonzero(np.diff(unsettled, prepend=False, append=False))
        finer = _look(groups, [(int(ends.first[a]), int(ends.last[b - 1])) for a, b in zip(edge[::2], edge[1::2], strict=True)])
        first = np.concatenate([ends.first[~unsettled], finer.first])
        last = np.concatenate([ends.last[~unsettled], finer.last])
        order = np.argsort(last)
        ends = Ends(first[order], last[order])


def ordered_groups(rows: DataFrame, weight: str, key: str) -> DataFrame:
    """One row per ``key`` in key order with ``end``, the running total of ``weight``.

    The key is a hash, so its top bits deal the groups evenly over 4,096 ordered stretches;
    each is summed by itself and then moved by the total before it."""
    groups = (rows.groupBy(key).agg(F.sum(weight).alias("weight"))
              .withColumn("stretch", F.shiftright(F.col(key), 52)))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (groups.groupBy("stretch").agg(F.sum("weight").alias("all"))
               .withColumn("offset", F.coalesce(F.sum("all").over(earlier), F.lit(0))).drop("all"))
    running = Window.partitionBy("stretch").orderBy(key)
    return (groups.join(offsets, "stretch")
            .select(key, (F.col("offset") + F.sum("weight").over(running)).alias("end")))


def shard_of(rows: DataFrame, shards: int, weight: str = "size", key: str = "text_key") -> Column:
    """The shard (0 to ``shards`` - 1) of each row as an expression over ``key``.

    A group heavier than an equal share of what is left gets a shard of its own; the others
    are cut where the smallest feasible capacity says.  There are fewer than ``shards`` such
    heavy groups, so the expression stays short."""
    total = rows.agg(F.sum(weight)).first()[0] or 0
    heaviest = (rows.groupBy(key).agg(F.sum(weight).alias("w"))
                .orderBy(F.desc("w"), key).limit(shards).collect())
    own: list[int] = []
    for g in heaviest:
        if len(own) < shards - 1 and g.w * (shards - len(own)) > total:
            own.append(g[key])
            total -= g.w
    shard = F.lit(len(own))
    if total and shards - len(own) > 1:
        groups = stored(ordered_groups(rows.where(~F.col(key).isin(own)) if own else rows,
                                       weight, key), "shard-groups")
        cuts = minimax_cuts(groups, total, shards - len(own))
        cut_keys = {r["end"]: r[key] for r in groups.where(F.col("end").isin(cuts)).collect()}
        for c in cuts:
            if c in cut_keys:
                shard = shard + (F.col(key) > cut_keys[c]).cast("int")
    out = shard
    for k, heavy in enumerate(own):
        out = F.when(F.col(key) == heavy, F.lit(k)).otherwise(out)
    return out.cast("int")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal ``docs`` (doc_id, text) into ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('bytes'), shard,
    slot (place in the shard, from 0 without gaps) and grown_shard (null: this law says
    nothing about one more shard).  Equal texts share a shard; a null text counts as an empty
    one; repeated rows each get a slot; a null doc_id is kept.  No documents give no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_key")), "shard-rows")
    placed = rows.withColumn("shard", shard_of(rows, shards))
    slots = numbered(placed, ["shard"], ["doc_id", "text_key"], "slot", rows.count())
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(read_source(spark, sf_dir, "documents"))
