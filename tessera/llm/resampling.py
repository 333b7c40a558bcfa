"""Draws the documents that look most like a target text collection.

Runs of one to three words are hashed into buckets.  A bucket that is more frequent in the target
than in the corpus speaks for a document, and Gumbel noise turns the sums into a random draw without
replacement in which a document's chance follows its weight.

A block's distinct runs of equal byte length form a matrix, whose CRCs are computed column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import stored
from tessera.operators.keys import consecutive_keys
from tessera.sources.tables import read_source

BUCKETS = 10_000
RUN_WORDS = 3
# Characters of text that are hashed at once.
BLOCK = 1_500_000
# Longer runs are few of a length, so they are hashed one by one.
LONG = 128
# ASCII letters in lower case, digits, and all bytes of other characters; anything else parts words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


CRC = _crc_table()


def crc32_slices(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice ``data[start[i]:start[i] + length[i]]`` of an uint8 array."""
    out = np.empty(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:]), strict=True):
        if size > LONG:
            out[rows] = [zlib.crc32(data[a:a + size]) for a in start[rows].tolist()]
            continue
        columns = np.lib.stride_tricks.sliding_window_view(data, size)[start[rows]].T.copy()
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def run_buckets(texts: list[str | None], buckets: int = BUCKETS) -> list[np.ndarray]:
    """The bucket of every run of one to three words, for each text."""
    words = [(t or "").encode().translate(WORD_BYTES).split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    kind = np.min_scalar_type(buckets - 1)
    every = np.empty(int(sizes.sum()), object)
    every[:] = list(chain.from_iterable(words))
    if not len(every):
        return [np.empty(0, kind) for _ in texts]
    data = np.frombuffer(b" ".join(every.tolist()), np.uint8)
    end = np.append(np.flatnonzero(data == 32), len(data))
    start = np.concatenate([[0], end[:-1] + 1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    word = run = pd.factorize(every)[0].astype(np.int64)
    found, there = np.zeros((len(every), RUN_WORDS), kind), np.zeros((len(every), RUN_WORDS), bool)
    for k in range(RUN_WORDS):
        n = len(every) - k
        if n <= 0:
            break
        if k:  # the run with its next word, numbered anew
            run = pd.factorize(run[:n] * (int(word.max()) + 1) + word[k:])[0]
        first = np.empty(int(run.max()) + 1, np.int64)
        first[run[::-1]] = np.arange(n)[::-1]
        crc = crc32_slices(data, start[first], end[first + k] - start[first])
        found[:n, k] = (crc % buckets).astype(kind)[run]
        there[:n, k] = owner[:n] == owner[k:]
    return np.split(found[there], np.cumsum(np.bincount(owner, there.sum(axis=1), len(texts)).astype(np.int64))[:-1])


def _features(buckets: int):
    def features(texts: pd.Series) -> pd.Series:
        values, out, at = texts.tolist(), [], 0
        ends = np.cumsum([len(t or "") for t in values])
        while at < len(values):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK)))
            out += [b.tobytes() for b in run_buckets(values[at:to], buckets)]
            at = to
        return pd.Series(out, dtype=object)

    return F.pandas_udf(features, "binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows of ``features`` (features) lie in each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["features"]:
                total += np.bincount(np.frombuffer(row, kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, np.int64)
    counted = features.select("features").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():  # a row per bucket, however large the corpus
        out[bucket] = n
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of ``docs`` (doc_id, text) that have at least ``least_words`` words.

    Returns every document's doc_id, n_features (its runs of one to three words), weight (1000 times the
    log of how much likelier ``target`` (text) makes them, rounded down per run), score (the weight with
    noise that depends on ``seed`` and doc_id alone) and rank (1, 2, 3... by score among the drawn
    documents, ties to the smaller doc_id; null for others).  Null and empty texts have no runs and
    weight 0; a null doc_id counts as an empty one; repeated rows are documents of their own; no
    documents give no rows."""
    kind = np.min_scalar_type(buckets - 1)
    hashed = stored(docs.select(F.col("doc_id").cast("long"), _features(buckets)("text").alias("features")), "features")
    own = bucket_counts(hashed, buckets)
    wanted = bucket_counts(target.select(_features(buckets)("text").alias("features")), buckets)
    all_own, all_wanted = float(own.sum() + buckets), float(wanted.sum() + buckets)
    gain = np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted)))
                     for s, t in zip(own.tolist(), wanted.tolist(), strict=True)])

    def weigh(features: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(f, kind)].sum()) for f in features], dtype="int64")

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                           1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 2 ** 32)))
    scored = stored(hashed.select(
        "doc_id", F.expr(f"CAST(length(features) / {kind.itemsize} AS LONG)").alias("n_features"),
        F.pandas_udf(weigh, "long")("features").alias("weight")).withColumn("score", F.col("weight") + noise), "scores")
    enough = F.col("n_features") >= max(1, 3 * least_words - 3)
    drawn = percent * scored.where(enough).count() // 100
    ranked = consecutive_keys(scored.where(enough), [F.desc("score"), F.asc("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twentieth of the documents drawn for their likeness to the benchmark texts."""
    return resample(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "benchmark"))
