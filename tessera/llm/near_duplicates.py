"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Each distinct text is a set of shingles and carries a sketch of minimum hashes.  A run starts
from all texts and splits them on sampled positions of the sketch: texts with the same value
there share a token and stay together.  Buckets still too large are split again, each on its
own sample; small ones are compared pair by pair.  Two similar texts follow the same path with a
known probability, so the number of runs follows from the recall wanted.

The runs yield groups of texts that may be linked.  Inside each group all pairs are then compared
by their whole shingle sets, in blocks, so links are exact and are counted, not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components, local_roots, whole_groups
from tessera.llm.shingles import shingle_hashes
from tessera.llm.staging import stored
from tessera.sources.tables import read_source

SIMILARITY = 0.8
RECALL = 0.995
SKETCH = 64
# Estimated similarity from which two texts may be linked: six standard errors lower, so that the
# sketches hide two in 100 million pairs at the threshold.
MAYBE = SIMILARITY - 6 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SKETCH)
# Largest bucket that is compared at once, and how often larger ones are split.
BUCKET = 256
LEVELS = 3
BATCH = 500
_FACTORS = np.random.default_rng(7).integers(1, 2 ** 63, SKETCH, dtype=np.uint64) | np.uint64(1)


def sketches(texts: list[str | None]) -> list[bytes | None]:
    """The minimum of each text's shingle hashes under 64 permutations; None without words."""
    hashes, starts = shingle_hashes(texts)
    filled = np.flatnonzero(np.diff(starts))
    out: list[bytes | None] = [None] * len(texts)
    if len(filled):
        least = np.empty((len(filled), SKETCH), "<u4")
        for i, factor in enumerate(_FACTORS):
            least[:, i] = np.minimum.reduceat(hashes * factor >> np.uint64(32), starts[filled])
        for row, k in enumerate(filled):
            out[k] = least[row].tobytes()
    return out


def _sketch(texts: pd.Series) -> pd.Series:
    values = texts.tolist()
    return pd.Series([s for at in range(0, len(values), BATCH) for s in sketches(values[at:at + BATCH])], dtype=object)


def runs_needed(recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A bucket is split on one position, and on a second in one of 1 / similarity - 1 cases."""
    second = 1 / SIMILARITY - 1
    apart = (1 - second) * (1 - SIMILARITY) + second * (1 - SIMILARITY) ** 2
    return math.ceil(math.log(1 - recall) / math.log(1 - (1 - apart) ** LEVELS))


def _split(rows: DataFrame) -> DataFrame:
    """Children of each (node, text_key, sketch): one or two positions, chosen by the node."""
    chance = int(1000 * (1 / SIMILARITY - 1))
    positions = F.expr(f"""filter(array(
        pmod(xxhash64(node, 1), {SKETCH}),
        IF(pmod(xxhash64(node, 2), 1000) < {chance}, pmod(xxhash64(node, 3), {SKETCH}), NULL)), p -> p IS NOT NULL)""")
    return (rows.withColumn("p", F.explode(F.array_distinct(positions)))
            .select(F.xxhash64("node", "p", F.expr("substring(sketch, int(4 * p + 1), 4)")).alias("node"), "text_key"))


def _blocks(rows: DataFrame, members: str, key: str, size: int) -> DataFrame:
    """Add ``cell``: rows of a group with more than ``size`` members meet two blocks at a time.

    Also adds ``block``, and ``x`` and ``y``, the blocks that the cell compares."""
    return (rows.withColumn("_n", F.ceil(F.col(members) / size).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("_n")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
            .withColumn("x", F.least("block", "_other")).withColumn("y", F.greatest("block", "_other"))
            .withColumn("cell", F.xxhash64(key, "x", "y")).drop("_n", "_other"))


def _compare_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches, "cell"):
        sketch = np.frombuffer(b"".join(rows["sketch"]), "<u4").reshape(-1, SKETCH)
        cell, key = rows["cell"].to_numpy(), rows["text_key"].to_numpy()
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        left, step = np.arange(len(rows) - 1), 1
        while len(left := left[left + step < len(rows)]) and len(left := left[cell[left] == cell[left + step]]):
            for at in range(0, len(left), 20_000):
                some = left[at:at + 20_000]
                near = some[(sketch[some] == sketch[some + step]).mean(axis=1) >= MAYBE]
                a.append(near)
                b.append(near + step)
            step += 1
        root = local_roots(len(rows), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(rows)))
        yield pd.DataFrame({"a": key[linked], "b": key[root[linked]]})


def candidate_links(texts: DataFrame, runs: int) -> DataFrame:
    """Links (a, b) that join all texts of ``texts`` (text_key, sketch) that may be similar."""
    leaves = []
    nodes = _split(texts.where("sketch IS NOT NULL").withColumn("node", F.explode(
        F.array(*[F.lit(r).cast("long") for r in range(runs)]))))
    for level in range(LEVELS):
        nodes = stored(nodes, "paths")
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        shared = nodes.join(sizes, "node")
        last = level == LEVELS - 1
        leaves.append(shared if last else shared.where(F.col("members") <= BUCKET))
        if not last:
            nodes = _split(shared.where(F.col("members") > BUCKET).join(texts, "text_key"))
    met = leaves[0]
    for more in leaves[1:]:
        met = met.unionByName(more)
    cells = _blocks(met, "members", "node", BUCKET).select("cell", "text_key").join(
        texts.select("text_key", "sketch"), "text_key")
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_compare_sketches, "a long, b long"))


def _common(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each of ``sets`` shares with each of ``others``."""
    n = len(sets)
    every = np.concatenate([*sets, *others])
    owner = np.repeat(np.arange(n + len(others)), [len(s) for s in [*sets, *others]])
    _, token, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = count[token] > 1
    token, owner = token[shared], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = np.unique(token[order], return_inverse=True)[1], owner[order]
    out = np.zeros((n, len(others)), np.float32)
    width = 4096
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, [first, first + width])
        has = np.zeros((n + len(others), width), np.float32)
        has[owner[a:b], token[a:b] - first] = 1
        out += has[:n] @ has[n:].T
    return out


def _compare_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in whole_groups(batches, "cell"):
        sets = []
        for at in range(0, len(rows), BATCH):
            hashes, starts = shingle_hashes(rows["text"].iloc[at:at + BATCH].tolist())
            sets += [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        size = np.array([len(s) for s in sets], np.float32)
        copies, key, block = (rows[c].to_numpy() for c in ("copies", "text_key", "block"))
        bounds = np.flatnonzero(np.diff(rows["cell"].to_numpy(), prepend=-1, append=-1) != 0)
        out = []
        for a, b in zip([0, *bounds[bounds > 0]][:-1], bounds[bounds > 0], strict=True):
            here = np.arange(a, b)
            _, once = np.unique(key[here], return_index=True)
            here = here[once]
            one = rows["x"].iloc[a] == rows["y"].iloc[a]
            left = here if one else here[block[here] == rows["x"].iloc[a]]
            right = here if one else here[block[here] == rows["y"].iloc[a]]
            if not len(left) or not len(right):
                continue
            common = _common([sets[i] for i in left], [sets[i] for i in right])
            similar = common >= SIMILARITY * (size[left][:, None] + size[right][None, :] - common) - 1e-3
            if one:
                np.fill_diagonal(similar, False)
            i, j = np.nonzero(similar)
            place = np.zeros(b - a, np.int64)
            root = local_roots(b - a, left[i] - a, right[j] - a) + a
            place[left - a] += similar @ copies[right]
            if not one:
                place[right - a] += similar.T @ copies[left]
            linked = here[place[here - a] > 0]
            out.append(pd.DataFrame({"a": key[linked], "b": key[root[linked - a]], "links": place[linked - a]}))
        yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")


def near_duplicates(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """The class of near duplicates of each row of ``docs`` (doc_id, text).

    Texts are linked if they share 80 % of their runs of five words (case and white space don't
    count; up to four words are one run); classes are joined by links.  Returns doc_id,
    text_key (equal for equal texts), class_id (the smallest doc_id of the class), class_key
    (the text_key of one text of the class) and n_links (other documents that are linked or
    equal).  A text without words is linked to nothing, not even to its copies; repeated rows
    are copies; a class of null ids has a null class_id; no documents give no rows."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketched = stored(keyed.withColumn("sketch", F.pandas_udf(_sketch, "binary")("text")).drop("text"), "sketches")
    texts = stored(sketched.groupBy("text_key").agg(
        F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id")), "texts")
    maybe = components(candidate_links(texts, runs_needed(recall)))
    groups = maybe.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    members = maybe.join(groups, "root").join(
        texts.select(F.col("text_key").alias("node"), "copies", "first_id"), "node").withColumnRenamed("node", "text_key")
    whole = keyed.join(members, "text_key").where("doc_id <=> first_id")
    compared = stored(_blocks(whole, "members", "root", BUCKET)
                      .select("cell", "text_key", "text", "copies", "block", "x", "y")
                      .repartition("cell").sortWithinPartitions("cell")
                      .mapInPandas(_compare_sets, "a long, b long, links long"), "compared")
    classes = components(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))
    known = (texts.drop("sketch").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
             .join(links, "text_key", "left")
             .withColumn("class_key", F.coalesce("root", "text_key")))
    smallest = known.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    known = known.join(smallest, "class_key").select(
        "text_key", "class_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    none = F.col("sketch").isNull()
    return sketched.join(known, "text_key").select(
        "doc_id", "text_key", F.when(none, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        "class_key", F.when(none, 0).otherwise(F.col("n_links")).alias("n_links"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest doc_id.

    Texts without words all stay."""
    classes = near_duplicates(docs).withColumnRenamed("doc_id", "_id")
    keep = (classes.where("_id <=> class_id").groupBy("class_key", "_id")
            .agg(F.min("text_key").alias("_key")).drop("class_key"))
    kept = docs.withColumn("_key", F.xxhash64("text")).join(keep, "_key").where("doc_id <=> _id")
    return kept.dropDuplicates(["doc_id", "_key"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_source(spark, sf_dir, "documents"))
