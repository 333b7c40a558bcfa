"""Groups of near copies by circulant MinHash.

A first permutation deals the word pairs of a text to places on a ring.  One second permutation,
turned by 0, 1, 2... places, gives all values of the signature: value k is the least entry that the
text's places hit after k turns.  Texts that agree in a whole band of values meet, and are linked only
if their full sets are similar enough.

Few comparisons join large groups: all members of a band are compared with its first one.  Only where
that leaves several groups in a band, the members outside its largest group are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components, local_roots, whole_groups
from tessera.llm.shingles import mixed
from tessera.llm.staging import stored
from tessera.operators.sizing import broadcast_if_small
from tessera.sources.tables import read_source

SIMILAR_PERCENT = 80
# Two texts at the threshold share none of the bands in 3 of a million cases.
BANDS, BAND_VALUES = 32, 5
VALUES = BANDS * BAND_VALUES
PLACES_BITS = 20
_RING = np.random.default_rng(11).permutation(1 << PLACES_BITS).astype(np.uint32)
# Row p holds what place p hits after 0, 1, 2... turns.
TURNS = np.lib.stride_tricks.sliding_window_view(np.concatenate([_RING, _RING[:VALUES - 1]]), VALUES)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Texts, and places of one text, that are handled at once.
BATCH = 500
BLOCK = 20_000
# Most texts on each side of one comparison.
SIDE = 256


def word_pairs(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's distinct pairs of neighbouring words as sorted 64-bit hashes.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text of one word has that
    word as its only element, one without words has none."""
    words = [(t or "").encode().lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    every = np.empty(int(sizes.sum()), object)
    every[:] = list(chain.from_iterable(words))
    if not len(every):
        return [np.empty(0, np.uint64) for _ in texts]
    codes, distinct = pd.factorize(every)
    word = pd.util.hash_array(distinct, categorize=False)[codes]
    pair = mixed(word * _STEP + np.append(word[1:], word[:1]))
    ends = np.cumsum(sizes)
    return [np.unique(pair[a:b - 1]) if b - a > 1 else mixed(word[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]


def signature(pairs: np.ndarray) -> np.ndarray:
    """The least entry of the ring that a set with at least one element hits, after each number of turns."""
    places = mixed(pairs + _STEP) >> np.uint64(64 - PLACES_BITS)
    return np.minimum.reduce([TURNS[places[a:a + BLOCK]].min(axis=0) for a in range(0, len(places), BLOCK)])


def bands(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; a band's values are spread over all turns."""
    key = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(signatures), 1), np.uint64)
    for values in signatures.reshape(-1, BAND_VALUES, BANDS).transpose(1, 0, 2):
        key = mixed(key * _STEP + values)
    return key.view(np.int64)


def _marks(texts: pd.Series) -> pd.DataFrame:
    out = []
    values = texts.tolist()
    for at in range(0, len(values), BATCH):
        sets = word_pairs(values[at:at + BATCH])
        filled = [s for s in sets if len(s)]
        keys = iter(bands(np.stack([signature(s) for s in filled])) if filled else ())
        out += [(int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True),
                 len(s), next(keys)) if len(s) else (None, 0, None) for s in sets]
    frame = pd.DataFrame(out, columns=["set_key", "n_shingles", "bands"], dtype=object)
    return frame.astype({"set_key": "Int64", "n_shingles": "int64"})


def _pairs(texts: pd.Series) -> pd.Series:
    values = texts.tolist()
    return pd.Series([s.tobytes() for at in range(0, len(values), BATCH) for s in word_pairs(values[at:at + BATCH])],
                     dtype=object)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join the similar texts of each cell: those on side 0 are compared with those on side 1."""
    for rows in whole_groups(batches, "cell"):
        sets = [np.frombuffer(p, np.uint64) for p in rows["pairs"]]
        side, key = rows["side"].to_numpy(), rows["set_key"].to_numpy()
        cell = rows["cell"].to_numpy()
        bounds = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(rows)]
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            right = np.flatnonzero(side[first:end] == 1) + first
            if not len(right) or len(right) == end - first:
                continue
            every = np.concatenate([sets[i] for i in right])
            size = np.array([len(sets[i]) for i in right])
            starts = np.cumsum(size) - size
            for i in np.flatnonzero(side[first:end] == 0) + first:
                own = sets[i]
                common = np.add.reduceat(own[np.searchsorted(own, every).clip(max=len(own) - 1)] == every, starts, dtype=np.int64)
                near = right[100 * common >= SIMILAR_PERCENT * (len(own) + size - common)]
                a.append(np.full(len(near), i))
                b.append(near)
        root = local_roots(len(rows), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(rows)))
        yield pd.DataFrame({"a": key[linked], "b": key[root[linked]]})


def similar_links(sides: DataFrame, pairs: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts of ``sides`` (group, set_key, side), each compared across its group.

    Groups of any size are cut into cells of bounded size; ``pairs`` (set_key, pairs) holds the sets."""
    counts = sides.groupBy("group").agg(*[
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("side") == s) / SIDE)).cast("int").alias(f"blocks_{s}") for s in (0, 1)])
    own, other = (F.expr(f"IF(side = {s}, blocks_0, blocks_1)") for s in (0, 1))
    cells = (sides.join(counts, "group").withColumn("mine", F.pmod(F.xxhash64("set_key"), own))
             .withColumn("theirs", F.explode(F.sequence(F.lit(0), other - 1)))
             .select("set_key", "side", F.expr("xxhash64(group, IF(side = 0, mine, theirs), IF(side = 0, theirs, mine))").alias("cell")))
    return (cells.join(pairs, "set_key").repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(_compare, "a long, b long"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near copies of each row of ``docs`` (doc_id, text).

    Texts are linked if their sets of word pairs share 80 % of all their elements.  Returns doc_id,
    n_shingles (elements of the set), component_id (the smallest doc_id that links lead to, its own
    included) and kept (doc_id is component_id).  Null texts and texts without words are linked with
    nothing, not even with each other; repeated rows are copies; null ids are the smallest only among
    themselves, and kept then; no documents give no rows."""
    keyed = docs.select(F.col("doc_id").cast("long"), "text")
    marks = stored(keyed.withColumn("text_key", F.xxhash64("text")).withColumn("m", F.pandas_udf(_marks, "set_key long, n_shingles long, bands array<long>")("text"))
                   .select("doc_id", "text_key", "m.*"), "marks")
    sets = marks.where("n_shingles > 0").groupBy("set_key").agg(F.first("bands").alias("bands"))
    in_band = stored(sets.select("set_key", F.explode("bands").alias("band")), "bands")
    shared = (in_band.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("set_key").alias("lead"),
                                          F.bit_xor(F.xxhash64("set_key")).alias("same")).where("n > 1")
              .dropDuplicates(["n", "lead", "same"]).select("band", "lead", "n"))
    members = stored(in_band.join(shared, "band"), "members")

    # The sets themselves, once for each text that meets another.
    meeting = marks.join(members.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key").agg(
        F.min("text_key").alias("text_key"))
    texts = keyed.withColumn("text_key", F.xxhash64("text")).join(broadcast_if_small(meeting), "text_key")
    pairs = stored(texts.groupBy("set_key").agg(F.first("text").alias("text")).select(
        "set_key", F.pandas_udf(_pairs, "binary")("text").alias("pairs")), "pairs")

    led = members.where("set_key <> lead").select("lead", "set_key").distinct()
    links = stored(similar_links(
        led.select(F.col("lead").alias("group"), "set_key", F.lit(1).alias("side")).unionByName(
            led.select(F.col("lead").alias("group"), F.col("lead").alias("set_key"), F.lit(0).alias("side")).distinct()),
        pairs), "links")

    known = components(links).withColumnRenamed("node", "set_key")
    parted = stored(members.where("n > 2").join(known, "set_key", "left").select(
        F.col("band").alias("group"), "set_key", F.coalesce("root", "set_key").alias("root")), "parted")
    largest = (parted.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("group")
               .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    rest = parted.join(largest, "group")
    more = stored(similar_links(
        rest.select("group", "set_key", F.lit(1).alias("side")).unionByName(
            rest.where("root <> largest").select("group", "set_key", F.lit(0).alias("side"))), pairs), "links")
    if not more.isEmpty():
        known = components(links.unionByName(more)).withColumnRenamed("node", "set_key")

    firsts = marks.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(known, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "root").select("set_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marks.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(read_source(spark, sf_dir, "documents"))
