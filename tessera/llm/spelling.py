"""Spelling variants: words one letter away from a much more frequent word.

The words of a corpus form a trie, and spelled backwards a second one, both with numbered nodes.
A word without one of its letters is then a pair of numbers: the node of what stands before the
gap and the node of what follows it in the backward trie.  Words with an equal pair differ in that
letter; a word whose own letters close the gap has one letter less.  So neighbours meet by
grouping on two integers, whatever the length of the words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import stored

LETTERS = "a-zÀ-ÿ"
# Distinct words that a task counts before it hands its counts on.
HELD = 100_000
# Letters of the strings that divide the sorted words into parts.
EDGE_LETTERS = 32
# Every part numbers its nodes and words from a multiple of this on.
PART = 1 << 40


def word_counts(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """(word, n): how often each run of letters of at least ``least_letters`` occurs in ``docs`` (text).

    Only A-Z are lower-cased.  Null texts have no words."""
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                counts.update(word.findall(text.encode().lower().decode()))
                if len(counts) >= HELD:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def paths(words: list[str], number: int, last: str = "", path: tuple[int, ...] = (0,), ahead: str = "",
          ahead_path: tuple[int, ...] = (0,)) -> Iterator[tuple[int, ...]]:
    """The trie nodes that each of the sorted ``words`` passes; new nodes are numbered from ``number`` on.

    ``last`` stands before the words and ``ahead`` after them, with nodes that are known."""
    for word in words:
        known, other = len(commonprefix([last, word])), len(commonprefix([ahead, word]))
        path = path[:known + 1] if known >= other else ahead_path[:other + 1]
        new = len(word) + 1 - len(path)
        path += tuple(range(number, number + new))
        number += new
        last = word
        yield path


def with_paths(words: DataFrame, column: str, path: str, place: str) -> DataFrame:
    """Add the trie nodes that the text in ``column`` passes (root first) and its place in sorted order.

    The texts must be distinct.  Sampled strings divide them into parts, numbered by a task each.
    Nodes that occur in several parts lie on the way to such a string, as the words between two
    with a common start share it; every task numbers these few alike."""
    spark = words.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, 20 * parts / max(1, words.count()))
    sample = sorted({r[0] for r in words.select(F.substring(column, 1, EDGE_LETTERS)).sample(share, 1).collect()})
    edges = sample[::max(1, len(sample) // parts)]
    edge_paths = list(paths(edges, 1))
    edges, edge_paths = ["", *edges, ""], [(0,), *edge_paths, (0,)]

    def part(texts: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(edges, t, 1, len(edges) - 1) - 1 for t in texts], dtype="int64")

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, last, last_path, node, count = -1, "", (0,), 0, 0
        for batch in batches:
            found, places = [], []
            for k, group in batch.groupby("_part", sort=False):
                if k != now:
                    now, last, last_path, node, count = k, edges[k], edge_paths[k], (k + 1) * PART, k * PART
                texts = group[column].tolist()
                new = list(paths(texts, node, last, last_path, edges[k + 1], edge_paths[k + 1]))
                node = max(node, max(p[-1] for p in new) + 1)
                last, last_path = texts[-1], new[-1]
                found += new
                places += range(count, count + len(texts))
                count += len(texts)
            yield batch.drop(columns="_part").assign(**{path: found, place: places})

    schema = ", ".join(f"{c} {t}" for c, t in words.dtypes)
    return (words.withColumn("_part", F.pandas_udf(part, "long")(column)).repartition("_part")
            .sortWithinPartitions("_part", column)
            .mapInPandas(number, f"{schema}, {path} array<long>, {place} long"))


# A word's pairs of nodes: with each letter skipped (kind 2, or 1 where the letter before is the
# same and skipping it leaves the same word), and at each place where a letter could be inserted (0).
PAIRS = """concat(
    transform(letters, (x, i) -> struct(before[i] AS head, after[size(letters) - 1 - i] AS tail,
                                        IF(i > 0 AND x = letters[greatest(i - 1, 0)], 1, 2) AS kind)),
    transform(before, (x, i) -> struct(x AS head, after[size(letters) - i] AS tail, 0 AS kind)))"""
# The words of a pair that are neighbours of word x there.  At most one word per letter meets, and one without.
OTHERS = """transform(filter(met, y -> y.back <> x.back AND ((x.kind > 0 AND y.kind > 0) OR x.kind + y.kind = 2)),
                      y -> struct(y.n AS n, y.back AS back))"""


def neighbours(words: DataFrame) -> DataFrame:
    """(place, n_near, best) of ``words`` (place, n, letters, before, after) that have near words.

    ``best`` is the near word with the largest n, the first in order among equals: (n, minus its place)."""
    pairs = words.select(F.expr(f"inline({PAIRS})"), "n", (-F.col("place")).alias("back"))
    met = pairs.groupBy("head", "tail").agg(F.collect_list(F.struct("n", "back", "kind")).alias("met")).where("size(met) > 1")
    return (met.select("met", F.explode("met").alias("x")).select("x", F.expr(OTHERS).alias("others")).where("size(others) > 0")
            .groupBy((-F.col("x.back")).alias("place"))
            .agg(F.sum(F.size("others")).alias("n_near"), F.max(F.array_max("others")).alias("best")))


def spelling_variants(words: DataFrame, least_n: int = 5, ratio: int = 5) -> DataFrame:
    """The common form of each word of ``words`` (word, n; each word once) that occurs ``least_n`` times.

    Two words are near if one inserted, deleted or replaced letter makes them equal.  A word's form is
    its most frequent near word (of equals the first in code-point order) if that is at least ``ratio``
    times as frequent; ``ratio`` must be over 1.  Returns word, form (null: none), root (the end of the
    chain of forms, or the word itself), n, n_near (number of near words) and form_n.  Null words are
    left out; no words give no rows."""
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could point at each other")
    common = stored(words.select("word", "n").where(F.col("word").isNotNull() & (F.col("n") >= least_n)), "words")
    forward = stored(with_paths(common, "word", "before", "place"), "forward")
    backward = with_paths(forward.withColumn("back", F.reverse("word")), "back", "after", "back_place")
    near = stored(neighbours(backward.withColumn("letters", F.split("word", ""))), "near")
    known = forward.select("place", "word", "n").join(near, "place", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), -F.col("best.back")).alias("to"))
    known = stored(known, "forms")

    # Frequencies grow by the ratio along a chain, which bounds its length; each round doubles the reach.
    most = known.agg(F.max("n")).first()[0] or least_n
    steps = int(math.log(most / max(1, least_n), ratio) + 1e-9) if most > least_n else 0
    ends = known.where("to IS NOT NULL").select("place", "to")
    for _ in range(max(0, steps - 1).bit_length()):
        further = ends.select(F.col("place").alias("to"), F.col("to").alias("end"))
        ends = stored(ends.join(further, "to", "left").select("place", F.coalesce("end", "to").alias("to")), "ends")

    def named(place: str, text: str, n: str) -> DataFrame:
        return forward.select(F.col("place").alias(place), F.col("word").alias(text), F.col("n").alias(n))

    return (known.join(named("to", "form", "form_n"), "to", "left")
            .join(ends.select("place", F.col("to").alias("end")), "place", "left")
            .join(named("end", "last", "last_n"), "end", "left")
            .select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n"))
