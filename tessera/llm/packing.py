"""Packing tokenized documents into training sequences by bulk-synchronous best fit.

Documents and gaps are kept in the order of their size.  As sizes are whole numbers up to the
sequence length, that order is a list of runs of equal size, and both lists stay short however
many documents there are.  A round takes the longest documents left, sweeps them over the next
larger gaps (their successors), settles by rank which document gets which gap, and puts the
smaller gaps back.  The documents themselves never leave the cluster: each one is ranked
within its length where it lies, and a join on length and rank gives it its sequence.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import numbered, stored
from tessera.sources.tables import read_source

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Words whose ids a Python worker remembers, for all its tasks; then it starts afresh.
REMEMBERED_WORDS = 1_000_000
BATCH = 1000
MARKS = ".,;:!?#$%&*|"


class WordIds(dict):
    """Word -> its ids as little-endian 32-bit integers, each distinct word encoded once.

    For tokenizers that lower the case and never join text across white space, nor letters with
    marks."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        words = list(set().union(*texts).difference(self))
        cores = [self._core(w) for w in words]
        marks = [w[len(c):] for w, c in zip(words, cores, strict=True)]
        new = list(set(cores).union(marks).difference(self))
        for at in range(0, len(new), 5000):
            part = new[at:at + 5000]
            codes = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.update(zip(part, [np.array(c.ids, "<u4").tobytes() for c in codes], strict=True))
        for word, core, mark in zip(words, cores, marks, strict=True):
            self[word] = self[core] + self[mark] if mark else self[core]

    @staticmethod
    def _core(word: str) -> str:
        """A plain word in lower case without the marks after it, which many forms share."""
        core = word.rstrip(MARKS)
        return core.lower() if core.isalpha() and (core.isascii() or max(core) < "\u0100") else word


@functools.lru_cache(maxsize=1)
def remembered_words(tokenizer_file: str) -> WordIds:
    """The words that this process has met so far."""
    return WordIds(tokenizer_file)


def words_of(text: str | None) -> list[str]:
    """The text cut at blanks and line breaks; other white space is the tokenizer's to judge."""
    return (text or "").replace("\n", " ").split(" ")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize (doc_id, text) and cut documents longer than ``capacity``.

    A document is its text's ids and one separator id.  Returns doc_id, piece, start, length,
    ids_crc32, and the ids themselves as ``ids`` if ``with_ids``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = remembered_words(tokenizer_file)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                texts = [words_of(t) for t in part["text"]]
                known.learn(texts)
                out = []
                for doc, words in zip(part["doc_id"], texts, strict=True):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for k, a in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[a:a + 4 * capacity]
                        out.append((doc, k, a // 4, len(piece) // 4, zlib.crc32(piece), piece))
                frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                frame["doc_id"] = frame["doc_id"].astype("Int64")
                if with_ids:
                    frame["ids"] = [np.frombuffer(x, "<u4").astype("int32") for x in frame["ids"]]
                    yield frame
                else:
                    yield frame.drop(columns="ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, schema + (", ids array<int>" if with_ids else ""))


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` documents of each length into as few sequences as it can.

    Returns (length, first rank, documents, first sequence, offset): documents with these
    consecutive ranks go to consecutive sequences, each at that offset."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of (first sequence, sequences)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gap = min(fitting)
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            else:
                gap, first = capacity, opened
                many = -(-left // (capacity // length))
                opened += many
            take = min(many, -(-left // (gap // length)))
            placed.append((length, rank, take, first, capacity - gap))
            if gap > length:
                gaps.setdefault(gap - length, []).append((first, take))
            if many > take:
                gaps.setdefault(gap, []).append((first + take, many - take))
            rank, left = rank + take, left - take
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` with a ``length`` up to ``capacity``.

    Every piece is placed once and whole; a sequence has no gap before its last token."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        best_fit_runs(counts, capacity),
        "length long, first_rank long, many long, first_sequence long, offset long")
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    ranked = numbered(pieces, ["length"], order, "_rank", sum(counts.values()))
    # The runs are bounded by the sequence length, not by the data.
    return (ranked.join(F.broadcast(runs), "length")
            .where((F.col("_rank") >= F.col("first_rank"))
                   & (F.col("_rank") < F.col("first_rank") + F.col("many")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("_rank") - F.col("first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text; other columns are ignored).

    One row per piece of a document with its place: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset (and ``ids``).  A null or empty text is one separator token; repeated
    rows are packed each; no documents give no rows."""
    return pack(stored(token_pieces(docs, tokenizer_file, capacity, with_ids), "pieces"), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_source(spark, sf_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
