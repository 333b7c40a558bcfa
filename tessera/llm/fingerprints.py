"""Bottom-k fingerprints of documents.

A document's shingles (runs of five words) are hashed to 64 bits; the k smallest distinct
hashes are its fingerprint.  Fingerprints of parts merge into that of the whole, and from two of
them follow estimates of resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shingles import shingle_hashes
from tessera.sources.tables import read_source

SKETCH_SIZE = 128
# Documents between two cuts of the document order, and the least number of stretches.
DOCS_PER_STRETCH = 50_000
LEAST_STRETCHES = 512
BATCH = 1000


def fingerprints(texts: list[str | None], k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The ``k`` smallest distinct shingle hashes of each text, in ascending order."""
    hashes, starts = shingle_hashes(texts)
    return [np.unique(hashes[a:b])[:k] for a, b in zip(starts[:-1], starts[1:], strict=True)]


def merge(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The fingerprint of two parts taken together."""
    return np.union1d(a, b)[:k]


def distinct(sketch: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """The estimated number of distinct shingles; exact below ``k``."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / ((float(sketch[-1]) + 1) / 2.0 ** 64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """The estimated share of common shingles among all of both; 1 for two empty texts."""
    union, copies = np.unique(np.concatenate([a, b]), return_counts=True)
    return float((copies[:k] == 2).mean()) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """The estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` is empty."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct(merge(a, b, k), k) / distinct(a, k))


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def in_id_order(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) so that every document is followed by its successor in its task.

    The order of ids is cut into stretches at ids that occur; the document at a cut is also
    sent to the stretch before it, to ``close`` it, and the first of all closes the last.  A
    null id comes before all others."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("place"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    n, first = rows.agg(F.count("place"), F.min("place")).first()
    stretches = max(LEAST_STRETCHES, n // DOCS_PER_STRETCH)
    shares = [i / stretches for i in range(1, stretches)]
    found = rows.agg(F.percentile_approx("place", shares, 10 * stretches)).first()[0] or []
    cuts = np.array(sorted(set(found) - {first}), np.int64)

    def stretch(places: pd.Series) -> pd.Series:
        at = np.searchsorted(cuts, places, side="right")
        before = np.where(at > 0, at - 1, len(cuts))
        closing = np.isin(places, cuts) | (places == first)
        return pd.Series([[a, b] if c else [a] for a, b, c in zip(at, before, closing, strict=True)])

    dealt = rows.select("*", F.posexplode(F.pandas_udf(stretch, "array<int>")("place")).alias("closes", "stretch"))
    return dealt.repartition("stretch").sortWithinPartitions("stretch", "closes", "place", "text")


def edited_fingerprints(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and the text after an edit.

    The edit replaces the last quarter of the text (in code points) by as much of the start of
    the next document in the order of ids; the first follows the last.  Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, and near_edited and near_next, the
    resemblance to the edited and to the next text.  A null text is an empty one; documents
    with one id are ordered by text; no documents give no rows."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                rows = list(zip(part["stretch"], part["closes"], part["doc_id"].astype("Int64"), part["text"],
                                strict=True))
                if last is not None:
                    rows.insert(0, last)
                last = rows[-1]
                pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
                texts = [r[3] for r in rows]
                quarter = {i: len(texts[i]) // 4 for i in pairs}
                edited = [texts[i][:len(texts[i]) - quarter[i]] + texts[i + 1][:quarter[i]] for i in pairs]
                own, changed = fingerprints(texts, k), fingerprints(edited, k)
                yield pd.DataFrame({
                    "doc_id": pd.array([rows[i][2] for i in pairs], "Int64"),
                    "n_chars": np.array([len(texts[i]) for i in pairs], np.int64),
                    "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                    "fingerprint": [as_text(own[i]) for i in pairs],
                    "edited_fingerprint": [as_text(c) for c in changed],
                    "near_edited": np.array([resemblance(own[i], c, k) for i, c in zip(pairs, changed, strict=True)], float),
                    "near_next": np.array([resemblance(own[i], own[i + 1], k) for i in pairs], float)})

    return in_id_order(docs).drop("place").mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(read_source(spark, sf_dir, "documents"))
