"""From raw documents to packed training sequences, one stored stage after the other.

Each stage takes (spark, docs, sf_dir) and decides about all documents that the stage before it
kept.  All but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_duplicates, packing, quality, rules, secrets
from tessera.llm.staging import stored
from tessera.sources.tables import read_source


# Documents that a Python task gets at a time: executors run several tasks beside their heap.
BATCH_ROWS = "500"


def _small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size; a stage's result is computed after it returns."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id has a verdict to keep it."""
    keep = verdicts.where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(keep, F.expr("doc_id <=> _id"), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike their peers."""
    return _kept(docs, rules.judge(docs))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality or toxic."""
    _small_batches(spark)
    return _kept(docs, quality.classify(docs, read_source(spark, sf_dir, "labels")))


def near_duplicate_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    _small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secrets.masked(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    _small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("n-gram Jaccard join", near_duplicate_join),
    ("secret scans", secret_scans),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored and read again."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
