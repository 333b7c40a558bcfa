"""A quality classifier that combines a document's words with the record of its site.

The words give the evidence: how much likelier each telling word is in good documents than in
bad ones, learned from labelled documents.  The site gives the prior.  Hosts and the paths below
them have a share of good documents, but most have too few documents to measure it; so each
path's share is shrunk toward its host's and each host's toward the global share, by as much as
the variation between sites (the empirical Bayes estimate) and the number of documents say.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fingerprints import fingerprints
from tessera.llm.staging import stored
from tessera.sources.tables import read_source

# Labelled documents to learn from; more are sampled down to about this many.
MAX_LABELLED = 50_000
# Telling words: their log likelihood ratio statistic, which one in three million words without
# a bearing on quality exceeds by chance.
LEAST_SIGNIFICANCE = 26.0
MAX_WORDS = 5_000
# A word's evidence in nats, at most.
MAX_EVIDENCE = 6.0
REPEATED = "<repeated>"
_PARTS = re.compile(r"[^\W\d_]+|[^\w\s]+")
# Letters that the inflected forms of a word share at least.
STEM = 5


def features(text: str | None) -> set[str]:
    """The words and runs of marks in a text, and whether words follow themselves often.

    Each form of an inflected word may be too rare to learn from, so the first letters that two
    or more longer words of the text share count as well, written ``stem-``."""
    text = (text or "").lower()
    words, parts = text.split(), _PARTS.findall(text)
    out = set(parts)
    stems = Counter([p[:STEM] for p in parts if len(p) > STEM and p[0].isalpha()])
    out.update([f"{stem}-" for stem, n in stems.items() if n > 1])
    if len(words) > 20 and sum(map(str.__eq__, words, words[1:])) * 5 > len(words):
        out.add(REPEATED)
    return out


def _word_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at:at + 200]
            rows = [(w, int(g)) for t, g in zip(part["text"], part["good"], strict=True) for w in features(t)]
            yield pd.DataFrame(rows, columns=["word", "good"])


def _smallest_shingle(texts: pd.Series) -> pd.Series:
    return pd.Series([s[0] if len(s) else 0 for s in fingerprints(texts.tolist(), 1)], dtype="uint64").astype("int64")


def learn_evidence(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Log likelihood ratios (good to bad) of telling words, and the share of good documents.

    A document is good if its quality is 1 and it is not toxic, in all its labels.  Labels that are
    null count for nothing.  Returns at most ``MAX_WORDS`` words."""
    marks = labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
    marks = marks.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
    share = min(1.0, MAX_LABELLED / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The marks are sampled to a bounded number, so every task can have them all.
    # Copies of one text would count as so many witnesses; most share their smallest shingle, and the
    # one with the smallest id speaks for all.
    known = stored(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")
                   .groupBy(F.pandas_udf(_smallest_shingle, "long")("text").alias("smallest"))
                   .agg(F.min(F.struct("doc_id", "text", "good")).alias("first")).select("first.*"), "labelled")
    n = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    good, bad = n.get(True, 0), n.get(False, 0)
    if not good or not bad:
        return {}, (good + 1) / (good + bad + 2)
    p, q = (F.col("g") + 0.5) / (good + 1), (F.col("b") + 0.5) / (bad + 1)
    seen = F.col("g") + F.col("b")

    def excess(count: str, share: float) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (seen * share))).otherwise(0.0)

    significance = 2 * (excess("g", good / (good + bad)) + excess("b", bad / (good + bad)))
    words = (known.select("text", "good").mapInPandas(_word_rows, "word string, good int")
             .groupBy("word").agg(F.sum("good").alias("g"), F.sum(1 - F.col("good")).alias("b"))
             .select("word", F.log(p / q).alias("ratio"), significance.alias("significance"))
             .where(F.col("significance") >= LEAST_SIGNIFICANCE)
             .orderBy(F.desc("significance"), "word").limit(MAX_WORDS).collect())
    return ({r["word"]: max(-MAX_EVIDENCE, min(MAX_EVIDENCE, r["ratio"])) for r in words},
            good / (good + bad))


def with_evidence(docs: DataFrame, evidence: dict[str, float]) -> DataFrame:
    """Add ``evidence``, the strongest sign against a document or else the sum of all signs."""

    def weigh(texts: pd.Series) -> pd.Series:
        known = evidence.keys()
        out = []
        for text in texts:
            found = [evidence[w] for w in features(text) & known]
            out.append(min(min(found, default=0.0), sum(found)) if found and min(found) < -2 else sum(found))
        return pd.Series(out, dtype=float)

    return docs.withColumn("evidence", F.pandas_udf(weigh, "double")("text"))


def _strength(sites: DataFrame, share: Column, n: str, mean: Column) -> float:
    """Pseudo-documents that the level above is worth: little variation between sites, many."""
    r = sites.agg(F.sum(n).alias("n"), F.count(F.lit(1)).alias("k"), F.sum(F.col(n) * F.col(n)).alias("nn"),
                  F.sum(F.col(n) * (share - mean) ** 2).alias("between"),
                  F.sum(F.col(n) * mean * (1 - mean)).alias("all")).first()
    if not r["n"] or r["k"] < 2 or r["n"] * r["n"] <= r["nn"]:
        return 100.0
    noise = r["all"] / r["n"]
    variance = max((r["between"] - (r["k"] - 1) * noise) / (r["n"] - r["nn"] / r["n"]), 1e-6)
    return min(max(noise / variance - 1, 1.0), 1e5)


def site_priors(scored: DataFrame) -> DataFrame:
    """The expected share of good documents (``prior``) of each host and path of ``scored``.

    ``scored`` has host, path and ``good``, the probability by the words alone."""
    paths = stored(scored.groupBy("host", "path").agg(F.sum("good").alias("g"), F.count(F.lit(1)).alias("n")), "paths")
    total = paths.agg(F.sum("g"), F.sum("n")).first()
    mean = F.lit((total[0] or 0) / total[1] if total[1] else 0.5)
    hosts = paths.groupBy("host").agg(F.sum("g").alias("hg"), F.sum("n").alias("hn"))
    a = _strength(hosts, F.col("hg") / F.col("hn"), "hn", mean)
    hosts = hosts.withColumn("host_prior", (F.col("hg") + a * mean) / (F.col("hn") + a))
    both = paths.alias("p").join(hosts.alias("h"), F.expr("p.host <=> h.host")).select("p.*", "host_prior")
    b = _strength(both, F.col("g") / F.col("n"), "n", F.col("host_prior"))
    return both.select("host", "path", ((F.col("g") + b * F.col("host_prior")) / (F.col("n") + b)).alias("prior"))


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, and columns for host and path).

    Returns doc_id, host, path, evidence, prior, quality (the probability that the document is
    good) and kept (quality of one half or more).  Without labels of both kinds the words say
    nothing and all is kept.  A null text has no evidence; a null host or path is a site like
    any other; repeated rows get a row each; no documents give no rows."""
    evidence, base = learn_evidence(docs, labels)
    logit = math.log(base / (1 - base)) if 0 < base < 1 else 0.0
    scored = stored(with_evidence(docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"), "text"),
                                  evidence).drop("text")
                    .withColumn("good", 1 / (1 + F.exp(-F.col("evidence") - logit))), "evidence")
    priors = site_priors(scored)
    prior = F.least(F.greatest("prior", F.lit(0.01)), F.lit(0.99))
    quality = 1 / (1 + F.exp(-F.col("evidence")) * (1 - prior) / prior)
    site = [F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("host", "path")]
    keyed = scored.withColumns({"_h": site[0], "_p": site[1]})
    return (keyed.join(priors.withColumns({"_h": site[0], "_p": site[1]}).drop("host", "path"), ["_h", "_p"])
            .select("doc_id", "host", "path", "evidence", "prior", quality.alias("quality"), (quality >= 0.5).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, with its source as the host and its language as the path."""
    return classify(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "labels"))
