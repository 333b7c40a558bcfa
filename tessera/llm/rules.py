"""Quality rules: text statistics, and documents whose statistics stand far from their peers'.

Everything here is Spark SQL expressions.  Word repeats are found without leaving the row: each
3-word window becomes a hash with its position, sorting them brings repeats together, and the
positions they cover are counted.

Peers are the documents of one language and source.  Their centre and spread are estimated by
the minimum covariance determinant: start from the middle of each statistic, then keep
re-estimating from the most central part of the group (its size never changes, so the
determinant can only fall) until it settles.  Outliers thus cannot hide by widening the
spread.  Sources too small for an estimate of their own share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import stored
from tessera.operators.sizing import BROADCAST_ROW_LIMIT, at_most, broadcast_if_small
from tessera.sources.tables import read_source

BLANK = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Part of a group that its centre and spread are estimated from.
CORE = 0.75
CORE_STEPS = 4
MIN_GROUP = 200
# Squared distance beyond which a document is rejected: the chi-squared value with four
# degrees of freedom that one regular document in a hundred million exceeds.
MAX_DISTANCE = 42.7
# Least spread of each statistic, so that a constant one cannot make every difference count.
FEATURES = {"f_word": 0.05, "f_symbols": 0.03, "f_lines": 0.1, "f_repeats": 0.1}
# The central part of normal data spreads less than all of it; with four statistics and three
# quarters of the data, its covariances times this are those of the whole.
WHOLE = 1.486


def _covered(windows: str) -> str:
    """SQL: words covered by windows that occur twice or more, from the array of window hashes."""
    return f"""
      aggregate(
        array(sort_array(transform({windows}, (h, i) -> named_struct('h', h, 'i', bigint(i))))),
        0L,
        (none, s) -> aggregate(
          sort_array(transform(
            filter(s, (x, i) -> (i > 0 AND x.h = s[i - 1].h) OR (i < size(s) - 1 AND x.h = s[i + 1].h)),
            x -> x.i)),
          named_struct('n', 0L, 'until', 0L),
          (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.until, p), 'until', p + 3),
          a -> a.n))"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to ``docs``."""
    windows = (f"transform(sequence(1, n_words - 2), i -> "
               f"xxhash64(_words[int(i) - 1], _words[int(i)], _words[int(i) + 1]))")
    return (docs
            .withColumn("_text", F.coalesce("text", F.lit("")))
            .withColumn("_words", F.expr(rf"filter(split(_text, r'{BLANK}'), w -> w != '')"))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.expr(rf"length(regexp_replace(_text, r'{BLANK}', ''))").cast("long"))
            .withColumn("n_symbols", F.expr(r"length(regexp_replace(_text, r'[^#*$%&|<>]+', ''))").cast("long"))
            .withColumn("_lines", F.expr(r"filter(split(_text, '\n'), l -> l RLIKE r'[^\x20\x09-\x0D]')"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_windows", F.when(F.col("n_words") > 2, F.expr(windows)))
            .withColumn("n_repeat_words", F.expr(
                "CASE WHEN size(array_distinct(_windows)) < size(_windows) "
                f"THEN {_covered('_windows')} ELSE 0L END"))
            .drop("_text", "_words", "_lines", "_windows"))


def _features() -> list[Column]:
    """The statistics as rates, made comparable by logarithm or square root."""
    n = F.greatest("n_words", F.lit(1))
    return [F.log((F.col("word_chars") + 5) / (n + 1)).alias("f_word"),
            F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("f_symbols"),
            F.sqrt(F.col("n_dup_lines") / n).alias("f_lines"),
            F.sqrt(F.col("n_repeat_words") / n).alias("f_repeats")]


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance of a row to ``m_*`` under covariances ``c_*_*``.

    The covariance matrix is factored (L D L') term by term as the columns of one row."""
    total: Column = F.lit(0.0)
    low: dict[tuple[int, int], Column] = {}
    spread: list[Column] = []
    rest: list[Column] = []
    for i, f in enumerate(features):
        for j in range(i):
            above = sum((low[i, k] * low[j, k] * spread[k] for k in range(j)), F.lit(0.0))
            low[i, j] = (F.col(f"c_{features[j]}_{f}") - above) / spread[j]
        spread.append(F.col(f"c_{f}_{f}")
                      - sum((low[i, k] * low[i, k] * spread[k] for k in range(i)), F.lit(0.0)))
        rest.append(F.col(f) - F.col(f"m_{f}")
                    - sum((low[i, k] * rest[k] for k in range(i)), F.lit(0.0)))
        total = total + rest[i] * rest[i] / spread[i]
    return total


def _moments(features: dict[str, float]) -> list[Column]:
    names = list(features)
    out = [F.avg(f).alias(f"m_{f}") for f in names]
    for i, f in enumerate(names):
        for g in names[i:]:
            least = features[f] ** 2 if f == g else 0.0
            out.append((WHOLE * F.coalesce(F.covar_pop(f, g), F.lit(0.0)) + least).alias(f"c_{f}_{g}"))
    return out


def core_estimates(rows: DataFrame, group: str, features: dict[str, float], core: float = CORE,
                   steps: int = CORE_STEPS) -> DataFrame:
    """Minimum-covariance-determinant centre and spread of each ``group``, one row each."""
    names = list(features)
    # All tables joined here have a row per group, so one look at the groups tells whether they are small.
    few = at_most(rows.select(group).distinct(), BROADCAST_ROW_LIMIT)
    small = F.broadcast if few else lambda table: table
    middle = rows.groupBy(group).agg(*[F.percentile_approx(f, 0.5, 1000).alias(f"m_{f}") for f in names])
    # First distances: each statistic by itself, in units of its least spread.
    distance = sum(((F.col(f) - F.col(f"m_{f}")) / least) ** 2 for f, least in features.items())
    model = middle
    for _ in range(steps):
        near = rows.join(small(model), group).select(group, *names, distance.alias("_d"))
        radius = near.groupBy(group).agg(F.percentile_approx("_d", core, 1000).alias("_radius"))
        model = stored(near.join(small(radius), group).where("_d <= _radius")
                       .groupBy(group).agg(*_moments(features)), "core")
        distance = _distance(names)
    return model


def _member() -> Column:
    return F.to_json(F.struct("lang", "source")).alias("_member")


def _peer_groups(peers: DataFrame) -> DataFrame:
    """The group of each (lang, source), named by ``_member``.

    Sources with too few documents are judged together with the other small ones of their
    language, and what is still too small as one last group."""
    sources = (peers.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("small", F.when(F.col("n") < MIN_GROUP, F.col("n"))))
    pooled = F.sum("small").over(Window.partitionBy("lang"))
    return sources.select(
        _member(),
        F.when(F.col("small").isNull(), _member())
        .when(pooled >= MIN_GROUP, F.to_json(F.struct("lang", F.lit("small").alias("sources"))))
        .otherwise(F.lit("")).alias("_group"))


def judge(docs: DataFrame) -> DataFrame:
    """The statistics and verdict for each row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in repeated 3-word windows), distance (squared; null
    if base_failed) and kept.  A null text has no words and fails; a null lang or source is a
    group like any other; repeated rows get a row each; no documents give no rows."""
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = stored(
        with_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .select("doc_id", *statistics, "base_failed", *_features(), _member(),
                "lang", "source"), "text-statistics")
    passed = rows.where(~F.col("base_failed"))
    grouped = passed.drop("lang", "source").join(broadcast_if_small(stored(_peer_groups(passed), "peer-groups")), "_member")
    judged = (grouped.join(broadcast_if_small(core_estimates(grouped, "_group", FEATURES)), "_group")
              .withColumn("distance", _distance(list(FEATURES))))
    out = ["doc_id", *statistics, "base_failed"]
    return judged.select(*out, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept")).unionByName(
        rows.where("base_failed").select(*out, F.lit(None).cast("double").alias("distance"),
                                         F.lit(False).alias("kept")))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge(read_source(spark, sf_dir, "documents"))
