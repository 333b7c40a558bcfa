"""Secret scans: known key formats, and strings too random to be text.

Everything here is Spark SQL expressions.  The known formats are regular expressions.  For the
rest, long unbroken strings are candidates.  A window slides over each one; the Shannon entropy
of its characters is kept up to date from the counts of the character that enters and the one
that leaves.  Parts between marks that are words or numbers don't count, so that addresses, paths and
names in program texts stay.  How much entropy marks a secret depends on the character class, as hexadecimal
digits can carry less than letters of both cases.  Strings on the allow-list (identifiers and
names that look random but are public) are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_source

# The last group is the secret itself, with its least length after the pattern.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?<![0-9a-f])([0-9a-f]{32,}+)", 32),
}
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{{{WINDOW},}}+)"
# Least entropy of a window, in bits per character, that marks a secret.
HEX_BITS, ONE_CASE_BITS, MIXED_BITS = 3.0, 3.6, 3.8
# Public by nature: UUIDs, plain numbers, and words joined by marks, perhaps with a number.
ALLOWED = (r"^([0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
           r"|[0-9+/_=-]+|[A-Za-z+/_=-]+[0-9]{0,4})$")
# Parts of addresses, paths and identifiers: words, also several with capitals, and numbers.
ORDINARY = (r"(?:^|[+/_=-]+)(?:(?:[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z]))+[0-9]{0,4}|[0-9]{1,8})(?=[+/_=-]|$)")
MASK = "[secret]"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, least: int, keep=None) -> Column:
    """The matches of ``pattern`` whose group has ``least`` characters, in code points.

    The text between the matches and the matches themselves, laid end to end, give the
    positions.  ``keep`` may turn a group down."""
    whole, group = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (0, 1))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), group.alias("value"))

    def add(a: Column, p: Column) -> Column:
        start = a["at"] + F.length(p["gap"])
        end = start + F.coalesce(F.length(p["hit"]), F.lit(0))
        good = F.length(p["value"]) >= least
        if keep is not None:
            good = good & keep(p["value"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                                F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"),
                        F.when(good, F.concat(a["found"], span)).otherwise(a["found"]).alias("found"))

    none = F.array().cast(SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda a: a["found"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _most_entropy(value: Column) -> Column:
    """The highest entropy, in bits per character, of any window over ``value``."""

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def slide(chars: Column, a: Column, i: Column) -> Column:
        window = F.slice(chars, F.greatest(i - WINDOW, F.lit(0)) + 1, F.least(i, F.lit(WINDOW)))
        new, old = F.get(chars, i), F.get(chars, i - WINDOW)
        leaving = F.when(i >= WINDOW, F.size(F.filter(window, lambda c: c == old))).otherwise(0)
        there = F.size(F.filter(window, lambda c: c == new)) - F.when((i >= WINDOW) & (old == new), 1).otherwise(0)
        total = (a["total"] - weight(leaving) + weight(leaving - 1)
                 + weight(there + 1) - weight(there))
        return F.struct(total.alias("total"), F.when(i >= WINDOW - 1, F.least(a["least"], total))
                        .otherwise(a["least"]).alias("least"))

    # Entropy is log2(window) less the mean of the weights, so the least total has the most.
    start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    per_string = F.transform(F.array(F.split(value, "")), lambda chars: F.aggregate(
        F.sequence(F.lit(0), F.length(value) - 1), start, lambda a, i: slide(chars, a, i),
        lambda a: F.log2(F.lit(float(WINDOW))) - a["least"] / WINDOW))
    return per_string[0]


def _random(value: Column) -> Column:
    """Whether what is left of ``value`` without its ordinary parts is too random to be text."""
    def judged(rest: Column) -> Column:
        needed = (F.when(rest.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS)
                  .when(rest.rlike("[a-z]") & rest.rlike("[A-Z]"), MIXED_BITS).otherwise(ONE_CASE_BITS))
        return F.when(F.length(rest) < WINDOW, False).otherwise(_most_entropy(rest) >= needed)

    left = F.transform(F.array(F.regexp_replace(value, ORDINARY, "")), judged)
    return F.when(value.rlike(ALLOWED), False).otherwise(left[0])


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` (known formats) and ``spans`` (those and random strings) to ``docs``.

    Each is an array of (start, rank, end, kind) in order of start, then kind; positions count
    code points and exclude the end.  A random string that touches a known format is already
    reported.  A null text has no secrets."""
    text = F.coalesce("text", F.lit(""))
    known = [_spans(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(KINDS.items())]
    random = _spans(text, "entropy", len(KINDS), CANDIDATE, WINDOW, _random)
    new = F.filter("_random", lambda r: ~F.exists(
        "base_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (docs.withColumn("base_spans", F.array_sort(F.concat(*known)))
            .withColumn("_random", random)
            .withColumn("spans", F.array_sort(F.concat("base_spans", new)))
            .drop("_random"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay.

    ``n_chars``, where there is one, is set to the new length of the texts that changed."""
    def cut(a: Column, s: Column) -> Column:
        return F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] >= a["at"], F.concat(
                a["out"], F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"]), F.lit(MASK)))
            .otherwise(a["out"]).alias("out"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda a: F.concat(a["out"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    found = F.size("spans") > 0
    whole = with_spans(docs.select(F.struct("*").alias("_doc"), "text")).withColumn(
        "_clean", F.when(found, clean).otherwise(F.col("text")))

    def column(name: str) -> Column:
        own = F.col(f"_doc.`{name}`")
        if name == "text":
            return F.col("_clean").alias(name)
        if name == "n_chars":
            return F.when(found, F.length("_clean").cast(docs.schema[name].dataType)).otherwise(own).alias(name)
        return own.alias(name)

    return whole.select(*[column(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """The secrets of each row of ``docs`` (doc_id, text): counts by kind and all spans.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the known formats' spans) and
    spans, written kind:start:end and joined by commas."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return with_spans(docs.select("doc_id", "text")).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_report(read_source(spark, sf_dir, "documents"))
