"""What staged purchases say about customers over time: lasting keys, history, scores and moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.checks import row_digest
from tessera.operators.keys import surviving_keys
from tessera.operators.sizing import broadcast_if_small
from tessera.operators.totals import running_totals
from tessera.plans.star import STAGED_KEYED_SQL, STAGED_ROWS_SQL, raw_table, staged_rows, write_staged
from tessera.schemas import DIM_CUSTOMER_NAMES
from tessera.sources.tables import Warehouse, read_source

ATTRIBUTES = [c for c in DIM_CUSTOMER_NAMES if c not in ("customer_sk", "source_customer_id", "last_purchase_date")]
CUSTOMER = "source_customer_id"


def stable_keys(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Keys of the staged rows that survive reruns: customer_sk, stable_sk, is_new.

    A staged row is a published one if both have the same source customer and purchase date."""
    return surviving_keys(staged, published.withColumnRenamed("last_purchase_date", "purchase_history"),
                          [CUSTOMER, "purchase_history"], "customer_sk")


def daily_states(staged: DataFrame, columns: list[str]) -> DataFrame:
    """customer_sk and ``columns`` of each customer's last staged row of each purchase date.

    Reduces a customer of any number of rows to one row per calendar day, in each task before the
    shuffle, so that windows over a customer stay small."""
    dated = staged.where(F.col(CUSTOMER).isNotNull() & F.col("purchase_history").isNotNull())
    return dated.groupBy(CUSTOMER, F.col("purchase_history").alias("day")).agg(
        F.max("customer_sk").alias("customer_sk"), *[F.max_by(c, "customer_sk").alias(c) for c in columns])


def build_history(staged: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with the first and last day it was valid.

    Days that follow one another with equal attributes are one version; a state that returns
    after another one is a new version.  States are compared by 128-bit digests, and only the rows
    that start a version are looked up, so the rows themselves are shuffled once."""
    by_day = Window.partitionBy(CUSTOMER).orderBy("day")
    digest = F.struct("_h1", "_h2")
    digests = staged.select("customer_sk", CUSTOMER, "purchase_history", *row_digest(ATTRIBUTES))
    starts = (daily_states(digests, ["_h1", "_h2"]).withColumn("_before", F.lag(digest).over(by_day))
              .where(~F.col("_before").eqNullSafe(digest)))
    following = F.lead("day").over(by_day)
    spans = starts.select("customer_sk", F.col("day").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"),
                          following.isNull().alias("is_current"))
    return staged.select("customer_sk", CUSTOMER, *ATTRIBUTES).join(spans, "customer_sk").drop("customer_sk")


def build_transitions(staged: DataFrame) -> DataFrame:
    """Moves between segments from one purchase date of a customer to the next."""
    by_day = Window.partitionBy(CUSTOMER).orderBy("day")
    moves = (daily_states(staged, ["segmentation_group"])
             .select(CUSTOMER, F.lag("day").over(by_day).alias("_before"), F.col("segmentation_group").alias("to_segment"),
                     F.lag("segmentation_group").over(by_day).alias("from_segment")).where("_before IS NOT NULL"))
    pairs = (moves.groupBy("from_segment", "to_segment", CUSTOMER).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("from_segment", "to_segment").agg(F.sum("_n").alias("moves"), F.count(F.lit(1)).alias("customers")))
    return pairs.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_segment")))


def _score(customers: DataFrame, value: str) -> DataFrame:
    """Each distinct ``value`` with 1 + the fifths of all customers that have a smaller one (NULL is smallest)."""
    counts = customers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    up_to = running_totals(counts, [F.col(value).asc_nulls_first()], {"_up_to": "_n"})
    total = customers.count()
    return up_to.select(F.col(value).alias(f"_{value}"), F.expr(f"CAST(1 + 5 * (_up_to - _n) DIV {max(1, total)} AS INT)").alias("_score"))


def build_scores(staged: DataFrame, wh: Warehouse) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought."""
    dated = staged.where(F.col(CUSTOMER).isNotNull() & F.col("purchase_history").isNotNull())
    wh.replace("reports", "customer_purchases", dated.groupBy(CUSTOMER).agg(
        F.max("purchase_history").alias("last_purchase_date"), F.count(F.lit(1)).alias("purchases"),
        F.sum("premium_amount").alias("total_premium")))
    scored = customers = wh.read("reports", "customer_purchases")
    for value, name in (("last_purchase_date", "recency_score"), ("purchases", "frequency_score"),
                        ("total_premium", "monetary_score")):
        score = broadcast_if_small(_score(customers, value))
        scored = scored.join(score, F.col(value).eqNullSafe(F.col(f"_{value}"))).drop(f"_{value}").withColumnRenamed("_score", name)
    return scored


# --- jobs ----------------------------------------------------------------------------------

def _staged(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse.fresh(spark, "customers")
    return wh, write_staged(wh, raw_table(spark, source_dir))


def stable_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged record with a key that stays the same when the staging is run again."""
    return stable_keys(_staged(spark, source_dir)[1], read_source(spark, source_dir, "prior_dim_customer"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer's attributes, which the published dimension overwrites."""
    return build_history(_staged(spark, source_dir)[1])


def segment_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How customers move between segments from one purchase date to the next."""
    return build_transitions(_staged(spark, source_dir)[1])


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary score of every customer.

    The scores don't depend on the staged keys, so the rows are not numbered."""
    return build_scores(staged_rows(raw_table(spark, source_dir)), Warehouse.fresh(spark, "customers"))


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

STABLE_CUSTOMER_KEYS_SQL = f"""
WITH s AS (SELECT customer_sk, source_customer_id AS id, purchase_history AS day,
             row_number() OVER (PARTITION BY source_customer_id, purchase_history ORDER BY customer_sk) AS nth
           FROM ({STAGED_KEYED_SQL})),
  p AS (SELECT customer_sk AS old, source_customer_id AS id, last_purchase_date AS day,
          row_number() OVER (PARTITION BY source_customer_id, last_purchase_date ORDER BY customer_sk) AS nth
        FROM prior_dim_customer),
  m AS (SELECT s.customer_sk, p.old FROM s LEFT JOIN p
        ON s.id IS NOT DISTINCT FROM p.id AND s.day IS NOT DISTINCT FROM p.day AND s.nth = p.nth)
SELECT customer_sk, coalesce(old, (SELECT coalesce(max(customer_sk), 0) FROM prior_dim_customer)
    + row_number() OVER (PARTITION BY old IS NULL ORDER BY customer_sk)) AS stable_sk, old IS NULL AS is_new
FROM m
"""

_DAILY_SQL = f"""SELECT * FROM ({STAGED_KEYED_SQL})
WHERE source_customer_id IS NOT NULL AND purchase_history IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_customer_id, purchase_history ORDER BY customer_sk DESC) = 1"""

CUSTOMER_HISTORY_SQL = f"""
WITH daily AS ({_DAILY_SQL}),
  starts AS (SELECT * FROM daily WINDOW w AS (PARTITION BY source_customer_id ORDER BY purchase_history)
    QUALIFY lag(customer_sk) OVER w IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in ATTRIBUTES)})
SELECT source_customer_id, {", ".join(ATTRIBUTES)}, purchase_history AS valid_from,
  CAST(lead(purchase_history) OVER w - 1 AS DATE) AS valid_to, lead(purchase_history) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY source_customer_id ORDER BY purchase_history)
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH moves AS (SELECT source_customer_id, segmentation_group AS to_segment, lag(segmentation_group) OVER w AS from_segment
  FROM ({_DAILY_SQL}) WINDOW w AS (PARTITION BY source_customer_id ORDER BY purchase_history)
  QUALIFY lag(customer_sk) OVER w IS NOT NULL)
SELECT from_segment, to_segment, count(*) AS moves, count(DISTINCT source_customer_id) AS customers,
  count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share
FROM moves GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT source_customer_id, max(purchase_history) AS last_purchase_date, count(*) AS purchases,
    CAST(sum(premium_amount) AS BIGINT) AS total_premium
  FROM ({STAGED_ROWS_SQL}) WHERE source_customer_id IS NOT NULL AND purchase_history IS NOT NULL GROUP BY 1)
SELECT *, {", ".join(
    f"CAST(1 + 5 * (rank() OVER (ORDER BY {v} NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS {s}" for v, s in (
        ("last_purchase_date", "recency_score"), ("purchases", "frequency_score"), ("total_premium", "monetary_score")))}
FROM c
"""
