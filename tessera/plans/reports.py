"""Analytic reports over RAW and staged rows.

Reports that do not depend on surrogate keys read the parsed raw rows directly, so they
avoid the numbering pass; per-customer reports aggregate partially before the shuffle,
which keeps a placeholder id holding a large share of rows from landing in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import date_format_class
from tessera.operators.checks import row_digest
from tessera.operators.sizing import broadcast_if_small
from tessera.plans.star import (STAGED_KEYED_SQL, STAGED_ROWS_SQL, has_fact, raw_table,
                                staged_rows, write_staged)
from tessera.schemas import RAW_NAMES
from tessera.sources.tables import Warehouse

QUARANTINE = "quarantine"


def monthly_premium_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts, premium and coverage per purchase month (yyyyMM) and product."""
    facts = staged_rows(raw_table(spark, source_dir)).where(has_fact())
    month = (F.year("purchase_history") * 100 + F.month("purchase_history")).cast("int")
    return (facts.groupBy(month.alias("purchase_month"),
                          F.col("insurance_products_owned").alias("insurance_product"))
            .agg(F.count(F.lit(1)).alias("facts"), F.sum("premium_amount").alias("total_premium"),
                 F.sum("coverage_amount").alias("total_coverage")))


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source customer: purchases, dated purchases, first/last date and total premium."""
    rows = staged_rows(raw_table(spark, source_dir)).where(F.col("source_customer_id").isNotNull())
    return rows.groupBy("source_customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("purchase_history").alias("dated_purchases"),
        F.min("purchase_history").alias("first_purchase_date"),
        F.max("purchase_history").alias("last_purchase_date"),
        F.sum("premium_amount").alias("total_premium"))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per month of first dated purchase, and how many of them bought again."""
    dated = staged_rows(raw_table(spark, source_dir)).where(
        F.col("source_customer_id").isNotNull() & F.col("purchase_history").isNotNull())
    per_customer = dated.groupBy("source_customer_id").agg(
        F.min("purchase_history").alias("first"), F.count(F.lit(1)).alias("n"))
    month = (F.year("first") * 100 + F.month("first")).cast("int")
    return per_customer.groupBy(month.alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"))


def customer_latest_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's staged row with the latest dated purchase (highest key on ties).

    Staged keys follow the purchase date, undated rows last, so a customer's highest dated key
    names that row.  Only keys are grouped, which takes little memory however long the rows are.
    """
    staged = write_staged(Warehouse.fresh(spark, "latest"), raw_table(spark, source_dir))
    dated = F.max(F.when(F.col("purchase_history").isNotNull(), F.col("customer_sk")))
    latest = staged.where(F.col("source_customer_id").isNotNull()).groupBy("source_customer_id").agg(
        F.coalesce(dated, F.max("customer_sk")).alias("customer_sk"))
    return staged.join(latest.select("customer_sk"), "customer_sk", "left_semi")


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: rows, distinct customers and average age, income and premium."""
    raw = raw_table(spark, source_dir)
    return raw.groupBy("segmentation_group").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("customer_id").alias("customers"),
        F.avg("age").alias("avg_age"), F.avg("income_level").alias("avg_income"),
        F.avg("premium_amount").alias("avg_premium"))


def place_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place names that collapse to one name once trimmed of white space and lower-cased."""
    names = raw_table(spark, source_dir).where(F.col("geographic_information").isNotNull()
                                               ).groupBy("geographic_information").agg(
        F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.regexp_replace("geographic_information",
                                          r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return (names.groupBy(normalized.alias("normalized_name"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("row_count"),
                 F.array_sort(F.collect_list("geographic_information")).alias("variant_list"))
            .where(F.col("variants") >= 2))


def premium_rate_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium per unit of coverage for each policy type."""
    rows = raw_table(spark, source_dir).where(
        F.col("policy_type").isNotNull() & F.col("premium_amount").isNotNull()
        & (F.col("coverage_amount") > 0))
    return (rows.groupBy("policy_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("premium_amount").alias("total_premium"),
                 F.sum("coverage_amount").alias("total_coverage"))
            .withColumn("premium_rate",
                        F.col("total_premium").cast("double") / F.col("total_coverage")))


def channel_preference_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each communication channel within each segment.  The segment totals are
    windowed over the already-grouped (segment, channel) rows, which are few."""
    pairs = raw_table(spark, source_dir).groupBy(
        "segmentation_group", "preferred_communication_channel").agg(
        F.count(F.lit(1)).alias("row_count"))
    seg = Window.partitionBy("segmentation_group")
    return pairs.withColumn("share", F.col("row_count") / F.sum("row_count").over(seg))


def age_band_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per ten-year age band and segment."""
    rows = raw_table(spark, source_dir).where(F.col("age").isNotNull())
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return rows.groupBy("segmentation_group", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("row_count"))


def top_places_by_premium(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` places with the highest total premium (ties by name), ranked 1..n.
    The ordered limit keeps a top-n per task before merging (no full sort)."""
    per_place = raw_table(spark, source_dir).where(
        F.col("geographic_information").isNotNull() & F.col("premium_amount").isNotNull()
    ).groupBy("geographic_information").agg(F.sum("premium_amount").alias("total_premium"),
                                             F.count(F.lit(1)).alias("row_count"))
    order = [F.col("total_premium").desc(), F.col("geographic_information").asc()]
    top = per_place.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "geographic_information", "total_premium", "row_count")


def anomaly_rule():
    """The first broken plausibility rule of a raw row, or NULL; NULL values never break."""
    return (F.when((F.col("age") < 18) | (F.col("age") > 100), F.lit("AGE"))
            .when(F.col("income_level") < 0, F.lit("INCOME"))
            .when(F.col("coverage_amount") <= 0, F.lit("COVERAGE"))
            .when(F.col("premium_amount") <= 0, F.lit("PREMIUM")))


def value_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with implausible numbers, written to a quarantine table with the rule."""
    wh = Warehouse.fresh(spark, "anomalies")
    flagged = raw_table(spark, source_dir).withColumn("anomaly", anomaly_rule()).where(
        F.col("anomaly").isNotNull())
    wh.replace(QUARANTINE, "value_anomalies", flagged)
    return wh.read(QUARANTINE, "value_anomalies")


def raw_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full records occurring more than once (NULL equal to NULL), with their copies.

    Short digests tell which records may repeat; only those are grouped by all their columns."""
    raw = raw_table(spark, source_dir).select(*RAW_NAMES, *row_digest(RAW_NAMES))
    repeated = broadcast_if_small(raw.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    return (raw.join(repeated, ["_h1", "_h2"], "left_semi").groupBy(*RAW_NAMES)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def date_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct texts per purchase-date format class."""
    raw = raw_table(spark, source_dir)
    return raw.groupBy(date_format_class("purchase_history").alias("format_class")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("purchase_history").alias("distinct_values"))


def approx_distinct_customers_by_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per place (HyperLogLog++, 1% relative deviation)."""
    return raw_table(spark, source_dir).groupBy("geographic_information").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_estimate"))


def approx_premium_percentiles_by_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th premium percentile per policy type."""
    rows = raw_table(spark, source_dir).where(F.col("premium_amount").isNotNull())
    q = F.percentile_approx(F.col("premium_amount").cast("double"),
                            F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), 10_000)
    return rows.groupBy("policy_type").agg(q.alias("q")).select(
        "policy_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def product_cross_sell(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many holders of one insurance product also hold another, for each ordered pair.

    Customers are first counted by the set of products they hold, so pairs are formed once for
    each set and not for each customer."""
    raw = raw_table(spark, source_dir).where("customer_id IS NOT NULL AND insurance_products_owned IS NOT NULL")
    sets = (raw.groupBy("customer_id").agg(F.array_sort(F.collect_set("insurance_products_owned")).alias("held"))
            .groupBy("held").agg(F.count(F.lit(1)).alias("n")))
    one = sets.select("held", "n", F.explode("held").alias("product"))
    holders = one.groupBy("product").agg(F.sum("n").alias("holders"))
    joint = (one.select("product", "n", F.explode("held").alias("other_product"))
             .where("product <> other_product")
             .groupBy("product", "other_product").agg(F.sum("n").alias("joint_holders")))
    others = holders.select(F.col("product").alias("other_product"), F.col("holders").alias("_others"))
    everyone = sets.agg(F.sum("n").alias("_all"))
    return (joint.join(holders, "product").join(others, "other_product").join(F.broadcast(everyone), F.lit(True))
            .select("product", "other_product", "holders", "joint_holders",
                    (F.col("joint_holders") / F.col("holders")).alias("share"),
                    (F.col("joint_holders").cast("double") * F.col("_all")
                     / (F.col("holders").cast("double") * F.col("_others"))).alias("lift")))


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

MONTHLY_PREMIUM_BY_PRODUCT_SQL = f"""
SELECT CAST(year(purchase_history) * 100 + month(purchase_history) AS INTEGER) AS purchase_month,
  insurance_products_owned AS insurance_product, count(*) AS facts,
  CAST(sum(premium_amount) AS BIGINT) AS total_premium,
  CAST(sum(coverage_amount) AS BIGINT) AS total_coverage
FROM ({STAGED_ROWS_SQL})
WHERE geographic_information IS NOT NULL AND policy_type IS NOT NULL
  AND purchase_history IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT source_customer_id, count(*) AS purchases, count(purchase_history) AS dated_purchases,
  min(purchase_history) AS first_purchase_date, max(purchase_history) AS last_purchase_date,
  CAST(sum(premium_amount) AS BIGINT) AS total_premium
FROM ({STAGED_ROWS_SQL}) WHERE source_customer_id IS NOT NULL GROUP BY 1
"""

FIRST_PURCHASE_COHORTS_SQL = f"""
SELECT CAST(year(f) * 100 + month(f) AS INTEGER) AS cohort_month, count(*) AS customers,
  count(*) FILTER (WHERE n >= 2) AS repeat_customers
FROM (SELECT source_customer_id, min(purchase_history) AS f, count(*) AS n
      FROM ({STAGED_ROWS_SQL})
      WHERE source_customer_id IS NOT NULL AND purchase_history IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

CUSTOMER_LATEST_RECORD_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_customer_id ORDER BY
    purchase_history IS NOT NULL DESC, purchase_history DESC, customer_sk DESC) AS rn
  FROM ({STAGED_KEYED_SQL}) WHERE source_customer_id IS NOT NULL) WHERE rn = 1
"""

SEGMENT_PROFILE_SQL = """
SELECT segmentation_group, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
  avg(age) AS avg_age, avg(income_level) AS avg_income, avg(premium_amount) AS avg_premium
FROM segmentation_raw GROUP BY 1
"""

PREMIUM_RATE_BY_POLICY_SQL = """
SELECT policy_type, count(*) AS row_count, CAST(sum(premium_amount) AS BIGINT) AS total_premium,
  CAST(sum(coverage_amount) AS BIGINT) AS total_coverage,
  sum(premium_amount)::DOUBLE / sum(coverage_amount)::DOUBLE AS premium_rate
FROM segmentation_raw
WHERE policy_type IS NOT NULL AND premium_amount IS NOT NULL AND coverage_amount > 0
GROUP BY 1
"""

CHANNEL_PREFERENCE_BY_SEGMENT_SQL = """
SELECT segmentation_group, preferred_communication_channel, count(*) AS row_count,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY segmentation_group) AS share
FROM segmentation_raw GROUP BY 1, 2
"""

AGE_BAND_BY_SEGMENT_SQL = """
SELECT segmentation_group, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS row_count
FROM segmentation_raw WHERE age IS NOT NULL GROUP BY 1, 2
"""

TOP_PLACES_BY_PREMIUM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_premium DESC, geographic_information ASC)
            AS INTEGER) AS rank, *
FROM (SELECT geographic_information, CAST(sum(premium_amount) AS BIGINT) AS total_premium,
        count(*) AS row_count
      FROM segmentation_raw
      WHERE geographic_information IS NOT NULL AND premium_amount IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

VALUE_ANOMALIES_SQL = """
SELECT * FROM (SELECT *, CASE WHEN age < 18 OR age > 100 THEN 'AGE'
    WHEN income_level < 0 THEN 'INCOME' WHEN coverage_amount <= 0 THEN 'COVERAGE'
    WHEN premium_amount <= 0 THEN 'PREMIUM' END AS anomaly FROM segmentation_raw)
WHERE anomaly IS NOT NULL
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM segmentation_raw GROUP BY ALL HAVING count(*) >= 2
"""

DATE_FORMAT_AUDIT_SQL = """
SELECT format_class, count(*) AS row_count, count(DISTINCT purchase_history) AS distinct_values
FROM (SELECT purchase_history, CASE WHEN purchase_history IS NULL THEN 'MISSING'
    WHEN regexp_full_match(purchase_history, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         AND try_strptime(purchase_history, '%m-%d-%Y') IS NOT NULL THEN 'DASH'
    WHEN regexp_full_match(purchase_history, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         AND try_strptime(purchase_history, '%m/%d/%Y') IS NOT NULL THEN 'SLASH'
    ELSE 'INVALID' END AS format_class FROM segmentation_raw)
GROUP BY 1
"""

PLACE_NAME_VARIANTS_SQL = r"""
SELECT normalized_name, count(*) AS variants, CAST(sum(n) AS BIGINT) AS row_count,
  list_sort(list(geographic_information)) AS variant_list
FROM (SELECT geographic_information, count(*) AS n,
        lower(regexp_replace(geographic_information, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
          AS normalized_name
      FROM segmentation_raw WHERE geographic_information IS NOT NULL GROUP BY 1)
GROUP BY 1 HAVING count(*) >= 2
"""

PRODUCT_CROSS_SELL_SQL = """
WITH h AS (SELECT DISTINCT customer_id, insurance_products_owned AS product FROM segmentation_raw
           WHERE customer_id IS NOT NULL AND insurance_products_owned IS NOT NULL),
n AS (SELECT product, count(*) AS holders FROM h GROUP BY 1),
j AS (SELECT a.product, b.product AS other_product, count(*) AS joint_holders
      FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.product <> b.product GROUP BY 1, 2)
SELECT j.product, other_product, n.holders, joint_holders, joint_holders / n.holders AS share,
  joint_holders / n.holders / (o.holders / (SELECT count(DISTINCT customer_id) FROM h)) AS lift
FROM j JOIN n ON n.product = j.product JOIN n o ON o.product = other_product
"""
