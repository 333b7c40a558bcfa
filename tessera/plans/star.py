"""Staging and the star schema: staged rows, five dimensions and the transaction fact.

Builders take and return DataFrames; jobs (``fn(spark, source_dir)``) read the raw table,
write the stage layer into a fresh warehouse under the shared folder and return a table.
The staged table is written once and every later table is derived from what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import date_key, parse_purchase_date, prefix_code, suffix_code
from tessera.operators.keys import consecutive_keys, prefixed_sequence
from tessera.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small
from tessera.schemas import (DIM_CUSTOMER_NAMES, FACT_TABLE, RAW_NAMES, STAGED_NAMES,
                             STAGED_TABLE)
from tessera.sources.tables import Warehouse, read_source

STAGE = "stage"
COUNTRY = "IN"


def raw_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The RAW customer records, projected to the 20 declared columns."""
    return read_source(spark, source_dir, "segmentation_raw").select(*RAW_NAMES)


def staged_rows(raw: DataFrame) -> DataFrame:
    """Raw rows renamed and with a parsed purchase date, before keys are assigned."""
    cols: list[Column] = []
    for name in RAW_NAMES:
        if name == "customer_id":
            cols.append(F.col(name).alias("source_customer_id"))
        elif name == "purchase_history":
            cols.append(parse_purchase_date(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def stage_order() -> list[Column]:
    """Key order: purchase date ascending, source id descending, then every other column
    ascending in raw order; NULLs last throughout."""
    rest = [n for n in STAGED_NAMES if n not in ("customer_sk", "purchase_history",
                                                  "source_customer_id")]
    return ([F.col("purchase_history").asc_nulls_last(),
             F.col("source_customer_id").desc_nulls_last()]
            + [F.col(n).asc_nulls_last() for n in rest])


def build_staged(raw: DataFrame, partitions: int | None = None, work_dir: str | None = None
                 ) -> DataFrame:
    """Staged table: customer_sk 1..N in :func:`stage_order`, then the 20 staged columns.

    ``raw`` should be a file scan (or a union of scans) so that the tie-breaker between
    identical rows is reproducible if a task is re-run."""
    keyed = consecutive_keys(staged_rows(raw), stage_order(), "customer_sk", partitions,
                             work_dir)
    return keyed.select(*STAGED_NAMES)


def build_dim_customer(staged: DataFrame) -> DataFrame:
    """One row per staged row; the purchase date becomes last_purchase_date (no maximum)."""
    return staged.withColumnRenamed("purchase_history", "last_purchase_date").select(
        *DIM_CUSTOMER_NAMES)


def build_dim_geography(staged: DataFrame) -> DataFrame:
    """Distinct place names (exact text, NULL a member) numbered IN-1.. by name, NULL last."""
    names = staged.select(F.col("geographic_information").alias("subdivision_name")).distinct()
    seq = prefixed_sequence(names, [F.col("subdivision_name").asc_nulls_last()], COUNTRY,
                            "subdivision_id")
    return seq.select("subdivision_id", "subdivision_name", F.lit(COUNTRY).alias("country"))


def build_dim_policy(staged: DataFrame) -> DataFrame:
    """Distinct policy types keyed by their upper-cased first letter."""
    types = staged.select("policy_type").distinct()
    return types.select(prefix_code("policy_type").alias("policy_id"), "policy_type")


def build_dim_insurance_products(staged: DataFrame) -> DataFrame:
    """Distinct product names keyed by their upper-cased last character."""
    names = staged.select(F.col("insurance_products_owned").alias("insurance_product_name")
                          ).distinct()
    return names.select(suffix_code("insurance_product_name").alias("insurance_product_id"),
                        "insurance_product_name")


def build_dim_date(staged: DataFrame) -> DataFrame:
    """Distinct parsed purchase dates (NULL a member) with their yyyyMMdd key."""
    dates = staged.select(F.col("purchase_history").alias("date")).distinct()
    return dates.select(date_key("date").alias("date_key"), "date")


def has_fact() -> Column:
    """A staged row yields a fact when its place, policy type and date are all known."""
    return (F.col("geographic_information").isNotNull() & F.col("policy_type").isNotNull()
            & F.col("purchase_history").isNotNull())


def build_fact(staged: DataFrame, dim_geography: DataFrame, broadcast_geography: bool
               ) -> DataFrame:
    """Facts of the staged rows with known place, policy and date.

    Only the place needs a lookup: the policy id and the date key are functions of the
    staged values, so those two dimension joins are replaced by the same expressions the
    dimensions use.  The place lookup is broadcast when the dimension's size was checked.
    """
    geo = dim_geography.where(F.col("subdivision_name").isNotNull()).select(
        F.col("subdivision_name").alias("geographic_information"),
        F.col("subdivision_id").alias("geographic_id"))
    if broadcast_geography:
        geo = F.broadcast(geo)
    facts = staged.where(has_fact()).join(geo, "geographic_information", "inner")
    return facts.select(
        "customer_sk", "geographic_id", prefix_code("policy_type").alias("policy_id"),
        date_key("purchase_history").alias("purchase_date"),
        F.col("insurance_products_owned").alias("insurance_product"),
        "coverage_amount", "premium_amount")


def build_rejected_facts(staged: DataFrame) -> DataFrame:
    """Staged rows without a fact and the first missing value that excluded each."""
    reason = (F.when(F.col("geographic_information").isNull(), F.lit("NO_PLACE"))
              .when(F.col("policy_type").isNull(), F.lit("NO_POLICY"))
              .when(F.col("purchase_history").isNull(), F.lit("NO_DATE")))
    return staged.where(~has_fact()).select("customer_sk", "source_customer_id",
                                            reason.alias("reason"))


# --- writing the stage layer ------------------------------------------------------------

def write_staged(wh: Warehouse, raw: DataFrame, layer: str = STAGE) -> DataFrame:
    """Number and store the staged table once; return the stored table."""
    work = f"{wh.root}/_work/keys-{uuid.uuid4().hex[:12]}"
    wh.replace(layer, STAGED_TABLE, build_staged(raw, work_dir=work))
    return wh.read(layer, STAGED_TABLE)


def write_star(wh: Warehouse, raw: DataFrame, layer: str = STAGE) -> dict[str, int]:
    """Stage ``raw`` and derive the five dimensions and the fact into ``layer``.

    Returns the row count of every written table.  Rerunning replaces each table.
    """
    staged = write_staged(wh, raw, layer)
    wh.replace(layer, "dim_customer", build_dim_customer(staged))
    wh.replace(layer, "dim_geography", build_dim_geography(staged))
    wh.replace(layer, "dim_policy", build_dim_policy(staged))
    wh.replace(layer, "dim_insurance_products", build_dim_insurance_products(staged))
    wh.replace(layer, "dim_date", build_dim_date(staged))
    geo = wh.read(layer, "dim_geography")
    geo_rows = geo.count()
    wh.replace(layer, FACT_TABLE, build_fact(staged, geo, geo_rows <= BROADCAST_ROW_LIMIT))
    names = [STAGED_TABLE, "dim_customer", "dim_geography", "dim_policy",
             "dim_insurance_products", "dim_date", FACT_TABLE]
    return {n: wh.read(layer, n).count() for n in names}


def _fresh(spark: SparkSession) -> Warehouse:
    return Warehouse.fresh(spark, "stage")


# --- jobs ----------------------------------------------------------------------------------

def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every raw record: parsed date, renamed id and a consecutive customer_sk."""
    wh = _fresh(spark)
    return write_staged(wh, raw_table(spark, source_dir))


def parse_purchase_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct non-NULL purchase-date text with the date it denotes (or NULL)."""
    texts = raw_table(spark, source_dir).select("purchase_history").where(
        F.col("purchase_history").isNotNull()).distinct()
    return texts.select("purchase_history",
                        parse_purchase_date("purchase_history").alias("purchase_date"))


def _write_one(spark: SparkSession, source_dir: str, table: str, build, needs_keys: bool
               ) -> DataFrame:
    wh = _fresh(spark)
    raw = raw_table(spark, source_dir)
    staged = write_staged(wh, raw) if needs_keys else staged_rows(raw)
    wh.replace(STAGE, table, build(staged))
    return wh.read(STAGE, table)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension: one row per staged record."""
    return _write_one(spark, source_dir, "dim_customer", build_dim_customer, True)


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place dimension (needs only the distinct names, not the keyed staged rows)."""
    return _write_one(spark, source_dir, "dim_geography", build_dim_geography, False)


def dim_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The policy dimension."""
    return _write_one(spark, source_dir, "dim_policy", build_dim_policy, False)


def dim_insurance_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension."""
    return _write_one(spark, source_dir, "dim_insurance_products",
                      build_dim_insurance_products, False)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension."""
    return _write_one(spark, source_dir, "dim_date", build_dim_date, False)


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact, derived from the stored staged table and place dimension."""
    wh = _fresh(spark)
    staged = write_staged(wh, raw_table(spark, source_dir))
    wh.replace(STAGE, "dim_geography", build_dim_geography(staged))
    geo = wh.read(STAGE, "dim_geography")
    wh.replace(STAGE, FACT_TABLE, build_fact(staged, geo, geo.count() <= BROADCAST_ROW_LIMIT))
    return wh.read(STAGE, FACT_TABLE)


def rejected_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged records that yield no fact, with the reason."""
    wh = _fresh(spark)
    return build_rejected_facts(write_staged(wh, raw_table(spark, source_dir)))


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw table and write all seven stage tables; one row per table with its size."""
    wh = _fresh(spark)
    counts = write_star(wh, raw_table(spark, source_dir))
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def premium_by_place_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts and total premium per (place name, policy type): the flagship report.

    A fact's place name is the exact text its id was looked up by and its policy type is
    the staged row's own, and neither depends on the surrogate key, so the report groups
    the staged rows that yield a fact directly: one scan, a partial aggregate per task and
    a shuffle of only the (place, policy) groups.
    """
    facts = staged_rows(raw_table(spark, source_dir)).where(has_fact())
    return (facts.groupBy(F.col("geographic_information").alias("subdivision_name"),
                          "policy_type")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum("premium_amount").alias("total_premium")))


def premium_by_place_policy_from_star(fact: DataFrame, staged: DataFrame,
                                      geography: DataFrame) -> DataFrame:
    """The same report read from stored star tables (fact, staged rows and places)."""
    places = broadcast_if_small(geography.select(
        F.col("subdivision_id").alias("geographic_id"), "subdivision_name"))
    policy = staged.select("customer_sk", "policy_type")
    return (fact.join(places, "geographic_id").join(policy, "customer_sk")
            .groupBy("subdivision_name", "policy_type")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum("premium_amount").alias("total_premium")))


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

STAGED_ROWS_SQL = """
SELECT customer_id AS source_customer_id, age, gender, marital_status, education_level,
  geographic_information, occupation, income_level, behavioral_data,
  CASE WHEN regexp_full_match(purchase_history, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN try_strptime(purchase_history, '%m-%d-%Y')::DATE
       WHEN regexp_full_match(purchase_history, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(purchase_history, '%m/%d/%Y')::DATE END AS purchase_history,
  interactions_with_customer_service, insurance_products_owned, coverage_amount,
  premium_amount, policy_type, customer_preferences, preferred_communication_channel,
  preferred_contact_time, preferred_language, segmentation_group
FROM segmentation_raw
"""

STAGED_KEYED_SQL = f"""
SELECT row_number() OVER (ORDER BY purchase_history ASC NULLS LAST,
  source_customer_id DESC NULLS LAST, age ASC NULLS LAST, gender ASC NULLS LAST,
  marital_status ASC NULLS LAST, education_level ASC NULLS LAST,
  geographic_information ASC NULLS LAST, occupation ASC NULLS LAST,
  income_level ASC NULLS LAST, behavioral_data ASC NULLS LAST,
  interactions_with_customer_service ASC NULLS LAST, insurance_products_owned ASC NULLS LAST,
  coverage_amount ASC NULLS LAST, premium_amount ASC NULLS LAST, policy_type ASC NULLS LAST,
  customer_preferences ASC NULLS LAST, preferred_communication_channel ASC NULLS LAST,
  preferred_contact_time ASC NULLS LAST, preferred_language ASC NULLS LAST,
  segmentation_group ASC NULLS LAST) AS customer_sk, *
FROM ({STAGED_ROWS_SQL})
"""

DIM_GEOGRAPHY_SQL = """
SELECT 'IN-' || CAST(row_number() OVER (ORDER BY subdivision_name ASC NULLS LAST) AS VARCHAR)
         AS subdivision_id, subdivision_name, 'IN' AS country
FROM (SELECT DISTINCT geographic_information AS subdivision_name FROM segmentation_raw)
"""

DIM_POLICY_SQL = """
SELECT upper(substring(policy_type, 1, 1)) AS policy_id, policy_type
FROM (SELECT DISTINCT policy_type FROM segmentation_raw)
"""

DIM_INSURANCE_PRODUCTS_SQL = """
SELECT upper(right(insurance_products_owned, 1)) AS insurance_product_id,
       insurance_products_owned AS insurance_product_name
FROM (SELECT DISTINCT insurance_products_owned FROM segmentation_raw)
"""

DIM_DATE_SQL = f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date
FROM (SELECT DISTINCT purchase_history AS d FROM ({STAGED_ROWS_SQL}))
"""

DIM_CUSTOMER_SQL = f"""
SELECT customer_sk, source_customer_id, age, gender, marital_status, education_level,
  geographic_information, occupation, income_level, behavioral_data,
  purchase_history AS last_purchase_date, interactions_with_customer_service,
  insurance_products_owned, customer_preferences, preferred_communication_channel,
  preferred_contact_time, preferred_language, segmentation_group
FROM ({STAGED_KEYED_SQL})
"""

FACT_TRANSACTIONS_SQL = f"""
SELECT s.customer_sk, g.subdivision_id AS geographic_id,
  upper(substring(s.policy_type, 1, 1)) AS policy_id,
  CAST(year(s.purchase_history) * 10000 + month(s.purchase_history) * 100
       + day(s.purchase_history) AS INTEGER) AS purchase_date,
  s.insurance_products_owned AS insurance_product, s.coverage_amount, s.premium_amount
FROM ({STAGED_KEYED_SQL}) s
JOIN ({DIM_GEOGRAPHY_SQL}) g ON s.geographic_information = g.subdivision_name
WHERE s.policy_type IS NOT NULL AND s.purchase_history IS NOT NULL
"""

REJECTED_FACT_ROWS_SQL = f"""
SELECT customer_sk, source_customer_id,
  CASE WHEN geographic_information IS NULL THEN 'NO_PLACE'
       WHEN policy_type IS NULL THEN 'NO_POLICY' ELSE 'NO_DATE' END AS reason
FROM ({STAGED_KEYED_SQL})
WHERE geographic_information IS NULL OR policy_type IS NULL OR purchase_history IS NULL
"""

PARSE_PURCHASE_DATES_SQL = """
SELECT purchase_history,
  CASE WHEN regexp_full_match(purchase_history, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
         THEN try_strptime(purchase_history, '%m-%d-%Y')::DATE
       WHEN regexp_full_match(purchase_history, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(purchase_history, '%m/%d/%Y')::DATE END AS purchase_date
FROM (SELECT DISTINCT purchase_history FROM segmentation_raw WHERE purchase_history IS NOT NULL)
"""

PREMIUM_BY_PLACE_POLICY_SQL = f"""
SELECT geographic_information AS subdivision_name, policy_type, count(*) AS facts,
  CAST(sum(premium_amount) AS BIGINT) AS total_premium
FROM ({STAGED_ROWS_SQL})
WHERE geographic_information IS NOT NULL AND policy_type IS NOT NULL
  AND purchase_history IS NOT NULL
GROUP BY 1, 2
"""

BUILD_STAR_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in (
        (STAGED_TABLE, STAGED_ROWS_SQL), ("dim_customer", STAGED_ROWS_SQL),
        ("dim_geography", DIM_GEOGRAPHY_SQL), ("dim_policy", DIM_POLICY_SQL),
        ("dim_insurance_products", DIM_INSURANCE_PRODUCTS_SQL), ("dim_date", DIM_DATE_SQL),
        (FACT_TABLE, FACT_TRANSACTIONS_SQL)))
