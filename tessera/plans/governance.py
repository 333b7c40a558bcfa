"""Checks around publishing, and the published star as one table for reporting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import typed_table, width_report
from tessera.operators.sizing import broadcast_if_small
from tessera.plans.publish import PRIOR_TABLES, PROD, REPORTS, register_published
from tessera.plans.star import (DIM_CUSTOMER_SQL, DIM_GEOGRAPHY_SQL, DIM_INSURANCE_PRODUCTS_SQL, DIM_POLICY_SQL,
                                FACT_TRANSACTIONS_SQL, STAGE, build_dim_insurance_products, build_dim_policy,
                                raw_table, staged_rows, write_star)
from tessera.schemas import (DIM_CUSTOMER_NAMES, DIM_INSURANCE_PRODUCTS_SCHEMA, DIM_POLICY_SCHEMA, DIMENSIONS,
                             FACT_TABLE, PUBLISHED_WIDTHS)
from tessera.sources.tables import Warehouse, temp_snapshot


def published_width_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text column of the staged star: its published width, its longest value and how
    many values are too long to publish."""
    wh = Warehouse.fresh(spark, "publish")
    write_star(wh, raw_table(spark, source_dir))
    return reduce(DataFrame.unionByName, [
        width_report(wh.read(STAGE, t), widths).select(F.lit(t).alias("table_name"), "*")
        for t, widths in PUBLISHED_WIDTHS.items()])


def snapshot_stage(wh: Warehouse, layer: str = STAGE) -> dict[str, DataFrame]:
    """Freeze the six staged star tables as session views, whatever happens to the layer later."""
    return {t: temp_snapshot(wh.read(layer, t), f"{wh.prefix}snapshot_{t}", f"{wh.root}/_snapshots/{t}")
            for t in [*DIMENSIONS, FACT_TABLE]}


def stage_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freeze the staged star, empty the staged tables, and count the rows of both."""
    wh = Warehouse.fresh(spark, "publish")
    write_star(wh, raw_table(spark, source_dir))
    frozen = snapshot_stage(wh)
    for t in frozen:
        wh.replace(STAGE, t, wh.read(STAGE, t).limit(0))
    counts = [(t, snapshot.count(), wh.row_count(STAGE, t)) for t, snapshot in frozen.items()]
    return spark.createDataFrame(counts, "table_name string, snapshot_rows bigint, stage_rows bigint")


def bounded_members(policies: DataFrame, products: DataFrame) -> DataFrame:
    """Members of both dimensions; one that is longer than its declared width fails the job."""
    parts = [("dim_policy", policies, DIM_POLICY_SCHEMA), ("dim_insurance_products", products, DIM_INSURANCE_PRODUCTS_SCHEMA)]
    return reduce(DataFrame.unionByName, [
        typed_table(df, schema, PUBLISHED_WIDTHS[t]).toDF("member_id", "member_name")
        .select(F.lit(t).alias("table_name"), "*") for t, df, schema in parts])


def bounded_dimension_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy and product members, fitted to their declared widths without cutting a value."""
    staged = staged_rows(raw_table(spark, source_dir))
    return bounded_members(build_dim_policy(staged), build_dim_insurance_products(staged))


def star_reporting_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published fact with its date, place, policy type and customer, as one stored table.

    A fact whose key a dimension lacks stays, with NULLs."""
    wh = Warehouse.fresh(spark, "report")
    register_published(wh, source_dir)
    fact = wh.read(PROD, FACT_TABLE)
    dates = wh.read(PROD, "dim_date").select(F.col("date_key").alias("purchase_date"), "date")
    places = wh.read(PROD, "dim_geography").withColumnRenamed("subdivision_id", "geographic_id")
    wide = (fact.join(broadcast_if_small(dates), "purchase_date", "left")
            .join(broadcast_if_small(places), "geographic_id", "left")
            .join(broadcast_if_small(wh.read(PROD, "dim_policy")), "policy_id", "left")
            .join(wh.read(PROD, "dim_customer"), "customer_sk", "left"))
    wh.replace(REPORTS, "star_reporting", wide.select(
        *fact.columns, "date", "subdivision_name", "country", "policy_type", *DIM_CUSTOMER_NAMES[1:]))
    return wh.read(REPORTS, "star_reporting")


# Column of a fact -> the dimension and column that must hold its value.
FACT_REFERENCES = {
    "customer_sk": ("dim_customer", "customer_sk"),
    "geographic_id": ("dim_geography", "subdivision_id"),
    "policy_id": ("dim_policy", "policy_id"),
    "purchase_date": ("dim_date", "date_key"),
    "insurance_product": ("dim_insurance_products", "insurance_product_name"),
}


def orphan_fact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published facts whose customer, place, policy, date or product no dimension holds.

    A NULL refers to nothing and is no orphan."""
    wh = Warehouse.fresh(spark, "report")
    register_published(wh, source_dir)
    fact = wh.read(PROD, FACT_TABLE).withColumn("_sk", F.col("customer_sk")).select("_sk", *FACT_REFERENCES)
    for column, (table, key) in FACT_REFERENCES.items():
        members = wh.read(PROD, table).select(F.col(key).alias(column)).distinct().withColumn(f"_{table}", F.lit(True))
        fact = fact.join(members if table == "dim_customer" else broadcast_if_small(members), column, "left")
    missing = [F.when(F.col(column).isNotNull() & F.col(f"_{table}").isNull(),
                      F.struct(F.lit(table).alias("dimension"), F.col(column).cast("string").alias("missing_value")))
               for column, (table, _) in FACT_REFERENCES.items()]
    return fact.select(F.col("_sk").alias("customer_sk"), F.inline(F.array_compact(F.array(*missing))))


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

_STAGED_SQL = {"dim_customer": DIM_CUSTOMER_SQL, "dim_geography": DIM_GEOGRAPHY_SQL, "dim_policy": DIM_POLICY_SQL,
               "dim_insurance_products": DIM_INSURANCE_PRODUCTS_SQL, FACT_TABLE: FACT_TRANSACTIONS_SQL}

PUBLISHED_WIDTH_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS max_length, max(length({c})) AS longest, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS too_long FROM ({_STAGED_SQL[t]})"
    for t, widths in PUBLISHED_WIDTHS.items() for c, w in widths.items())

BOUNDED_DIMENSION_CODES_SQL = f"""
SELECT 'dim_policy' AS table_name, policy_id AS member_id, policy_type AS member_name FROM ({DIM_POLICY_SQL})
UNION ALL
SELECT 'dim_insurance_products', insurance_product_id, insurance_product_name FROM ({DIM_INSURANCE_PRODUCTS_SQL})
"""

STAR_REPORTING_TABLE_SQL = """
SELECT f.*, d.date, g.subdivision_name, g.country, p.policy_type, c.* EXCLUDE (customer_sk)
FROM prior_fact_transactions f
LEFT JOIN prior_dim_date d ON d.date_key = f.purchase_date
LEFT JOIN prior_dim_geography g ON g.subdivision_id = f.geographic_id
LEFT JOIN prior_dim_policy p ON p.policy_id = f.policy_id
LEFT JOIN prior_dim_customer c ON c.customer_sk = f.customer_sk
"""

ORPHAN_FACT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT customer_sk, '{t}' AS dimension, CAST({c} AS VARCHAR) AS missing_value FROM prior_fact_transactions f "
    f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {PRIOR_TABLES[t]} d WHERE d.{k} = f.{c})"
    for c, (t, k) in FACT_REFERENCES.items())
