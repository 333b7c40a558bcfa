"""Erasing personal data of customers who have not bought anything for years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sizing import broadcast_if_small
from tessera.plans.publish import PRIOR_TABLES, conform
from tessera.sources.filetables import FileTable
from tessera.sources.tables import new_run_root, read_source, temp_snapshot

RETENTION_YEARS = 5
PERSONAL = ("age", "gender", "marital_status", "education_level", "geographic_information", "occupation", "income_level",
            "preferred_language")


def expired_records(customers: DataFrame, years: int = RETENTION_YEARS) -> DataFrame:
    """Records of customers whose last purchase is over ``years`` before the newest of all, without personal data.

    A record without a customer id stands for itself.  Customers without any purchase date, and
    records that hold no personal data any more, are left alone."""
    newest = customers.agg(F.max("last_purchase_date")).first()[0]
    limit = F.add_months(F.lit(newest).cast("date"), -12 * years)
    gone = (customers.where("source_customer_id IS NOT NULL").groupBy(F.col("source_customer_id").alias("_id"))
            .agg(F.max("last_purchase_date").alias("_last")).where(F.col("_last") < limit).select("_id"))
    # Dates that the scan can skip files by; a customer's undated records go with the dated ones.
    old = customers.where((F.col("last_purchase_date") < limit) | F.col("last_purchase_date").isNull())
    known = old.join(broadcast_if_small(gone), F.col("source_customer_id") == F.col("_id"), "left_semi")
    unknown = old.where("source_customer_id IS NULL AND last_purchase_date IS NOT NULL")
    return known.unionByName(unknown).where(F.coalesce(*[F.col(c).cast("string") for c in PERSONAL]).isNotNull()).withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in customers.schema.fields if f.name in PERSONAL})


def expired_customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published customers after erasure, for which only the files with old records are rewritten."""
    root = new_run_root(spark, "retention")
    table = FileTable(spark, f"{root}/customers", ("last_purchase_date",))
    table.create(conform(read_source(spark, source_dir, PRIOR_TABLES["dim_customer"]), "dim_customer"))
    table.upsert(temp_snapshot(expired_records(table.read()), "expired_records", f"{root}/expired"), "customer_sk")
    return table.read()


# --- the same result in SQL (DuckDB, input tables as views), used by the tests -----------

EXPIRED_CUSTOMER_ERASURE_SQL = f"""
WITH dated AS (
  SELECT *, CASE WHEN source_customer_id IS NULL THEN last_purchase_date
                 ELSE max(last_purchase_date) OVER (PARTITION BY source_customer_id) END AS last_seen,
    max(last_purchase_date) OVER () - INTERVAL {RETENTION_YEARS} YEAR AS least
  FROM prior_dim_customer)
SELECT * EXCLUDE (last_seen, least) REPLACE (
  {", ".join(f"CASE WHEN last_seen < least THEN NULL ELSE {c} END AS {c}" for c in PERSONAL)})
FROM dated
"""
