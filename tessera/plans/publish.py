"""Publishing the stage layer to production by key-based upsert, and its audits.

Production tables are catalog tables.  The previously published tables are registered in
place (no copy); each upsert writes a complete new version, and the whole star is switched to
its new versions in one step.  Customer rows whose text does
not fit the published widths are kept out and stored in a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.checks import differing_rows, fits_widths, key_profile, width_violations
from tessera.operators.merge import change_summary, check_source_keys, merge_upsert
from tessera.plans.star import (BROADCAST_ROW_LIMIT, DIM_CUSTOMER_SQL, DIM_DATE_SQL,
                                DIM_GEOGRAPHY_SQL, DIM_INSURANCE_PRODUCTS_SQL, DIM_POLICY_SQL,
                                FACT_TRANSACTIONS_SQL, STAGE, STAGED_KEYED_SQL,
                                build_dim_customer,
                                build_dim_date, build_dim_geography,
                                build_dim_insurance_products, build_dim_policy, build_fact,
                                raw_table, staged_rows, write_staged, write_star)
from tessera.schemas import DIM_CUSTOMER_WIDTHS, DIMENSIONS, FACT_TABLE, PROD_TABLES
from tessera.sources.tables import Warehouse

PROD = "prod"
QUARANTINE = "quarantine"
REPORTS = "reports"

# Input table holding the previously published version of each production table.
PRIOR_TABLES: dict[str, str] = {
    "dim_customer": "prior_dim_customer",
    "dim_date": "prior_dim_date",
    "dim_geography": "prior_dim_geography",
    "dim_insurance_products": "prior_dim_insurance_products",
    "dim_policy": "prior_dim_policy",
    FACT_TABLE: "prior_fact_transactions",
}


def register_published(wh: Warehouse, source_dir: str, tables: list[str] | None = None,
                       layer: str = PROD) -> None:
    """Register the previously published tables as the production layer, in place."""
    for t in tables or list(PRIOR_TABLES):
        wh.point(layer, t, f"{source_dir.rstrip('/')}/{PRIOR_TABLES[t]}.parquet")


def init_published(wh: Warehouse, layer: str = PROD) -> None:
    """Create any missing production table as an empty table, for a first publish."""
    for t, (schema, _, _) in PROD_TABLES.items():
        if not wh.exists(layer, t):
            wh.replace(layer, t, wh.spark.createDataFrame([], schema))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of a production table, in its order and types."""
    schema = PROD_TABLES[table][0]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def customer_source(wh: Warehouse, stage_layer: str = STAGE) -> DataFrame:
    """Staged customer rows that fit the published widths; the rest go to quarantine."""
    dim = wh.read(stage_layer, "dim_customer")
    wh.replace(QUARANTINE, "width_violations",
               width_violations(dim, DIM_CUSTOMER_WIDTHS, "customer_sk"))
    return dim.where(fits_widths(DIM_CUSTOMER_WIDTHS))


def write_published(wh: Warehouse, table: str, source: DataFrame, layer: str = PROD,
                    null_safe: bool = True, check: bool = True) -> str:
    """Upsert ``source`` into ``layer.table`` by its key, as a version that readers don't see yet."""
    _, key, cluster = PROD_TABLES[table]
    target = conform(wh.read(layer, table), table)
    merged = merge_upsert(target, conform(source, table), key, null_safe=null_safe, check=check)
    return wh.write(layer, table, merged, cluster_by=cluster or None, key=key if cluster else None)


def publish_table(wh: Warehouse, table: str, source: DataFrame, layer: str = PROD,
                  null_safe: bool = True, check: bool = True) -> None:
    """Upsert ``source`` into ``layer.table`` by its key and switch to the new version."""
    wh.point(layer, table, write_published(wh, table, source, layer, null_safe, check))


def key_uniqueness(wh: Warehouse, stage_layer: str = STAGE) -> DataFrame:
    """NULL and repeated upsert keys of every staged star table, one row per table."""
    parts = []
    for t in DIMENSIONS + [FACT_TABLE]:
        key = PROD_TABLES[t][1]
        parts.append(key_profile(wh.read(stage_layer, t), key).select(
            F.lit(t).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
            "null_keys", "repeated_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_all(wh: Warehouse, stage_layer: str = STAGE, layer: str = PROD) -> dict[str, int]:
    """Check keys, quarantine over-wide customers and publish the whole star in one step.

    All six new versions are written before readers are switched to them together, so a failure or
    a lost driver at any point leaves the old star.  Every upsert's key conflicts are checked before
    anything is written.  The key report proves most sources free of conflicts (no
    repeated key and at most one NULL key); only the others are checked against the target.
    """
    wh.replace(REPORTS, "key_uniqueness", key_uniqueness(wh, stage_layer))
    report = {r.table_name: r for r in wh.read(REPORTS, "key_uniqueness").collect()}
    sources = {t: customer_source(wh, stage_layer) if t == "dim_customer"
               else wh.read(stage_layer, t) for t in DIMENSIONS + [FACT_TABLE]}
    for t, src in sources.items():
        r = report[t]
        if r.repeated_keys == 0 and r.null_keys <= 1:
            continue
        key = PROD_TABLES[t][1]
        check_source_keys(conform(wh.read(layer, t), t), conform(src, t), key, null_safe=True)
    wh.switch(layer, {t: write_published(wh, t, src, layer, check=False) for t, src in sources.items()})
    return {t: df.count() for t, df in wh.read_together(layer, list(sources)).items()}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# --- jobs ----------------------------------------------------------------------------------

def _merge_job(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "publish")
    raw = raw_table(spark, source_dir)
    if table in ("dim_customer", FACT_TABLE):
        staged = write_staged(wh, raw)
    else:
        staged = staged_rows(raw)
    if table == "dim_customer":
        wh.replace(STAGE, table, build_dim_customer(staged))
        source = customer_source(wh)
    elif table == FACT_TABLE:
        wh.replace(STAGE, "dim_geography", build_dim_geography(staged))
        geo = wh.read(STAGE, "dim_geography")
        wh.replace(STAGE, table, build_fact(staged, geo, geo.count() <= BROADCAST_ROW_LIMIT))
        source = wh.read(STAGE, table)
    else:
        build = {"dim_date": build_dim_date, "dim_geography": build_dim_geography,
                 "dim_insurance_products": build_dim_insurance_products,
                 "dim_policy": build_dim_policy}[table]
        wh.replace(STAGE, table, build(staged))
        source = wh.read(STAGE, table)
    register_published(wh, source_dir, [table])
    publish_table(wh, table, source)
    return wh.read(PROD, table)


def merge_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged customer dimension (rows that fit the widths) by customer_sk."""
    return _merge_job(spark, source_dir, "dim_customer")


def merge_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged date dimension by date_key."""
    return _merge_job(spark, source_dir, "dim_date")


def merge_dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged place dimension by subdivision_id."""
    return _merge_job(spark, source_dir, "dim_geography")


def merge_dim_insurance_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged product dimension by insurance_product_id."""
    return _merge_job(spark, source_dir, "dim_insurance_products")


def merge_dim_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged policy dimension by policy_id."""
    return _merge_job(spark, source_dir, "dim_policy")


def merge_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged fact by customer_sk; stale prior facts stay."""
    return _merge_job(spark, source_dir, FACT_TABLE)


def merge_upsert_plain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the staged policy dimension with plain ``=``: NULL keys never match, so the
    NULL member is inserted again on every run."""
    target = conform(spark.read.parquet(f"{source_dir.rstrip('/')}/prior_dim_policy.parquet"),
                     "dim_policy")
    source = conform(build_dim_policy(staged_rows(raw_table(spark, source_dir))), "dim_policy")
    return merge_upsert(target, source, "policy_id", null_safe=False)


def publish_prod(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the stage layer, then publish the five dimensions and the fact."""
    wh = Warehouse.fresh(spark, "publish")
    write_star(wh, raw_table(spark, source_dir))
    register_published(wh, source_dir)
    return _counts_frame(spark, publish_all(wh))


def published_differences(one: dict[str, DataFrame], other: dict[str, DataFrame]) -> DataFrame:
    """(table_name, differing_rows) for two states of the production tables."""
    parts = [differing_rows(conform(df, t), conform(other[t], t)).select(F.lit(t).alias("table_name"), "differing_rows")
             for t, df in one.items()]
    return reduce(DataFrame.unionByName, parts)


def publish_idempotence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one stage layer twice in a row: sizes after each publish and rows that differ (none should)."""
    wh = Warehouse.fresh(spark, "publish")
    write_star(wh, raw_table(spark, source_dir))
    register_published(wh, source_dir)
    first = publish_all(wh)
    after_first = wh.read_together(PROD, list(first))
    second = publish_all(wh)
    sizes = spark.createDataFrame([(t, first[t], second[t]) for t in first],
                                  "table_name string, rows_after_first bigint, rows_after_second bigint")
    return sizes.join(published_differences(after_first, wh.read_together(PROD, list(second))), "table_name")


def change_summary_all(wh: Warehouse, stage_layer: str = STAGE, layer: str = PROD
                       ) -> DataFrame:
    """Inserted, updated, unchanged and kept rows per production table for a publish of
    the stage layer (same sources, keys and width exclusions as :func:`publish_all`)."""
    parts = []
    for t in DIMENSIONS + [FACT_TABLE]:
        key = PROD_TABLES[t][1]
        src = wh.read(stage_layer, t)
        if t == "dim_customer":
            src = src.where(fits_widths(DIM_CUSTOMER_WIDTHS))
        parts.append(change_summary(conform(wh.read(layer, t), t), conform(src, t), key)
                     .select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows inserted, updated, unchanged and kept per production table by a publish."""
    wh = Warehouse.fresh(spark, "publish")
    write_star(wh, raw_table(spark, source_dir))
    register_published(wh, source_dir)
    return change_summary_all(wh)


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated keys of each staged star table."""
    wh = Warehouse.fresh(spark, "publish")
    write_star(wh, raw_table(spark, source_dir))
    return key_uniqueness(wh)


def width_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged customer value longer than its published width, stored in quarantine.

    The customer dimension is a projection of the stored staged table, so it is derived
    on the fly rather than written first."""
    wh = Warehouse.fresh(spark, "publish")
    dim = build_dim_customer(write_staged(wh, raw_table(spark, source_dir)))
    wh.replace(QUARANTINE, "width_violations",
               width_violations(dim, DIM_CUSTOMER_WIDTHS, "customer_sk"))
    return wh.read(QUARANTINE, "width_violations")


def stale_fact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published facts whose key gets no fact in this run (an upsert would keep them)."""
    wh = Warehouse.fresh(spark, "publish")
    staged = write_staged(wh, raw_table(spark, source_dir))
    wh.replace(STAGE, "dim_geography", build_dim_geography(staged))
    geo = wh.read(STAGE, "dim_geography")
    wh.replace(STAGE, FACT_TABLE, build_fact(staged, geo, geo.count() <= BROADCAST_ROW_LIMIT))
    prior = conform(spark.read.parquet(
        f"{source_dir.rstrip('/')}/{PRIOR_TABLES[FACT_TABLE]}.parquet"), FACT_TABLE)
    new_keys = wh.read(STAGE, FACT_TABLE).select("customer_sk")
    return prior.join(new_keys, "customer_sk", "left_anti")


def key_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose staged record now differs (source id or date) from the published one."""
    wh = Warehouse.fresh(spark, "publish")
    staged = write_staged(wh, raw_table(spark, source_dir)).select(
        "customer_sk", F.col("source_customer_id").alias("new_source_customer_id"),
        F.col("purchase_history").alias("new_last_purchase_date"))
    prior = spark.read.parquet(
        f"{source_dir.rstrip('/')}/{PRIOR_TABLES['dim_customer']}.parquet").select(
        "customer_sk", F.col("source_customer_id").alias("prior_source_customer_id"),
        F.col("last_purchase_date").alias("prior_last_purchase_date"))
    both = prior.join(staged, "customer_sk", "inner")
    differs = ~(F.col("prior_source_customer_id").eqNullSafe(F.col("new_source_customer_id"))
                & F.col("prior_last_purchase_date").eqNullSafe(F.col("new_last_purchase_date")))
    return both.where(differs).select("customer_sk", "prior_source_customer_id",
                                      "new_source_customer_id", "prior_last_purchase_date",
                                      "new_last_purchase_date")


# --- the same results in SQL (DuckDB, input tables as views), used by the tests ----------

FITTING_DIM_CUSTOMER_SQL = f"""
SELECT * FROM ({DIM_CUSTOMER_SQL}) WHERE """ + " AND ".join(
    f"({c} IS NULL OR length({c}) <= {w})" for c, w in DIM_CUSTOMER_WIDTHS.items())


def _merge_sql(source_sql: str, target: str, key: str) -> str:
    """Null-safe upsert: every source row plus the target rows whose key no source row has."""
    return f"""
SELECT * FROM ({source_sql})
UNION ALL
SELECT t.* FROM {target} t
WHERE NOT EXISTS (SELECT 1 FROM ({source_sql}) s WHERE s.{key} IS NOT DISTINCT FROM t.{key})
"""


MERGE_DIM_CUSTOMER_SQL = _merge_sql(FITTING_DIM_CUSTOMER_SQL, "prior_dim_customer", "customer_sk")
MERGE_DIM_DATE_SQL = _merge_sql(DIM_DATE_SQL, "prior_dim_date", "date_key")
MERGE_DIM_GEOGRAPHY_SQL = _merge_sql(DIM_GEOGRAPHY_SQL, "prior_dim_geography", "subdivision_id")
MERGE_DIM_INSURANCE_PRODUCTS_SQL = _merge_sql(DIM_INSURANCE_PRODUCTS_SQL,
                                              "prior_dim_insurance_products",
                                              "insurance_product_id")
MERGE_DIM_POLICY_SQL = _merge_sql(DIM_POLICY_SQL, "prior_dim_policy", "policy_id")
MERGE_FACT_TRANSACTIONS_SQL = _merge_sql(FACT_TRANSACTIONS_SQL, "prior_fact_transactions",
                                         "customer_sk")

MERGE_UPSERT_PLAIN_SQL = f"""
SELECT * FROM ({DIM_POLICY_SQL})
UNION ALL
SELECT t.* FROM prior_dim_policy t
WHERE t.policy_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({DIM_POLICY_SQL}) s WHERE s.policy_id = t.policy_id)
"""

STALE_FACT_AUDIT_SQL = f"""
SELECT p.* FROM prior_fact_transactions p
WHERE NOT EXISTS (SELECT 1 FROM ({FACT_TRANSACTIONS_SQL}) f WHERE f.customer_sk = p.customer_sk)
"""

KEY_DRIFT_REPORT_SQL = f"""
SELECT p.customer_sk, p.source_customer_id AS prior_source_customer_id,
  s.source_customer_id AS new_source_customer_id,
  p.last_purchase_date AS prior_last_purchase_date,
  s.purchase_history AS new_last_purchase_date
FROM prior_dim_customer p JOIN ({STAGED_KEYED_SQL}) s ON p.customer_sk = s.customer_sk
WHERE p.source_customer_id IS DISTINCT FROM s.source_customer_id
   OR p.last_purchase_date IS DISTINCT FROM s.purchase_history
"""

WIDTH_VIOLATIONS_SQL = f"""
SELECT customer_sk, column_name, value, CAST(length(value) AS INTEGER) AS value_length,
  CAST(max_length AS INTEGER) AS max_length
FROM ({DIM_CUSTOMER_SQL}) d,
  (VALUES {", ".join(f"('{c}', {w})" for c, w in DIM_CUSTOMER_WIDTHS.items())}) w(column_name, max_length),
  LATERAL (SELECT CASE column_name {" ".join(f"WHEN '{c}' THEN d.{c}" for c in DIM_CUSTOMER_WIDTHS)} END AS value)
WHERE length(value) > max_length
"""

_PUBLISHED_SQL = (
    ("dim_customer", MERGE_DIM_CUSTOMER_SQL), ("dim_date", MERGE_DIM_DATE_SQL), ("dim_geography", MERGE_DIM_GEOGRAPHY_SQL),
    ("dim_insurance_products", MERGE_DIM_INSURANCE_PRODUCTS_SQL), ("dim_policy", MERGE_DIM_POLICY_SQL),
    (FACT_TABLE, MERGE_FACT_TRANSACTIONS_SQL))

PUBLISH_IDEMPOTENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_after_first, count(*) AS rows_after_second, 0 AS differing_rows "
    f"FROM ({sql})" for name, sql in _PUBLISHED_SQL)

PUBLISH_PROD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _PUBLISHED_SQL)

KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{key}' AS key_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys
FROM (SELECT {key} AS k, count(*) AS n FROM ({sql}) GROUP BY 1)"""
    for name, key, sql in (
        ("dim_customer", "customer_sk", DIM_CUSTOMER_SQL), ("dim_date", "date_key", DIM_DATE_SQL),
        ("dim_geography", "subdivision_id", DIM_GEOGRAPHY_SQL),
        ("dim_insurance_products", "insurance_product_id", DIM_INSURANCE_PRODUCTS_SQL),
        ("dim_policy", "policy_id", DIM_POLICY_SQL),
        (FACT_TABLE, "customer_sk", FACT_TRANSACTIONS_SQL)))


def _change_summary_sql(name: str, source_sql: str, target: str) -> str:
    schema, key, _ = PROD_TABLES[name]
    cols = [f.name for f in schema.fields]
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in cols)
    return f"""SELECT '{name}' AS table_name,
  count(*) FILTER (WHERE s_in AND t_in IS NULL) AS inserted,
  count(*) FILTER (WHERE s_in AND t_in AND NOT ({same})) AS updated,
  count(*) FILTER (WHERE s_in AND t_in AND ({same})) AS unchanged,
  count(*) FILTER (WHERE t_in AND s_in IS NULL) AS kept
FROM (SELECT *, true AS s_in FROM ({source_sql})) s
FULL OUTER JOIN (SELECT *, true AS t_in FROM {target}) t
  ON s.{key} IS NOT DISTINCT FROM t.{key}"""


PUBLISH_CHANGE_SUMMARY_SQL = "\nUNION ALL\n".join(
    _change_summary_sql(name, sql, PRIOR_TABLES[name]) for name, sql in (
        ("dim_customer", FITTING_DIM_CUSTOMER_SQL), ("dim_date", DIM_DATE_SQL),
        ("dim_geography", DIM_GEOGRAPHY_SQL),
        ("dim_insurance_products", DIM_INSURANCE_PRODUCTS_SQL),
        ("dim_policy", DIM_POLICY_SQL), (FACT_TABLE, FACT_TRANSACTIONS_SQL)))
