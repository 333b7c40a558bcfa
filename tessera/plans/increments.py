"""Adding newly landed records to the published star without rebuilding it.

The published tables stay as they are.  Each run writes only its own rows, into a folder of its
own beside them, and its report last: readers take the published rows and those of all reported
runs, so a run counts with all its tables or not at all.  A run that was interrupted is repeated
under the same number and writes its rows anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import concat_key
from tessera.operators.checks import fits_widths, width_violations
from tessera.operators.keys import consecutive_keys
from tessera.plans.files import RAW_FILE_INGEST_SQL, landed_lines
from tessera.plans.loads import LOADED, RAW, load_new_files
from tessera.plans.publish import PROD, QUARANTINE, conform, register_published
from tessera.plans.star import (BROADCAST_ROW_LIMIT, COUNTRY, STAGED_KEYED_SQL, build_dim_customer, build_dim_date,
                                build_dim_insurance_products, build_dim_policy, build_fact, build_staged)
from tessera.schemas import DIM_CUSTOMER_WIDTHS, FACT_TABLE, PROD_TABLES, RAW_NAMES
from tessera.sources import landing
from tessera.sources.tables import Warehouse

ADDED = "added"
REPORT = "run_report"
PLACE_NUMBER = "try_cast(substring_index(subdivision_id, '-', -1) AS BIGINT)"


def published(wh: Warehouse, table: str, runs: int) -> DataFrame:
    """A production table with the rows that the reported ones of the first ``runs`` runs added."""
    base = conform(wh.read(PROD, table), table)
    if not runs:
        return base
    # One row per run.
    done = wh.spark.read.parquet(wh.folder(ADDED, REPORT)).where(F.col("run") < runs).select("run").distinct()
    added = wh.spark.read.parquet(wh.folder(ADDED, table)).join(F.broadcast(done), "run", "left_semi")
    return base.unionByName(conform(added, table))


def _missing_members(members: DataFrame, table: str, there: DataFrame) -> DataFrame:
    """Members whose key the dimension lacks; of several with one key, the first in code-point order."""
    key = PROD_TABLES[table][1]
    rows = conform(members, table)
    first = rows.groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("_m")).select("_m.*")
    known = there.select(F.col(key).alias("_known")).distinct()
    return first.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")


def _new_places(staged: DataFrame, geography: DataFrame) -> DataFrame:
    """The staged places that the dimension lacks, numbered by name after its highest number."""
    last = geography.agg(F.max(F.expr(PLACE_NUMBER))).first()[0] or 0
    names = staged.select(F.col("geographic_information").alias("subdivision_name")).where("subdivision_name IS NOT NULL").distinct()
    new = consecutive_keys(names.join(geography, "subdivision_name", "left_anti"), [F.col("subdivision_name")], "_n", split_ties=False)
    return new.select(concat_key(COUNTRY, F.col("_n") + last).alias("subdivision_id"), "subdivision_name", F.lit(COUNTRY).alias("country"))


def add_landed(wh: Warehouse, lines: DataFrame, run: int) -> DataFrame:
    """Add the records of the files in ``lines`` that no earlier run loaded; return rows added per table.

    ``run`` counts 0, 1, 2, ...  Every record is new: its key continues after the highest published
    one.  A place takes the lowest-numbered id of its exact name.  Customers too wide for their
    columns go to quarantine; their facts are published."""
    spark, added = wh.spark, {}

    def add(table: str, df: DataFrame, layer: str = ADDED) -> DataFrame:
        folder = f"{wh.folder(layer, table)}/run={run}"
        df.write.mode("overwrite").parquet(folder)
        added[table] = spark.read.parquet(folder)
        return added[table]

    load_new_files(wh, lines, run)
    raw = spark.read.parquet(f"{wh.folder(RAW, LOADED)}/run={run}").select(*RAW_NAMES)
    there = {t: published(wh, t, run) for t in PROD_TABLES}
    last = max(there[t].agg(F.max("customer_sk")).first()[0] or 0 for t in ("dim_customer", FACT_TABLE))
    staged = add("staged", build_staged(raw).withColumn("customer_sk", F.col("customer_sk") + last))

    customers = build_dim_customer(staged)
    add("dim_customer", conform(customers.where(fits_widths(DIM_CUSTOMER_WIDTHS)), "dim_customer"))
    add("width_violations", width_violations(customers, DIM_CUSTOMER_WIDTHS, "customer_sk"), QUARANTINE)
    for table, build in (("dim_policy", build_dim_policy), ("dim_date", build_dim_date),
                         ("dim_insurance_products", build_dim_insurance_products)):
        add(table, _missing_members(build(staged), table, there[table]))
    places = there["dim_geography"].unionByName(add("dim_geography", _new_places(staged, there["dim_geography"])))
    lowest = F.min(F.struct(F.expr(f"coalesce({PLACE_NUMBER}, {2 ** 63 - 1})"), "subdivision_id"))
    ids = places.groupBy("subdivision_name").agg(lowest.alias("_id")).select("subdivision_name", "_id.subdivision_id")
    add(FACT_TABLE, conform(build_fact(staged, ids, ids.count() <= BROADCAST_ROW_LIMIT), FACT_TABLE))

    report = spark.createDataFrame([(t, df.count()) for t, df in added.items()], "table_name string, rows_added bigint")
    report.coalesce(1).write.mode("overwrite").parquet(f"{wh.folder(ADDED, REPORT)}/run={run}")
    return report


def incremental_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published facts after the landing folder's current files are added to the star."""
    wh = Warehouse.fresh(spark, "increment")
    register_published(wh, source_dir)
    add_landed(wh, landing.current_versions(landed_lines(spark, source_dir)), 0)
    return published(wh, FACT_TABLE, 1)


# --- the same result in SQL (DuckDB, input tables as views), used by the tests -----------

INCREMENTAL_STAR_REFRESH_SQL = f"""
WITH s AS ({STAGED_KEYED_SQL.replace("FROM segmentation_raw", f"FROM ({RAW_FILE_INGEST_SQL})")}),
  g AS (SELECT subdivision_name AS place, subdivision_id AS id, CAST(split_part(subdivision_id, '-', 2) AS BIGINT) AS n
        FROM prior_dim_geography),
  ids AS (SELECT place, arg_min(id, n) AS id FROM g WHERE place IS NOT NULL GROUP BY 1
          UNION ALL
          SELECT place, 'IN-' || (row_number() OVER (ORDER BY place) + (SELECT coalesce(max(n), 0) FROM g))
          FROM (SELECT DISTINCT geographic_information AS place FROM s WHERE geographic_information IS NOT NULL) new
          WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.place = new.place))
SELECT * FROM prior_fact_transactions
UNION ALL BY NAME
SELECT customer_sk + greatest((SELECT coalesce(max(customer_sk), 0) FROM prior_dim_customer),
                              (SELECT coalesce(max(customer_sk), 0) FROM prior_fact_transactions)) AS customer_sk,
  id AS geographic_id, upper(substring(policy_type, 1, 1)) AS policy_id,
  CAST(strftime(purchase_history, '%Y%m%d') AS INTEGER) AS purchase_date,
  insurance_products_owned AS insurance_product, coverage_amount, premium_amount
FROM s JOIN ids ON place = geographic_information
WHERE policy_type IS NOT NULL AND purchase_history IS NOT NULL
"""
