"""Jobs against the same results stated in SQL (DuckDB over the input tables), as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from tessera.plans import cleaning, customers, drift, files, governance, increments, loads, profiling, publish, reports, retention, star, streams

TABLES = ["segmentation_raw", "landed_files", "landed_lines", "prior_dim_customer",
          "prior_dim_date", "prior_dim_geography", "prior_dim_insurance_products",
          "prior_dim_policy", "prior_fact_transactions"]

CASES = [
    (star.premium_by_place_policy, star.PREMIUM_BY_PLACE_POLICY_SQL),
    (star.stage_customers, star.STAGED_KEYED_SQL),
    (star.parse_purchase_dates, star.PARSE_PURCHASE_DATES_SQL),
    (star.dim_geography, star.DIM_GEOGRAPHY_SQL),
    (star.dim_policy, star.DIM_POLICY_SQL),
    (star.dim_insurance_products, star.DIM_INSURANCE_PRODUCTS_SQL),
    (star.dim_date, star.DIM_DATE_SQL),
    (star.fact_transactions, star.FACT_TRANSACTIONS_SQL),
    (star.rejected_fact_rows, star.REJECTED_FACT_ROWS_SQL),
    (profiling.profile_missing, profiling.PROFILE_MISSING_SQL),
    (profiling.profile_numeric, profiling.PROFILE_NUMERIC_SQL),
    (profiling.profile_value_counts, profiling.PROFILE_VALUE_COUNTS_SQL),
    (profiling.hot_customer_ids, profiling.HOT_CUSTOMER_IDS_SQL),
    (reports.customer_latest_record, reports.CUSTOMER_LATEST_RECORD_SQL),
    (reports.first_purchase_cohorts, reports.FIRST_PURCHASE_COHORTS_SQL),
    (reports.segment_profile, reports.SEGMENT_PROFILE_SQL),
    (reports.channel_preference_by_segment, reports.CHANNEL_PREFERENCE_BY_SEGMENT_SQL),
    (reports.top_places_by_premium, reports.TOP_PLACES_BY_PREMIUM_SQL),
    (reports.value_anomalies, reports.VALUE_ANOMALIES_SQL),
    (reports.raw_duplicate_rows, reports.RAW_DUPLICATE_ROWS_SQL),
    (reports.date_format_audit, reports.DATE_FORMAT_AUDIT_SQL),
    (reports.place_name_variants, reports.PLACE_NAME_VARIANTS_SQL),
    (publish.merge_dim_customer, publish.MERGE_DIM_CUSTOMER_SQL),
    (publish.merge_dim_policy, publish.MERGE_DIM_POLICY_SQL),
    (publish.merge_fact_transactions, publish.MERGE_FACT_TRANSACTIONS_SQL),
    (publish.merge_upsert_plain, publish.MERGE_UPSERT_PLAIN_SQL),
    (publish.stale_fact_audit, publish.STALE_FACT_AUDIT_SQL),
    (publish.key_drift_report, publish.KEY_DRIFT_REPORT_SQL),
    (publish.width_violations_job, publish.WIDTH_VIOLATIONS_SQL),
    (files.raw_file_ingest, files.RAW_FILE_INGEST_SQL),
    (files.raw_load_report, files.RAW_LOAD_REPORT_SQL),
    (files.rejected_csv_lines, files.REJECTED_CSV_LINES_SQL),
    (streams.notification_dedup, streams.NOTIFICATION_DEDUP_SQL),
    (streams.raw_stream_ingest, streams.RAW_STREAM_INGEST_SQL),
    (streams.stream_load_history, streams.STREAM_LOAD_HISTORY_SQL),
    (files.land_raw_csv, files.LAND_RAW_CSV_SQL),
    (files.export_table_roundtrip, files.EXPORT_TABLE_ROUNDTRIP_SQL),
    (files.table_write_modes, files.TABLE_WRITE_MODES_SQL),
    (files.export_prod_layer, files.EXPORT_PROD_LAYER_SQL),
    (star.build_star_schema, star.BUILD_STAR_SCHEMA_SQL),
    (publish.publish_prod, publish.PUBLISH_PROD_SQL),
    (profiling.data_quality_report, profiling.DATA_QUALITY_REPORT_SQL),
    (profiling.column_types, profiling.COLUMN_TYPES_SQL),
    (profiling.row_count, profiling.ROW_COUNT_SQL),
    (profiling.filter_missing, profiling.FILTER_MISSING_SQL),
    (star.dim_customer, star.DIM_CUSTOMER_SQL),
    (reports.monthly_premium_by_product, reports.MONTHLY_PREMIUM_BY_PRODUCT_SQL),
    (reports.customer_purchase_summary, reports.CUSTOMER_PURCHASE_SUMMARY_SQL),
    (reports.premium_rate_by_policy, reports.PREMIUM_RATE_BY_POLICY_SQL),
    (reports.age_band_by_segment, reports.AGE_BAND_BY_SEGMENT_SQL),
    (publish.merge_dim_date, publish.MERGE_DIM_DATE_SQL),
    (publish.merge_dim_geography, publish.MERGE_DIM_GEOGRAPHY_SQL),
    (publish.merge_dim_insurance_products, publish.MERGE_DIM_INSURANCE_PRODUCTS_SQL),
    (publish.publish_change_summary, publish.PUBLISH_CHANGE_SUMMARY_SQL),
    (publish.key_uniqueness_check, publish.KEY_UNIQUENESS_CHECK_SQL),
    (files.raw_file_ingest_strict, files.RAW_FILE_INGEST_STRICT_SQL),
    (files.clustered_dim_customer_write, files.CLUSTERED_DIM_CUSTOMER_WRITE_SQL),
    (streams.raw_table_union, streams.RAW_TABLE_UNION_SQL),
    (streams.stream_premium_by_place, streams.STREAM_PREMIUM_BY_PLACE_SQL),
    (streams.landing_hourly_arrivals, streams.LANDING_HOURLY_ARRIVALS_SQL),
    (reports.product_cross_sell, reports.PRODUCT_CROSS_SELL_SQL),
    (governance.published_width_report, governance.PUBLISHED_WIDTH_REPORT_SQL),
    (governance.bounded_dimension_codes, governance.BOUNDED_DIMENSION_CODES_SQL),
    (governance.star_reporting_table, governance.STAR_REPORTING_TABLE_SQL),
    (governance.orphan_fact_report, governance.ORPHAN_FACT_REPORT_SQL),
    (loads.landing_reconciliation, loads.LANDING_RECONCILIATION_SQL),
    (loads.table_read_formats, loads.TABLE_READ_FORMATS_SQL),
    (publish.publish_idempotence, publish.PUBLISH_IDEMPOTENCE_SQL),
    (customers.stable_customer_keys, customers.STABLE_CUSTOMER_KEYS_SQL),
    (customers.customer_history, customers.CUSTOMER_HISTORY_SQL),
    (customers.segment_transitions, customers.SEGMENT_TRANSITIONS_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (drift.landing_drift_report, drift.LANDING_DRIFT_REPORT_SQL),
    (cleaning.conform_text_values, cleaning.CONFORM_TEXT_VALUES_SQL),
    (increments.incremental_star_refresh, increments.INCREMENTAL_STAR_REFRESH_SQL),
    (streams.rewritten_file_reload, streams.REWRITTEN_FILE_RELOAD_SQL),
    (retention.expired_customer_erasure, retention.EXPIRED_CUSTOMER_ERASURE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, source, job, sql):
    path, con = source
    df = job(spark, path)
    cols = df.columns
    mine = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    ref = Counter(tuple(_norm(r[names.index(c)]) for c in cols) for r in rel.fetchall())
    assert mine == ref
