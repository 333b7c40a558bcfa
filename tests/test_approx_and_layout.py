"""Approximate statistics stay within their stated error; clustered files are sorted."""

from __future__ import annotations

import glob
import os

import duckdb
import pyarrow.parquet as pq

from tessera.plans import files, profiling, reports
from tessera.schemas import RAW_NAMES
from tessera.sources.tables import clustered, interleaved


def _raw_view(data_dir):
    con = duckdb.connect()
    path = os.path.join(data_dir, "sf0.01", "segmentation_raw.parquet")
    con.execute(f"CREATE VIEW r AS SELECT * FROM '{path}'")
    return con, os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_five_percent(spark, data_dir):
    con, sf = _raw_view(data_dir)
    got = {r.column_name: r.distinct_estimate
           for r in profiling.approx_distinct_by_column(spark, sf).collect()}
    for c in RAW_NAMES:
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM r").fetchone()[0]
        assert abs(got[c] - exact) <= 0.05 * exact, c
    per_place = {r.geographic_information: r.customers_estimate
                 for r in reports.approx_distinct_customers_by_place(spark, sf).collect()}
    for place, exact in con.execute(
            "SELECT geographic_information, count(DISTINCT customer_id) FROM r GROUP BY 1").fetchall():
        assert abs(per_place[place] - exact) <= 0.05 * exact, place


def _rank_ok(values, v, p):
    """v is a value of the column whose rank lies within 0.01 * n of p * n."""
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = p * n
    return v in values and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_quantiles_within_rank_error(spark, data_dir):
    con, sf = _raw_view(data_dir)
    for r in profiling.approx_numeric_quantiles(spark, sf).collect():
        vals = [x for (x,) in con.execute(
            f"SELECT {r.column_name}::DOUBLE FROM r WHERE {r.column_name} IS NOT NULL").fetchall()]
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, p), (r.column_name, p)
    for r in reports.approx_premium_percentiles_by_policy(spark, sf).collect():
        cond = "policy_type IS NULL" if r.policy_type is None else f"policy_type = '{r.policy_type}'"
        vals = [x for (x,) in con.execute(
            f"SELECT premium_amount::DOUBLE FROM r WHERE premium_amount IS NOT NULL AND {cond}"
        ).fetchall()]
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, p), (r.policy_type, p)


def test_clustered_files_are_sorted(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    df = files.clustered_dim_customer_write(spark, sf)
    assert df.count() == spark.read.parquet(f"{sf}/prior_dim_customer.parquet").count()
    location = df.inputFiles()
    assert location
    folder = os.path.dirname(location[0].replace("file:", ""))
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        t = pq.read_table(f, columns=["segmentation_group", "insurance_products_owned"])
        keys = [((a is None, a), (b is None, b)) for a, b in
                zip(t.column(0).to_pylist(), t.column(1).to_pylist())]
        assert keys == sorted(keys)


def test_interleaved_files_are_skipped_by_either_column(spark, scratch):
    rows = [(f"s{i % 20:02}" if i % 50 else None, (i * 7919) % 1000, i) for i in range(20_000)]
    df = spark.createDataFrame(rows, "segment string, amount long, id long")

    def files_read(layout, column, value):
        folder = os.path.join(scratch, layout.__name__)
        if not os.path.isdir(folder):
            layout(df, ["segment", "amount"], "id", 16).write.parquet(folder)
            assert sorted(map(tuple, spark.read.parquet(folder).collect()), key=repr) == sorted(rows, key=repr)
        found = 0
        for file in glob.glob(os.path.join(folder, "*.parquet")):
            values = [v for v in pq.read_table(file, columns=[column])[column].to_pylist() if v is not None]
            found += bool(values) and min(values) <= value <= max(values)
        return found

    assert files_read(clustered, "amount", 500) >= 15
    assert files_read(interleaved, "amount", 500) <= 6
    assert files_read(interleaved, "segment", "s07") <= 6
    assert interleaved(df.limit(0), ["segment", "amount"]).count() == 0
