"""Physical plans: no Python evaluation, staged rows never gathered in one partition."""

from __future__ import annotations

import contextlib
import io
import os

from tessera.operators.keys import range_tagged
from tessera.plans import profiling, reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_rows_are_range_partitioned(spark, data_dir):
    raw = star.raw_table(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(range_tagged(star.staged_rows(raw), star.stage_order(), 8))
    assert "rangepartitioning" in plan.lower()
    assert "SinglePartition" not in plan


def test_jobs_stay_on_the_jvm(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    for df in (star.premium_by_place_policy(spark, sf), profiling.profile_missing(spark, sf),
               reports.customer_latest_record(spark, sf), star.fact_transactions(spark, sf),
               profiling.data_quality_report(spark, sf)):
        plan = _plan(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_flagship_prunes_and_pushes_down(spark, data_dir):
    df = star.premium_by_place_policy(spark, os.path.join(data_dir, "sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "PushedFilters: [IsNotNull(geographic_information), IsNotNull(policy_type)]" in plan
    assert "ReadSchema: struct<geographic_information:string,purchase_history:string," \
           "premium_amount:bigint,policy_type:string>" in plan
