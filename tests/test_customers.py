"""Keys that survive reruns, attribute history, segment moves, scores and drift on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

from helpers import raw_rows
from pyspark.sql import functions as F

from tessera.operators.totals import running_totals
from tessera.plans import customers, drift, reports
from tessera.plans.star import build_dim_customer, build_staged
from tessera.schemas import RAW_COLUMNS
from tessera.sources.tables import Warehouse


def _staged(spark, rows):
    return build_staged(raw_rows(spark, rows))


def test_keys_stay_when_new_rows_arrive_and_on_a_second_run(spark):
    # Customer 7 is a placeholder that holds most rows, many without a date.
    rows = [{"customer_id": 7, "purchase_history": None, "age": i} for i in range(40)]
    rows += [{"customer_id": i % 5 or None, "purchase_history": f"01-{1 + i % 9:02d}-2021", "age": i} for i in range(60)]
    published = build_dim_customer(_staged(spark, rows[:70])).withColumn("customer_sk", F.col("customer_sk") * 3)
    staged = _staged(spark, rows + rows[:5])
    first = {r["customer_sk"]: r for r in customers.stable_keys(staged, published).collect()}
    assert sorted(first) == list(range(1, 106))
    assert len({r["stable_sk"] for r in first.values()}) == 105
    assert sum(not r["is_new"] for r in first.values()) == 70
    assert [r["stable_sk"] for _, r in sorted(first.items()) if r["is_new"]] == list(range(211, 246))

    new = staged.join(customers.stable_keys(staged, published).where("is_new"), "customer_sk")
    after = published.unionByName(build_dim_customer(new.withColumn("customer_sk", F.col("stable_sk"))))
    again = customers.stable_keys(staged, after).collect()
    assert not any(r["is_new"] for r in again)
    assert {r["customer_sk"]: r["stable_sk"] for r in again} == {k: r["stable_sk"] for k, r in first.items()}

    nothing = customers.stable_keys(staged, published.limit(0)).collect()
    assert all(r["is_new"] and r["stable_sk"] == r["customer_sk"] for r in nothing)


def test_state_that_returns_after_a_change_is_a_new_version(spark):
    def row(day, segment, **more):
        return {"customer_id": 1, "purchase_history": f"03-{day:02d}-2022", "segmentation_group": segment, **more}

    staged = _staged(spark, [row(1, "A"), row(3, "A"), row(5, "B"), row(9, None), row(9, None, income_level=1), row(11, "A"),
                             {"customer_id": None}, {"customer_id": 2, "purchase_history": "never"}])
    found = sorted((r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"], r["segmentation_group"])
                   for r in customers.build_history(staged).collect())
    assert found == [(1, 4, False, "A"), (5, 8, False, "B"), (9, 10, False, None), (11, None, True, "A")]
    moves = {(r["from_segment"], r["to_segment"]): (r["moves"], r["customers"], r["share"])
             for r in customers.build_transitions(staged).collect()}
    assert moves == {("A", "A"): (1, 1, 0.5), ("A", "B"): (1, 1, 0.5), ("B", None): (1, 1, 1.0), (None, "A"): (1, 1, 1.0)}


def aggregates(df):
    """Names of the plan's aggregates; a SortAggregate sorts whole rows in memory first."""
    return set(re.findall(r"\w+Aggregate", df._jdf.queryExecution().executedPlan().toString()))


def test_history_groups_digests_not_rows(spark):
    staged = build_staged(raw_rows(spark, [{"purchase_history": "03-01-2022"}, {"purchase_history": "03-02-2022"}]))
    assert aggregates(customers.build_history(staged)) == {"HashAggregate"}


def test_latest_record_groups_keys_not_rows(spark, scratch):
    days = [(1, "03-01-2022", 20), (1, "03-09-2022", 30), (1, "03-09-2022", 31), (1, None, 99), (2, None, 40), (2, None, 41),
            (None, "03-09-2022", 50)]
    raw_rows(spark, [{"customer_id": i, "purchase_history": day, "age": age} for i, day, age in days]).write.parquet(
        f"{scratch}/segmentation_raw.parquet")
    latest = reports.customer_latest_record(spark, scratch)
    assert {(r["source_customer_id"], r["age"]) for r in latest.collect()} == {(1, 31), (2, 41)}
    assert aggregates(latest) == {"HashAggregate"}


def test_scores_count_smaller_values(spark):
    rows = [{"customer_id": i, "purchase_history": "01-01-2022", "premium_amount": None if i == 0 else 10 * (i // 2)} for i in range(10)]
    rows += [{"customer_id": 9, "purchase_history": "05-01-2022", "premium_amount": 1}] * 3
    found = {r["source_customer_id"]: r for r in customers.build_scores(
        _staged(spark, rows).drop("customer_sk"), Warehouse.fresh(spark, "scores")).collect()}
    assert [found[i]["monetary_score"] for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert (found[9]["last_purchase_date"], found[9]["purchases"], found[9]["total_premium"]) == (dt.date(2022, 5, 1), 4, 43)
    assert (found[9]["recency_score"], found[9]["frequency_score"], found[3]["recency_score"]) == (5, 5, 1)


def test_running_totals_over_many_partitions(spark):
    rows = [(i, (i * 7919) % 31 - 15) for i in range(5000)]
    found = running_totals(spark.createDataFrame(rows, "k long, v long").repartition(7), [F.desc("k")], {"so_far": "v"}).collect()
    expected = dict(zip([k for k, _ in rows[::-1]], itertools.accumulate(v for _, v in rows[::-1]), strict=True))
    assert {r["k"]: r["so_far"] for r in found} == expected


def _plain_drift(old, new, number):
    missing = [sum(v is None for v in side) / len(side) if side else None for side in (old, new)]
    unseen = len({v for v in new if v is not None} - set(old))
    if number:
        old, new = ([v for v in side if v is not None] for side in (old, new))
    if not old or not new:
        return (*missing, unseen, None)
    values = {*old, *new}
    if number:
        apart = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in values)
    else:
        apart = sum(abs(old.count(x) / len(old) - new.count(x) / len(new)) for x in values) / 2
    return (*missing, unseen, apart)


def test_drift_equals_plain_python(spark):
    draw = random.Random(5)

    def rows(n, shift):
        return [{"age": draw.choice([None, *range(shift, shift + 30)]), "income_level": None, "premium_amount": draw.randrange(9),
                 "gender": draw.choice(["F", "M", " M", None]), "occupation": f"o{draw.randrange(shift + 5)}"} for _ in range(n)]

    old, new = raw_rows(spark, rows(80, 20)), raw_rows(spark, rows(50, 30))
    for a, b in ((old, new), (old, new.limit(0)), (old.limit(0), new.limit(0))):
        found = {r["column_name"]: tuple(r)[1:] for r in drift.drift_report(Warehouse.fresh(spark, "drift"), a, b).collect()}
        before, after = a.collect(), b.collect()
        assert set(found) == {c for c, _ in RAW_COLUMNS}
        for column, kind in RAW_COLUMNS:
            expected = _plain_drift([r[column] for r in before], [r[column] for r in after], kind.simpleString() == "bigint")
            assert [x if x is None else round(x, 12) for x in found[column]] == [x if x is None else round(x, 12) for x in expected], column
