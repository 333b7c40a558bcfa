"""Staging, dimensions and facts on hand-made rows, and known published dimensions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.plans import star
from tessera.plans.publish import PROD, init_published, publish_all
from tessera.sources.tables import Warehouse

from helpers import raw_rows

# One load: (row, customer_id, purchase_history, place, policy, product, premium).
ONE_LOAD = [
    ("a", 10, "01-05-2020", "Goa", "Group", "policy1", 100),
    ("b", 20, "01/05/2020", "Assam", "Family", "policy2", 200),
    ("c", 10, "3/7/2021", "Goa", "business", "policy1", 300),
    ("d", 30, "02-30-2020", "Bihar", "Group", "policy3", 400),
    ("e", 40, "12-31-2019", None, "Individual", "policy2", 500),
    ("f", 20, "01-05-2020", "Assam", "Family", "policy2", 150),
    ("g", 50, "02/29/2020", "Goa", None, "policy5", 600),
]


def _raw(spark, cases):
    return raw_rows(spark, [
        {"customer_id": cid, "purchase_history": ph, "geographic_information": place,
         "policy_type": pol, "insurance_products_owned": prod, "premium_amount": prem,
         "segmentation_group": name}
        for name, cid, ph, place, pol, prod, prem in cases])


def test_one_load(spark):
    wh = Warehouse.fresh(spark, "test")
    counts = star.write_star(wh, _raw(spark, ONE_LOAD))
    staged = {r.segmentation_group: r for r in wh.read("stage", "stg_customer_segmentation_data")
              .collect()}
    assert {k: v.customer_sk for k, v in staged.items()} == {
        "a": 4, "b": 3, "c": 6, "d": 7, "e": 1, "f": 2, "g": 5}
    assert counts["dim_customer"] == 7 and counts["dim_geography"] == 4
    assert counts["dim_policy"] == 5 and counts["dim_insurance_products"] == 4
    assert counts["dim_date"] == 5 and counts["fact_insurance_transactions"] == 4
    geo = {r.subdivision_name: r.subdivision_id for r in wh.read("stage", "dim_geography")
           .collect()}
    assert geo == {"Assam": "IN-1", "Bihar": "IN-2", "Goa": "IN-3", None: "IN-4"}
    facts = {r.customer_sk: (r.geographic_id, r.policy_id, r.purchase_date, r.premium_amount)
             for r in wh.read("stage", "fact_insurance_transactions").collect()}
    assert facts == {4: ("IN-3", "G", 20200105, 100), 3: ("IN-1", "F", 20200105, 200),
                     6: ("IN-3", "B", 20210307, 300), 2: ("IN-1", "F", 20200105, 150)}
    rejected = {r.customer_sk: r.reason for r in star.build_rejected_facts(
        wh.read("stage", "stg_customer_segmentation_data")).collect()}
    assert rejected == {7: "NO_DATE", 1: "NO_PLACE", 5: "NO_POLICY"}


def test_back_dated_second_load_keeps_stale_facts(spark):
    wh = Warehouse.fresh(spark, "test")
    init_published(wh)
    star.write_star(wh, _raw(spark, ONE_LOAD))
    publish_all(wh)
    second = ONE_LOAD + [("h", 60, "06-01-2019", "Delhi", "Group", "policy4", 700)]
    star.write_star(wh, _raw(spark, second))
    stage_fact = wh.read("stage", "fact_insurance_transactions")
    assert sorted(r.customer_sk for r in stage_fact.collect()) == [1, 3, 4, 5, 7]
    assert stage_fact.agg(F.sum("premium_amount")).first()[0] == 1450
    geo = {r.subdivision_name: r.subdivision_id for r in wh.read("stage", "dim_geography")
           .collect()}
    assert geo["Goa"] == "IN-4"
    publish_all(wh)
    prod_fact = wh.read(PROD, "fact_insurance_transactions")
    assert prod_fact.count() == 7
    assert prod_fact.agg(F.sum("premium_amount")).first()[0] == 1900
    before = sorted(wh.read(PROD, "fact_insurance_transactions").collect())
    publish_all(wh)
    assert sorted(wh.read(PROD, "fact_insurance_transactions").collect()) == before


# Known published contents: policy ids, product ids and the 35 place names in id order.
POLICY_GOLDEN = {"Business": "B", "Family": "F", "Group": "G", "Individual": "I"}
PRODUCT_GOLDEN = {"policy1": "1", "policy2": "2", "policy3": "3", "policy4": "4",
                  "policy5": "5"}
PLACE_GOLDEN = [
    "Andaman and Nicobar Islands", "Andhra Pradesh", "Arunachal Pradesh", "Assam", "Bihar",
    "Chandigarh", "Chhattisgarh", "Dadra and Nagar Haveli", "Daman and Diu", "Delhi", "Goa",
    "Gujarat", "Haryana", "Himachal Pradesh", "Jharkhand", "Karnataka", "Kerala",
    "Lakshadweep", "Madhya Pradesh", "Maharashtra", "Manipur", "Meghalaya", "Mizoram",
    "Nagaland", "Odisha", "Puducherry", "Punjab", "Rajasthan", "Sikkim", "Tamil Nadu",
    "Telangana", "Tripura", "Uttar Pradesh", "Uttarakhand", "West Bengal",
]


def test_goldens_from_shuffled_repeated_names(spark):
    rng = random.Random(5)
    places = PLACE_GOLDEN * 3
    policies = list(POLICY_GOLDEN) * 9
    products = list(PRODUCT_GOLDEN) * 7
    for seq in (places, policies, products):
        rng.shuffle(seq)
    n = len(places)
    staged = star.staged_rows(raw_rows(spark, [
        {"geographic_information": places[i], "policy_type": policies[i % len(policies)],
         "insurance_products_owned": products[i % len(products)]} for i in range(n)]))
    geo = star.build_dim_geography(staged).collect()
    assert {r.subdivision_id: r.subdivision_name for r in geo} == {
        f"IN-{i + 1}": name for i, name in enumerate(PLACE_GOLDEN)}
    assert {r.country for r in geo} == {"IN"}
    pol = star.build_dim_policy(staged).collect()
    assert {r.policy_type: r.policy_id for r in pol} == POLICY_GOLDEN
    prod = star.build_dim_insurance_products(staged).collect()
    assert {r.insurance_product_name: r.insurance_product_id for r in prod} == PRODUCT_GOLDEN


def test_conflicting_fact_publishes_nothing(spark):
    import pytest

    from tessera.operators.merge import MergeConflictError

    wh = Warehouse.fresh(spark, "test")
    init_published(wh)
    star.write_star(wh, _raw(spark, ONE_LOAD))
    publish_all(wh)
    before = {t: wh.read(PROD, t).count() for t in ("dim_date", "fact_insurance_transactions")}
    fact = wh.read("stage", "fact_insurance_transactions")
    wh.replace("stage", "fact_insurance_transactions", fact.unionByName(fact))
    with pytest.raises(MergeConflictError):
        publish_all(wh)
    assert {t: wh.read(PROD, t).count() for t in before} == before


def test_flagship_from_stored_star_equals_direct(spark):
    wh = Warehouse.fresh(spark, "test")
    raw = _raw(spark, ONE_LOAD)
    star.write_star(wh, raw)
    from_star = star.premium_by_place_policy_from_star(
        wh.read("stage", "fact_insurance_transactions"),
        wh.read("stage", "stg_customer_segmentation_data"), wh.read("stage", "dim_geography"))
    direct = (star.staged_rows(raw).where(star.has_fact())
              .groupBy(F.col("geographic_information").alias("subdivision_name"), "policy_type")
              .agg(F.count(F.lit(1)).alias("facts"),
                   F.sum("premium_amount").alias("total_premium")))
    assert sorted(map(tuple, from_star.collect())) == sorted(map(tuple, direct.collect()))
    assert sum(r.facts for r in direct.collect()) == 4
