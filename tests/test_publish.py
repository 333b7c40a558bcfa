"""The production star changes in one step, and differences between two stars are found."""

from __future__ import annotations

import pytest
from helpers import raw_rows

from tessera.operators.checks import differing_rows
from tessera.plans import publish
from tessera.plans.star import write_star
from tessera.schemas import DIMENSIONS, FACT_TABLE
from tessera.sources.tables import Warehouse

TABLES = [*DIMENSIONS, FACT_TABLE]


class StoppingWarehouse(Warehouse):
    """Fails when the fact is about to be written, after all dimensions."""

    def write(self, layer, table, df, *args, **kwargs):
        if layer == publish.PROD and table == FACT_TABLE:
            raise RuntimeError("stopped")
        return super().write(layer, table, df, *args, **kwargs)


def test_readers_see_the_old_star_until_all_tables_are_written(spark):
    wh = Warehouse.fresh(spark, "release")
    publish.init_published(wh)
    write_star(wh, raw_rows(spark, [{"customer_id": i, "age": i} for i in range(20)]))
    old = publish.publish_all(wh)
    before = wh.read_together(publish.PROD, TABLES)

    write_star(wh, raw_rows(spark, [{"customer_id": i, "age": i + 1, "geographic_information": f"p{i}"} for i in range(30)]))
    with pytest.raises(RuntimeError, match="stopped"):
        publish.publish_all(StoppingWarehouse(spark, wh.root, wh.prefix))
    seen = wh.read_together(publish.PROD, TABLES)
    assert {t: df.count() for t, df in seen.items()} == old
    assert all(r["differing_rows"] == 0 for r in publish.published_differences(seen, before).collect())
    assert spark.table(wh.name(publish.PROD, "dim_customer")).count() == 20

    new = publish.publish_all(wh)
    assert new["dim_customer"] == 30 and new["dim_geography"] == 30
    changed = {r["table_name"] for r in publish.published_differences(before, wh.read_together(publish.PROD, TABLES)).collect()
               if r["differing_rows"]}
    assert changed == {"dim_customer", "dim_geography", FACT_TABLE}
    assert {t: spark.table(wh.name(publish.PROD, t)).count() for t in TABLES} == new
    assert {t: df.count() for t, df in before.items()} == old


def test_planted_differences_are_counted(spark):
    one = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b")], "k int, v string")
    other = spark.createDataFrame([(1, "a"), (1, None), (2, "B"), (3, None)], "k int, v string")
    assert differing_rows(one, other).first()[0] == 4
    assert {tuple(r) for r in differing_rows(one, other, ["k"]).collect()} == {(1, 1), (2, 2), (3, 1)}
    assert differing_rows(one, one).first()[0] == 0
    assert differing_rows(one.limit(0), one.limit(0)).first()[0] == 0


def test_differing_rows_moves_digests_instead_of_rows(spark):
    one = spark.createDataFrame([(None, "a"), ("a", None), ("", None), (None, None)], "k string, v string")
    other = spark.createDataFrame([("a", None), ("a", None), ("", None), (None, None)], "k string, v string")
    differing = differing_rows(one, other)
    assert differing.first()[0] == 2
    moved = [line for line in differing._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("hashpartitioning(k#" in line for line in moved)
