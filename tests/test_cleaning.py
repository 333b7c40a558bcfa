"""Common spellings of text values, and the size check of lookup tables."""

from __future__ import annotations

from collections import Counter

from tessera.operators.sizing import broadcast_if_small
from tessera.operators.spellings import conform_spellings


def test_values_take_their_most_frequent_spelling(spark):
    places = ["Dunmarrow", "Dunmarrow ", "dunmarrow", "dunmarrow", " DUNMARROW\n", " Dunmarrow",
              "ÉTÉ", "été", "ete", "a  b", "a b", None, " \t ", ""]
    rows = spark.createDataFrame([(i, p, "x" if i % 2 else None) for i, p in enumerate(places)], "n int, place string, other string")
    out = conform_spellings(rows)
    assert out.columns == rows.columns
    found = {r["n"]: r["place"] for r in out.collect()}
    assert [found[i] for i in range(len(places))] == ["Dunmarrow"] * 6 + ["ÉTÉ", "ÉTÉ", "ete", "a  b", "a b", None, "", ""]
    assert Counter(conform_spellings(out).collect()) == Counter(out.collect())


def test_tables_without_text_or_rows_stay(spark):
    assert conform_spellings(spark.range(3)).count() == 3
    assert conform_spellings(spark.createDataFrame([], "a string, n int")).count() == 0


def test_only_small_tables_are_broadcast(spark):
    def hinted(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()

    table = spark.range(10).selectExpr("id", "repeat('x', 100) AS t")
    assert hinted(broadcast_if_small(table)) and hinted(broadcast_if_small(table.limit(0)))
    assert not hinted(broadcast_if_small(table, rows=9)) and not hinted(broadcast_if_small(table, text=999))
