"""Scalar functions: date parsing, codes and CSV text."""

from __future__ import annotations

import datetime as dt

from tessera.functions import (csv_line, csv_values, date_format_class, date_key,
                               parse_purchase_date, prefix_code, suffix_code)


def test_parse_purchase_date(spark):
    cases = {
        "04-10-2018": dt.date(2018, 4, 10), "09/22/2018": dt.date(2018, 9, 22),
        "9/22/2018": dt.date(2018, 9, 22), "02-29-2020": dt.date(2020, 2, 29),
        "1-5-2020": dt.date(2020, 1, 5), "02-30-2020": None, "13/01/2020": None,
        "2020-01-05": None, "01-05/2020": None, "01-05-2020 x": None, "": None,
        "01-05-20": None, " 01-05-2020": None, "01-05-2020 ": None, "01-05-12020": None,
        "01-05-2020\n": None, "unknown": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", parse_purchase_date("s").alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_date_format_class_and_key(spark):
    df = spark.createDataFrame([("01-05-2020",), ("1/5/2020",), ("02-30-2020",), ("",),
                                (None,)], "s string")
    rows = df.select(date_format_class("s").alias("c"),
                     date_key(parse_purchase_date("s")).alias("k")).collect()
    assert [r.c for r in rows] == ["DASH", "SLASH", "INVALID", "INVALID", "MISSING"]
    assert [r.k for r in rows] == [20200105, 20200105, None, None, None]


def test_codes(spark):
    df = spark.createDataFrame([("business",), ("Group",), ("cover3",), ("",), (None,)],
                               "s string")
    rows = df.select(prefix_code("s").alias("p"), suffix_code("s").alias("q")).collect()
    assert [r.p for r in rows] == ["B", "G", "C", "", None]
    assert [r.q for r in rows] == ["S", "P", "3", "", None]


def test_csv_values_and_line_round_trip(spark):
    # Values made up for the test: commas, quotes, blanks, empty text, NULL, accents.
    values = ["plain", "a,b", 'say "hi"', " lead", "trail ", "", None, "Vélmora"]
    df = spark.createDataFrame([tuple(values)], ",".join(f"c{i} string" for i in range(8)))
    line = df.select(csv_line(df.columns).alias("l")).first().l
    assert line == 'plain,"a,b","say ""hi"""," lead","trail ","",,Vélmora'
    back = spark.createDataFrame([(line,)], "l string").select(csv_values("l").alias("v"))
    got = back.first().v
    assert got == ["plain", "a,b", 'say "hi"', " lead", "trail ", None, None, "Vélmora"]


def test_csv_values_edges(spark):
    df = spark.createDataFrame([("",), ("a,",), (",",), ('"x,y",z',)], "l string")
    got = [r.v for r in df.select(csv_values("l").alias("v")).collect()]
    assert got == [[None], ["a", None], [None, None], ["x,y", "z"]]


def test_leading_empty_fields_are_kept(spark):
    df = spark.createDataFrame([(",48,x",), (",,",)], "l string")
    got = [r.v for r in df.select(csv_values("l").alias("v")).collect()]
    assert got == [[None, "48", "x"], [None, None, None]]


def test_quotes_inside_fields_are_kept_and_long_fields_parse(spark):
    long = "x" * 200_000
    lines = ['"500,a', '"abc"def,b', '"a,""b""",c', f'"{long}",d', '"",e']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    found = [r.v for r in df.select("i", csv_values("line").alias("v")).orderBy("i").collect()]
    assert found == [['"500', "a"], ['"abc"def', "b"], ['a,"b"', "c"], [long, "d"], [None, "e"]]


def test_lines_without_quotes_are_split_at_commas(spark):
    lines = {"": [None], ",": [None, None], "a,,b,": ["a", None, "b", None], '"a,b",c': ["a,b", "c"], 'x"y,z': ['x"y', "z"]}
    df = spark.createDataFrame([(line,) for line in lines], "line string").select("line", csv_values("line").alias("values"))
    assert {r["line"]: r["values"] for r in df.collect()} == lines
    assert "split(line" in df._jdf.queryExecution().optimizedPlan().toString()
