"""Cleaning rules for single values: numbers, timestamps, headers, keys, labels, display."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from noonguard.functions.dates import parse_timestamp, with_parsed_timestamps
from noonguard.functions.display import day_month_year, fixed, pct, shortest_decimal
from noonguard.functions.numbers import is_ordinary, parse_number, with_parsed_numbers
from noonguard.functions.text import normalize_header, report_key, strip_ws, vessel_key
from noonguard.sources.tables import load_archive

NUMBER_CASES = [
    ("12:30", 12.5), ("25:00:36", 25.01), ("-1:30", -0.5), ("20%", 0.2), ("1,250", 1250.0),
    ("1,5", 15.0), (" 7 ", 7.0), ("1e3", 1000.0), ("75", 75.0), ("-0.1", -0.1), ("20 %", 0.2),
    ("", None), ("tbc", None), ("1d", None), ("nan", None), ("inf", None), ("1:2:3:4", None),
    ("1:xx", None), ("approx. 300", None), ("N/A", None), (None, None), ("2:30", 2.5),
]


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"raw {kind}")


def test_parse_number_cases(spark):
    df = one_column(spark, [c for c, _ in NUMBER_CASES])
    got = [r.v for r in df.select(parse_number(F.col("raw")).alias("v")).collect()]
    for (raw, want), value in zip(NUMBER_CASES, got):
        if want is None:
            assert value is None, raw
        else:
            assert value == pytest.approx(want, rel=1e-12), raw


def test_array_parse_matches_single_column(spark):
    df = one_column(spark, [c for c, _ in NUMBER_CASES]).withColumn("raw2", F.col("raw"))
    out = with_parsed_numbers(df, {"a": "raw", "b": "raw2"}).withColumn("c", parse_number(F.col("raw")))
    for r in out.collect():
        assert r.a == r.c and r.b == r.c


TIMESTAMP_CASES = [
    ("2025-09-27 16:15:00.000000", dt.datetime(2025, 9, 27, 16, 15)),
    ("2025-09-27 16:15", dt.datetime(2025, 9, 27, 16, 15)),
    ("2025-09-27T16:15", dt.datetime(2025, 9, 27, 16, 15)),
    ("2025-09-27T16:15:30", dt.datetime(2025, 9, 27, 16, 15, 30)),
    ("2025-09-27", dt.datetime(2025, 9, 27)),
    ("05/20/2025 06:15", dt.datetime(2025, 5, 20, 6, 15)),
    ("05/20/2025", dt.datetime(2025, 5, 20)),
    (" 2025-01-01 10:00:05 ", dt.datetime(2025, 1, 1, 10, 0, 5)),
    ("soon", None), ("45293.5", None), ("2025-02-30 10:00:00", None), ("2025-01-01 24:00", None),
    ("2025-01-01 10:00:60", None), ("2025-1-1", None), (None, None),
]


def test_parse_timestamp_cases(spark):
    df = one_column(spark, [c for c, _ in TIMESTAMP_CASES])
    out = with_parsed_timestamps(df, {"t": "raw"}).withColumn("u", parse_timestamp(F.col("raw")))
    for (raw, want), row in zip(TIMESTAMP_CASES, out.collect()):
        assert row.t == want, raw
        assert row.u == want, raw


def test_headers_and_keys(spark):
    df = one_column(spark, [" SHIP NAME ", "Ship\nName", "Ship  Name", "Ship   Name", None])
    rows = df.select(normalize_header(F.col("raw")).alias("h"), vessel_key(F.col("raw")).alias("k"),
                     report_key(F.col("raw")).alias("r")).collect()
    assert [r.h for r in rows] == ["ship name", "ship name", "ship name", "ship  name", None]
    assert [r.k for r in rows] == ["SHIP NAME"] * 4 + [""]
    assert rows[-1].r == "__MISSING__"


def test_strip_matches_python(spark):
    values = [" a ", "\ta\n", "\xa0x　", "  b c  ", "", "  ", "é "]
    rows = one_column(spark, values).select(strip_ws(F.col("raw")).alias("s")).collect()
    assert [r.s for r in rows] == [v.strip() for v in values]


def test_display_formats(spark):
    df = spark.createDataFrame([(2.675, 2.5, 0.0523, dt.date(2024, 3, 4), 24.0, 0.000795, 1e7)],
                               "a double, b double, c double, d date, e double, f double, g double")
    r = df.select(
        fixed(F.col("a"), 2).alias("a"), fixed(F.col("b"), 0).alias("b"), pct(F.col("c")).alias("c"),
        day_month_year(F.col("d")).alias("d"), shortest_decimal(F.col("e"), True).alias("e"),
        shortest_decimal(F.col("f")).alias("f"), shortest_decimal(F.col("g")).alias("g"),
    ).first()
    assert (r.a, r.b, r.c, r.d, r.e, r.f, r.g) == ("2.67", "2", "5.2%", "4/3/24", "24.0", "0.000795", "10000000")


def test_only_texts_that_a_cast_reads_are_cast(spark):
    cells = ["12", "-0.5", "1e3", "12:30", "-1:30", "1,250", "01/02", "0x1", "1 2", "nan", "5%"]
    rows = spark.createDataFrame([(c,) for c in cells], "raw string").select("raw", is_ordinary(F.col("raw")).alias("cast"))
    assert [row.raw for row in rows.collect() if row.cast] == ["12", "-0.5", "1e3"]


def test_wide_projections_are_split_into_methods_that_get_compiled(spark, small_archive):
    load_archive(spark, small_archive)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
