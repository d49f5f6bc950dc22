"""Spreadsheet row numbers against counting each file's rows in order, in sheets of one and of many buckets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from noonguard.catalog import FIELDS
from noonguard.operators import cleaning
from noonguard.operators.positions import positions
from noonguard.operators.validation import with_file_context


@pytest.mark.parametrize("bucket_rows", [1 << 16, 7])
def test_row_numbers(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(cleaning, "BUCKET_ROWS", bucket_rows)
    draw = random.Random(2)
    rows = [(file_id, row, draw.choice(["x", "y", None])) for file_id, last in ((1, 5), (2, 60), (3, 6), (None, 4))
            for row in draw.choices(range(2, last + 2), k=last)] + [(1, None, "x")]
    schema = "file_id bigint, source_row bigint, " + ", ".join(f"{f} string" for f in FIELDS)
    reports = spark.createDataFrame([(i, row, text, *[None] * (len(FIELDS) - 1)) for i, row, text in rows], schema)
    kept = defaultdict(set)
    for file_id, row, text in rows:
        if text and file_id and row:
            kept[file_id].add(row)
    expected = {(i, row, number) for i, found in kept.items() for number, row in enumerate(sorted(found), 2)}
    found = cleaning.number_rows(reports).select("file_id", "source_row", "excel_row").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    some = spark.createDataFrame([(2, "two"), (3, "three"), (9, "none")], "file_id bigint, file_name string")
    named = cleaning.number_rows(reports, some).select("file_id", "source_row", "excel_row", "file_name").collect()
    names = {2: "two", 3: "three"}
    assert {tuple(row) for row in named} == {(*row, names[row[0]]) for row in expected if row[0] in names}


def test_positions_are_kept_as_a_table(spark):
    rows = spark.range(100).selectExpr("id % 2 AS g", "id")
    numbered = positions(rows, ["g"], [F.desc("id")], "n")
    assert {(row.g, row.id, row.n) for row in numbered.collect()} == {(i % 2, i, (99 - i) // 2 + 1) for i in range(100)}
    assert any("/positions/" in file for file in numbered.inputFiles())


def test_reports_are_sorted_once_to_number_them(spark):
    reports = spark.createDataFrame([], "file_id bigint, source_row bigint, " + ", ".join(f"{f} string" for f in FIELDS))
    plan = cleaning.number_rows(reports)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_reports_stay_where_they_are_for_the_context_of_their_files(spark):
    reports = spark.createDataFrame([(1, 2), (1, 3), (4, 2)], "file_id bigint, source_row bigint")
    files = spark.createDataFrame([(1,), (2,)], "file_id bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = with_file_context(reports, files.withColumn("baseline_count", F.lit(5)), files)
        assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(joined.collect()) == [(1, 2, 5), (1, 3, 5), (4, 2, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
