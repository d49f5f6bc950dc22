"""Quantiles, overlaps, header suggestions and coverage against plain Python on made-up rows."""

import datetime as dt
import random

from noonguard.catalog import MEASURE_FIELDS
from noonguard.operators import columns, history
from noonguard.plans import archive

START = dt.datetime(2025, 3, 1)


def measured(spark, rows):
    """Reports (vessel, is_sea, measures) with nulls for the other measures."""
    schema = "file_id bigint, source_row bigint, vessel_key string, is_sea boolean, " + ", ".join(
        f"{m} double" for m in MEASURE_FIELDS)
    return spark.createDataFrame(
        [(1, i, vessel, sea, *[given.get(m) for m in MEASURE_FIELDS]) for i, (vessel, sea, given) in enumerate(rows)], schema)


def test_overlaps_match_all_pairs(spark):
    draw = random.Random(3)
    rows = []
    for i in range(200):
        start = START + dt.timedelta(hours=draw.randrange(600))
        rows.append((1, i, draw.choice(["A", "A", "B", ""]), start, start + dt.timedelta(hours=draw.randrange(-1, 30))))
    rows += [(2, 0, "A", None, START), (2, 1, "A", START, None), rows[0][:1] + (999,) + rows[0][2:]]
    used = [r for r in rows if r[2] and r[3] and r[4] and r[4] > r[3]]
    expected = set()
    for row in used:
        others = [o for o in used if o is not row and o[2] == row[2] and o[3] < row[4] and row[3] < o[4]]
        if others:
            expected.add((*row, len(others), sum(o[3:] == row[3:] for o in others)))
    reports = spark.createDataFrame(
        rows, "file_id bigint, source_row bigint, vessel_key string, start_gmt timestamp_ntz, end_gmt timestamp_ntz")
    assert {tuple(r) for r in history.overlapping_reports(reports).collect()} == expected


def test_unknown_headers_name_the_nearest_field(spark):
    files = spark.createDataFrame([(1,), (2,)], "file_id bigint")
    headers = spark.createDataFrame(
        [(1, 0, "ROB MGQ"), (1, 1, "Ship Name"), (2, 0, " rob\n mgq"), (2, 1, "MGO"), (2, 2, "Remarks"), (2, 3, " "),
         (3, 0, "Elsewhere")], "file_id bigint, position int, header string")
    aliases = spark.createDataFrame([("ship_name", 1, "Ship Name"), ("rob_mgo", 1, "ROB MGO"), ("rob_mgo", 2, "MGO")],
                                    "column_key string, alias_rank int, alias string")
    reports = spark.createDataFrame([(1,), (1,), (2,)], "file_id bigint")
    found = {tuple(r) for r in columns.unknown_headers(files, headers, aliases, reports).collect()}
    assert found == {("rob mgq", 2, "rob_mgo", 1, 1, 2), ("remarks", 1, None, None, 0, 0)}


def test_findings_come_from_reports_that_could_be_judged(spark, small_archive):
    found = archive.rule_coverage(spark, small_archive).collect()
    assert len({(r.vessel_key, r.rule_id) for r in found}) == len(found)
    assert all(r.finding_count <= r.applicable_reports - r.unjudged_reports for r in found)
    assert sum(r.finding_count for r in found) == archive.findings(spark, small_archive).count()
