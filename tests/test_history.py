"""Findings over time, on small tables made up for the tests."""

import datetime as dt

from noonguard.operators import history

DAY = dt.datetime(2025, 3, 1)


def at(day):
    return DAY + dt.timedelta(days=day)


def test_gaps_and_reports_cover_every_day(spark):
    days = [("A", 0), ("A", 0), ("A", 1), ("A", 4), ("B", 6), ("", 2), ("C", 20)]
    reports = spark.createDataFrame([(v, at(d).date()) for v, d in days] + [("D", None)], "vessel_key string, report_date date")
    found = history.reporting_gaps(reports, at(6).date()).collect()
    assert {tuple(row) for row in found} == {
        ("A", at(2).date(), at(3).date(), 2, False), ("A", at(5).date(), at(6).date(), 2, True)}


def checked(spark, rows):
    return spark.createDataFrame(
        [(v, at(d), 1, d, sea, [(r,) for r in rules]) for v, d, sea, rules in rows],
        "vessel_key string, start_gmt timestamp_ntz, file_id bigint, source_row bigint, is_sea boolean, "
        "issues array<struct<rule_id: string>>")


def test_runs_of_sea_rules_pass_over_port_calls(spark):
    rows = [("A", 0, True, ["R05", "R02"]), ("A", 1, False, []), ("A", 2, True, ["R05", "R02"]), ("A", 3, True, []),
            ("A", 4, True, ["R02"]), ("A", 5, False, ["R02"]), ("B", 0, True, ["R05"]), ("", 1, True, ["R05"])]
    found = {tuple(row) for row in history.recurring_issues(checked(spark, rows)).collect()}
    assert found == {("A", "R05", 1, at(0), at(2), 2, False), ("A", "R02", 1, at(4), at(5), 2, True)}


def test_flagged_reports_of_a_vessel_are_not_numbered_in_one_task(spark, monkeypatch):
    numbered, positions = [], history.positions

    def watched(rows, groups, order, name):
        numbered.append((name, groups))
        return positions(rows, groups, order, name)

    monkeypatch.setattr(history, "positions", watched)
    rows = [("A", day, True, ["R05"] if day % 5 else []) for day in range(40)]
    found = sorted(history.recurring_issues(checked(spark, rows)).collect(), key=lambda row: row.run_no)
    assert [(row.run_no, row.report_count) for row in found] == [(n, 4) for n in range(1, 9)]
    assert ("rank", ["vessel_key", "rule_id"]) in numbered


def test_corrections(spark):
    versions = spark.createDataFrame([(1, "f", at(0)), (2, "f", at(1)), (3, "g", at(0))],
                                     "file_id bigint, file_name string, landed_at timestamp_ntz")
    reports = [(1, "10", ["R02", "R05"]), (1, "11.0", ["R02"]), (1, None, ["R02"]), (2, "10.0", ["R05", "R07"]), (3, "10", ["R02"])]
    evaluated = spark.createDataFrame([(f, i, [(r,) for r in rules]) for f, i, rules in reports],
                                      "file_id bigint, report_id string, issues array<struct<rule_id: string>>")
    found = {(r.file_id, r.previous_file_id, r.report_key, r.rule_id, r.outcome)
             for r in history.correction_outcomes(versions, evaluated).collect()}
    assert found == {(2, 1, "10", "R02", "fixed"), (2, 1, "10", "R05", "open"), (2, 1, "10", "R07", "new"),
                     (2, 1, "11", "R02", "withdrawn")}


def test_threshold_impact_lists_every_rule(spark):
    rows = [("default", 1, 1, "R05"), ("default", 1, 2, "R05"), ("strict", 1, 2, "R05"), ("strict", 1, 3, "R05")]
    findings = spark.createDataFrame(rows, "profile string, file_id bigint, source_row bigint, rule_id string")
    found = {(r.profile, r.rule_id): tuple(r)[2:] for r in history.threshold_impact(findings, ["strict", "lab"]).collect()}
    assert len(found) == 42
    assert found["strict", "R05"] == (2, 2, 1, 1) and found["lab", "R05"] == (2, 0, 0, 2) and found["lab", "R02"] == (0, 0, 0, 0)
