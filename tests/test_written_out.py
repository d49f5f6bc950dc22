"""Every job on the made-up archive, against results that are written out."""

import datetime as dt

import pytest
from made_up_archive import write_archive
from pyspark.sql import functions as F

from noonguard.plans import archive

FIRST, SECOND = dt.date(2025, 6, 1), dt.date(2025, 6, 2)

#: Findings as (file_id, source_row, rule_id).
OIL_A, BOILER, DATE, SLUDGE, REEFER, OIL_B = (
    (1, 4, "R18"), (1, 4, "R23"), (1, 5, "R02"), (1, 6, "R15"), (2, 2, "R20"), (2, 3, "R18"))

TYPES = [("Low MGO ROB", 2), ("Boiler Cons", 1), ("Date", 1), ("Reefer Load", 1), ("Sludge Incinerated", 1)]

ALBA = ["- 2/6/25 | Alba | Boiler Cons: Boiler Cons > 5 | Value: 6 | Expected: <= 5.0 MT",
        "- 2/6/25 | Alba | Low MGO ROB: Low MGO ROB | Value: 49 | Expected: >= 50.0 MT",
        "- 1/6/25 | Alba | Sludge Incinerated: Sludge Incinerated = 0 | Expected: > 0 for sea rows"]
BRIO = ["- 2/6/25 | Brio | Reefer Load: Error in Reefer Load | Value: tbc | Expected: Numeric when present",
        "- 2/6/25 | Brio | Low MGO ROB: Low MGO ROB | Value: 10 | Expected: >= 50.0 MT",
        "- Brio | Date: Date | Value: soon | Expected: Valid date <= 2025-12-31"]

#: Jobs that return rows in this order.
ORDERED = {
    "by_rule": [("R18", "Low MGO ROB", "Medium", 2), ("R02", "Date", "High", 1), ("R15", "Sludge Incinerated", "Low", 1),
                ("R20", "Reefer Load", "Low", 1), ("R23", "Boiler Cons", "Medium", 1)],
    "by_issue_type": TYPES,
    "by_severity": [("Medium", 3), ("Low", 2), ("High", 1)],
    "top_issue_types": [(rank, *row) for rank, row in enumerate(TYPES, 1)],
    "top_vessels": [(1, "Fleet 1", "Alba", 3, 0, 2 / 3), (2, "Fleet 2", "Brio", 3, 1, 1.0)],
    "top_fleets": [(1, "Fleet 2", 3, 1, 1.0), (2, "Fleet 1", 3, 0, 2 / 3)],
    "vessels_needing_attention": [(1, "Fleet 2", "Brio", 1, 3), (2, "Fleet 1", "Alba", 0, 3)],
    "scoped_daily_kpis": [(SECOND, 3, 3, 0, 4, 1.0, 4 / 3), (FIRST, 2, 0, 2, 0, 0.0, 0.0)],
    "daily_rule_counts": [(SECOND, "R18", "Low MGO ROB", "Medium", 2), (SECOND, "R20", "Reefer Load", "Low", 1),
                          (SECOND, "R23", "Boiler Cons", "Medium", 1), (FIRST, "R15", "Sludge Incinerated", "Low", 1)],
}

#: Jobs whose rows have no order.
ROWS = {
    "portfolio_summary": [("Files", 2), ("Report rows", 6), ("Rows with issues", 5), ("Rows OK", 1), ("Total issues", 6)],
    "headline_kpis": [(6, 5, 1, 6, 5 / 6, 6 / 5, 5, 1, 6)],
    "fleet_overview": [(2, 6, 6, 1)],
    "data_window": [(FIRST, SECOND, 2, "Reports from 1/6/25 to 2/6/25")],
    "recount_issues": [(1, 2, 0, 0), (1, 4, 2, 2), (1, 5, 1, 1), (1, 6, 0, 1), (2, 2, 1, 1), (2, 3, 1, 1)],
    "consumption_baseline": [(1, pytest.approx(0.15), 2), (2, None, 0)],
    "file_summary": [(1, "a.xlsx", "Table", 4, 3, 1, 4, pytest.approx(0.15), 2, 20), (2, "b.xlsx", "Query1", 2, 2, 0, 2, None, 0, 21)],
    "vessel_daily_kpis": [("Alba", FIRST, 2, 1, 1, 1, 0.5), ("Alba", SECOND, 1, 1, 0, 2, 1.0), ("Brio", SECOND, 2, 2, 0, 2, 1.0)],
    "rule_vessel_matrix": [("Alba", rule, 1, 1) for rule in ("R15", "R18", "R23")] + [
        ("Brio", rule, 1, 1) for rule in ("R02", "R18", "R20")],
    "issue_bullets": [("Alba", 3, "\n".join(ALBA)), ("Brio", 3, "\n".join(BRIO))],
    "summary_bullets": [
        ("issue_types", 5, "\n".join(f"- {name}: {count}" for name, count in TYPES)),
        ("vessels", 2, "- Brio: 3 finding(s), 1 high severity\n- Alba: 3 finding(s), 0 high severity")],
    "export_report_bundle": [
        ("by_rule", 5), ("by_severity", 3), ("captain_message", 1), ("checked_rows", 6), ("column_mapping", 70),
        ("daily_kpis", 2), ("errors", 6), ("recent_errors", 6), ("rules", 21), ("skipped_rules", 41), ("status_summary", 2),
        ("summary", 5)],
}

#: Jobs that select findings, with their arguments.
FOUND = [
    ("findings", {}, [OIL_A, BOILER, DATE, SLUDGE, REEFER, OIL_B]),
    ("findings_custom_thresholds", {}, [BOILER, DATE, SLUDGE, REEFER, OIL_B]),
    ("combine_results", {}, [OIL_A, BOILER, DATE, SLUDGE, REEFER, OIL_B]),
    ("scope_rules", {}, [DATE]),
    ("scope_states", {}, [SLUDGE]),
    ("scope_fleet", {"fleet": "Fleet 1"}, [OIL_A, BOILER, SLUDGE]),
    ("scope_fleet", {}, []),
    ("filter_findings", {}, [OIL_A, DATE, OIL_B]),
    ("filter_findings", {"report_types": ("Noon",)}, []),
    ("issue_messages", {}, [OIL_A, BOILER, DATE, SLUDGE, REEFER, OIL_B]),
    ("validate_reports", {}, [OIL_A, BOILER, DATE, SLUDGE, REEFER, OIL_B]),
]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    write_archive(spark, path)
    return path


@pytest.mark.parametrize("name", [*ORDERED, *ROWS])
def test_rows(spark, made_up, name):
    found = list(map(tuple, getattr(archive, name)(spark, made_up).collect()))
    assert found == ORDERED[name] if name in ORDERED else len(found) == len(ROWS[name]) and all(
        row in found for row in ROWS[name])


@pytest.mark.parametrize("name,arguments,expected", FOUND)
def test_findings(spark, made_up, name, arguments, expected):
    found = getattr(archive, name)(spark, made_up, **arguments).select("file_id", "source_row", "rule_id").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_fingerprints(spark, made_up):
    found = archive.source_fingerprints(spark, made_up).drop("config_signature").collect()
    assert sorted(map(tuple, found)) == [(1, "a.xlsx", 10, "aa", True), (2, "b.xlsx", 20, "bb", True), (3, "b.xlsx", 5, "cc", False)]
    marks = {name: {row.config_signature for row in archive.source_fingerprints(spark, made_up, name).collect()}
             for name in ("default", "strict")}
    assert len(marks["default"]) == len(marks["strict"]) == 1 and marks["default"] != marks["strict"]


def test_skipped_rules(spark, made_up):
    found = {(row.file_id, row.rule_id): row for row in archive.skipped_rules(spark, made_up).collect()}
    assert (1, "R18") not in found and len(found) == 2 * 21 - 1
    assert tuple(found[2, "R18"])[2:] == ("R18", "Low MGO ROB", "rob_mgo", "rob_mgo: ROB MGO, MGO")
    assert found[1, "R23"].expected_aliases == "boiler_cons_24h: Boiler"


def test_facets(spark, made_up):
    found = archive.facet_values(spark, made_up).orderBy("facet", "position").groupBy("facet").agg(F.collect_list("value")).collect()
    values = dict(map(tuple, found))
    assert values["fleet"] == ["1", "Fleet 1", "2", "2.0"]
    assert values["issue_type"] == sorted(name for name, _ in TYPES)


def test_messages(spark, made_up):
    messages = archive.numbered_issue_messages(spark, made_up).orderBy("vessel_scope", "message_no").collect()
    assert [(m.vessel_scope, m.message_no, m.rule_id) for m in messages] == [
        ("Alba", 1, "R23"), ("Alba", 2, "R18"), ("Alba", 3, "R15"), ("Brio", 1, "R18"), ("Brio", 2, "R20"), ("Brio", 3, "R02")]
    assert messages[0].email_subject == "Noon report validation check - Alba - 2/6/25 - Boiler Cons"
    assert "Reported value: 6\nExpected range: <= 5.0 MT\nRelated fields: boiler_cons_24h" in messages[0].copy_paste_message
    digests = {row.vessel_scope: row for row in archive.issue_message_digest(spark, made_up).collect()}
    for vessel, digest in digests.items():
        own = [m for m in messages if m.vessel_scope == vessel]
        assert digest.message_count == 3 and digest.digest == "\n\n---\n\n".join(
            f"MESSAGE {m.message_no}\nSubject: {m.email_subject}\n\n{m.copy_paste_message}" for m in own)
    templates = archive.message_templates(spark, made_up).collect()
    assert sorted(tuple(t)[:6] for t in templates) == [
        (*vessel[:1], name, *vessel[1:]) for vessel in (("Alba", 3, 3, 2, 1), ("Brio", 3, 3, 3, 0))
        for name in ("chat", "fleet_summary", "vessel_email")]
    chat = next(t.message for t in templates if t.vessel_scope == "Brio" and t.template_name == "chat")
    assert chat == "\n".join(["Noon report check for Brio (2/6/25): 3 finding(s) in 3 of 3 report(s).", "", *BRIO])
