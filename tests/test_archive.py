"""Whole-archive jobs on the smallest archive: totals agree, keys are unique, and the queries
with a SQL statement of their result match it in DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

from noonguard.plans import archive
from noonguard.plans.reference_sql import reference_sql
from noonguard.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def validation(spark, small_archive):
    return archive.run_validation(spark, small_archive)


def test_findings_are_stored_once(validation):
    assert [f.name for f in validation.evaluated.schema if "rule_id" in f.dataType.simpleString()] == ["issues"]


def test_totals_agree(validation):
    findings = validation.findings
    checked = validation.checked_rows
    n_findings = findings.count()
    assert checked.agg(F.sum("issue_count")).first()[0] == n_findings
    by_rule = validation.findings.groupBy("rule_id").count()
    assert by_rule.agg(F.sum("count")).first()[0] == n_findings
    assert findings.select("file_id", "source_row", "rule_id").distinct().count() == n_findings
    assert checked.select("file_id", "source_row").distinct().count() == checked.count()


def test_kpis_add_up(spark, validation):
    from noonguard.operators import kpis

    scores = kpis.report_scores(validation.evaluated)
    status = {r.status: r["count"] for r in kpis.status_summary(scores).collect()}
    reports = validation.reports.count()
    assert status["Rows with errors"] + status["Rows OK"] == reports
    vessels = kpis.vessel_summary(scores)
    fleets = kpis.fleet_summary(vessels)
    for column in ("report_rows", "total_errors", "high_severity_errors"):
        assert vessels.agg(F.sum(column)).first()[0] == fleets.agg(F.sum(column)).first()[0]
    assert vessels.agg(F.sum("report_rows")).first()[0] == reports
    daily = kpis.daily_kpis(scores)
    dated = validation.reports.filter(F.col("report_date").isNotNull()).count()
    assert daily.agg(F.sum("report_rows")).first()[0] == dated


def _duckdb(path):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, small_archive, name):
    expected = _duckdb(small_archive).execute(reference_sql()[name]).fetchall()
    got = getattr(archive, name)(spark, small_archive).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
