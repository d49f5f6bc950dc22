"""Jobs over a landed archive folder: each takes a Spark session and the folder holding the
archive tables, and returns the job's result as a DataFrame.

Verdicts depend on the thresholds (a named profile of the ``threshold_profiles`` table,
``default`` unless stated) and on the review date ``as_of`` (reports starting after the day
after it are flagged). ``REVIEW_DATE`` is the review date of the archive these jobs were
built for; pass ``as_of`` for another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import MEASURE_FIELDS, RULES_BY_ID, rule_catalog
from ..config import RunSettings, profile_thresholds
from ..operators import cleaning, coverage, history, kpis, messages, ranking, scope, values
from ..operators.columns import resolve_columns as resolve_columns_of
from ..operators.columns import skipped_rules as skipped_of
from ..operators.columns import unknown_headers as unknown_of
from ..operators.files import current_readable_files, readable_files
from ..operators.files import quarantine_files as quarantine_of
from ..operators.files import source_fingerprints as fingerprints_of
from ..operators.validation import (
    Validation, checked_reports, checked_rows_of, findings_of, findings_of_rule, generator_load_of, stored_validation,
    validate,
)
from ..operators.validation import consumption_baseline as baseline_of
from ..operators.vessels import attach_capacities
from ..operators.vessels import vessel_capacity_lookup as capacity_lookup_of
from ..session import result_dir, run_dir, write_table
from ..sources.sinks import write_bundle, write_csv_with_bom, write_text_per_group
from ..sources.tables import Archive, load_archive, state_of

REVIEW_DATE = dt.date(2025, 12, 30)

# The review screen hides the sludge checks by default.
SLUDGE_KEYWORDS = ["sludge"]
SLUDGE_RULES = ("R15", "R16")


def settings_for(archive: Archive, profile: str = "default", as_of: dt.date = REVIEW_DATE) -> RunSettings:
    return RunSettings(profile_thresholds(archive.threshold_profiles, profile), as_of)


def run_validation(spark: SparkSession, path: str, profile: str = "default",
                   as_of: dt.date = REVIEW_DATE) -> Validation:
    """The validation of the archive as it is now, shared by all queries that ask for it.

    It is kept under the state of the archive's files, the thresholds and the review date, so it is
    made again when any of them changes.
    """
    archive = load_archive(spark, path)
    settings = settings_for(archive, profile, as_of)
    return stored_validation(archive, settings, result_dir(spark, path, state_of(spark, path), settings.signature()))


def _scores(v: Validation, rule_ids: list[str] | None = None) -> DataFrame:
    return kpis.report_scores(v.evaluated, rule_ids)


# --- files, binding and cleaning ------------------------------------------------------------

def quarantine_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files that cannot be validated, with the reason and a preview; written as a
    quarantine table and returned from it."""
    archive = load_archive(spark, path)
    return write_table(quarantine_of(archive.report_files), f"{run_dir(spark, 'quarantine')}/files")


def source_fingerprints(spark: SparkSession, path: str, profile: str = "default") -> DataFrame:
    archive = load_archive(spark, path)
    return fingerprints_of(archive.report_files, profile_thresholds(archive.threshold_profiles, profile))


def resolve_columns(spark: SparkSession, path: str) -> DataFrame:
    archive = load_archive(spark, path)
    files = current_readable_files(archive.report_files)
    return resolve_columns_of(files, archive.sheet_headers, archive.field_aliases).drop(
        "matched_position"
    )


def skipped_rules(spark: SparkSession, path: str) -> DataFrame:
    archive = load_archive(spark, path)
    files = current_readable_files(archive.report_files)
    mapping = resolve_columns_of(files, archive.sheet_headers, archive.field_aliases)
    return skipped_of(mapping, files)


def number_rows(spark: SparkSession, path: str) -> DataFrame:
    archive = load_archive(spark, path)
    return cleaning.number_rows(archive.noon_reports).select("file_id", "source_row", "excel_row")


def canonical_reports(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.canonical_reports(load_archive(spark, path))


def coerce_numbers(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.coerce_numbers(load_archive(spark, path))


def report_dates(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.report_dates(load_archive(spark, path))


def sea_scope(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.sea_scope(load_archive(spark, path))


def normalize_keys(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.normalize_keys(load_archive(spark, path))


def clean_reports(spark: SparkSession, path: str) -> DataFrame:
    """The typed report table, written partitioned by report date (quarantined files go to
    their own table) and returned from the written files."""
    archive = load_archive(spark, path)
    base = run_dir(spark, "clean_reports")
    write_table(quarantine_of(archive.report_files), f"{base}/quarantine")
    files = write_table(current_readable_files(archive.report_files), f"{base}/files")
    reports = cleaning.clean_reports(archive, files).hint("rebalance", "report_date")
    return write_table(reports, f"{base}/reports", ["report_date"])


def fleet_labels(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.fleet_labels(cleaning.canonical_reports(load_archive(spark, path)))


def display_columns(spark: SparkSession, path: str) -> DataFrame:
    archive = load_archive(spark, path)
    return cleaning.display_columns(cleaning.clean_reports(archive))


def vessel_capacity_lookup(spark: SparkSession, path: str) -> DataFrame:
    archive = load_archive(spark, path)
    reports = cleaning.normalize_keys(archive)
    return capacity_lookup_of(reports, archive.vessel_capacities)


def consumption_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Per file, the mean consumption difference that outliers are measured against."""
    archive = load_archive(spark, path)
    fields = ("difference_pct",)
    return baseline_of(cleaning.typed_reports(cleaning.report_cells(archive, fields), fields),
                       current_readable_files(archive.report_files), settings_for(archive))


# --- validation ------------------------------------------------------------------------------

def findings(spark: SparkSession, path: str) -> DataFrame:
    """All findings of all reports at default thresholds."""
    return run_validation(spark, path).findings


def findings_custom_thresholds(spark: SparkSession, path: str, profile: str = "strict") -> DataFrame:
    """All findings with a named threshold profile instead of the defaults."""
    return run_validation(spark, path, profile=profile).findings


def checked_rows(spark: SparkSession, path: str) -> DataFrame:
    return run_validation(spark, path).checked_rows


def generator_load(spark: SparkSession, path: str) -> DataFrame:
    return generator_load_of(run_validation(spark, path).evaluated)


def _rule_query(rule_id: str):
    rule = RULES_BY_ID[rule_id]

    def query(spark: SparkSession, path: str) -> DataFrame:
        archive = load_archive(spark, path)
        found = findings_of_rule(archive, settings_for(archive), rule)
        value = "value_text" if _uses_text(rule_id) else "value_num"
        return found.select("file_id", "source_row", value, "message", "expected", "columns")

    query.__name__ = f"rule_{rule_id.lower()}"
    query.__doc__ = f"Reports flagged by {rule_id} ({rule.issue_type}): {rule.description}"
    return query


# Checks whose finding value is text (a raw cell or a list of names) rather than a number.
TEXT_VALUED_RULES = ("R02", "R10", "R15", "R20", "R25")


def _uses_text(rule_id: str) -> bool:
    return rule_id in TEXT_VALUED_RULES


rule_r02 = _rule_query("R02")
rule_r04 = _rule_query("R04")
rule_r05 = _rule_query("R05")
rule_r06 = _rule_query("R06")
rule_r07 = _rule_query("R07")
rule_r10 = _rule_query("R10")
rule_r11 = _rule_query("R11")
rule_r12 = _rule_query("R12")
rule_r13 = _rule_query("R13")
rule_r14 = _rule_query("R14")
rule_r15 = _rule_query("R15")
rule_r16 = _rule_query("R16")
rule_r18 = _rule_query("R18")
rule_r20 = _rule_query("R20")
rule_r21 = _rule_query("R21")
rule_r22 = _rule_query("R22")
rule_r23 = _rule_query("R23")
rule_r24a = _rule_query("R24A")
rule_r24b = _rule_query("R24B")
rule_r24c = _rule_query("R24C")
rule_r25 = _rule_query("R25")


def validate_reports(spark: SparkSession, path: str) -> DataFrame:
    """The whole validation job. Writes findings, per-report results, skipped-rule advice,
    the column mapping, the per-file summary, the quarantine table and the fingerprint
    manifest with the threshold signature; returns the findings as written."""
    archive = load_archive(spark, path)
    settings = settings_for(archive)
    base = run_dir(spark, "validate_reports")
    v = validate(archive, settings, workspace=f"{base}/work")
    written = write_table(v.findings.hint("rebalance", "report_date"), f"{base}/findings", ["report_date"])
    write_table(v.checked_rows, f"{base}/checked_rows")
    skipped = write_table(v.skipped_rules, f"{base}/skipped_rules")
    write_table(v.mapping.drop("matched_position"), f"{base}/column_mapping")
    write_table(kpis.file_summary(v.files, _scores(v), v.baseline, skipped), f"{base}/file_summary")
    write_table(quarantine_of(archive.report_files), f"{base}/quarantine")
    write_table(
        fingerprints_of(archive.report_files, settings.thresholds)
        .withColumn("run_signature", F.lit(settings.signature())),
        f"{base}/fingerprints",
    )
    return written.select(*v.findings.columns)


# --- aggregates ------------------------------------------------------------------------------

def by_rule(spark: SparkSession, path: str) -> DataFrame:
    return kpis.by_rule(run_validation(spark, path).findings)


def by_issue_type(spark: SparkSession, path: str) -> DataFrame:
    return kpis.by_issue_type(run_validation(spark, path).findings)


def by_severity(spark: SparkSession, path: str) -> DataFrame:
    return kpis.by_severity(run_validation(spark, path).findings)


def status_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.status_summary(_scores(run_validation(spark, path)))


def portfolio_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.portfolio_summary(_scores(run_validation(spark, path)))


def daily_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.daily_kpis(_scores(run_validation(spark, path)))


def scoped_daily_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Daily KPIs with the review screen's default scope: every rule but the sludge checks."""
    chosen = [r for r in RULES_BY_ID if r not in SLUDGE_RULES]
    return kpis.daily_kpis(_scores(run_validation(spark, path), chosen))


def vessel_daily_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.vessel_daily_kpis(_scores(run_validation(spark, path)))


def daily_rule_counts(spark: SparkSession, path: str) -> DataFrame:
    return kpis.daily_rule_counts(run_validation(spark, path).findings)


def rule_vessel_matrix(spark: SparkSession, path: str) -> DataFrame:
    return kpis.rule_vessel_matrix(run_validation(spark, path).findings)


def vessel_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.vessel_summary(_scores(run_validation(spark, path)))


def fleet_summary(spark: SparkSession, path: str) -> DataFrame:
    return kpis.fleet_summary(kpis.vessel_summary(_scores(run_validation(spark, path))))


def headline_kpis(spark: SparkSession, path: str) -> DataFrame:
    return kpis.headline_kpis(_scores(run_validation(spark, path)))


def fleet_overview(spark: SparkSession, path: str) -> DataFrame:
    return kpis.fleet_overview(kpis.vessel_summary(_scores(run_validation(spark, path))))


def file_summary(spark: SparkSession, path: str) -> DataFrame:
    v = run_validation(spark, path)
    return kpis.file_summary(v.files, _scores(v), v.baseline, v.skipped_rules)


def recount_issues(spark: SparkSession, path: str) -> DataFrame:
    """Per report, findings of every rule but the sludge checks, beside the full count."""
    chosen = [r for r in RULES_BY_ID if r not in SLUDGE_RULES]
    return kpis.recount_issues(run_validation(spark, path).evaluated, chosen)


def data_window(spark: SparkSession, path: str) -> DataFrame:
    v = run_validation(spark, path)
    return kpis.data_window(v.reports, v.findings)


def facet_values(spark: SparkSession, path: str) -> DataFrame:
    v = run_validation(spark, path)
    return kpis.facet_values(v.reports, v.findings)


def combine_results(spark: SparkSession, path: str, split_at: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Findings of two separately validated batches (files landed before ``split_at`` and
    the rest), stacked; current versions are judged over the whole archive."""
    archive = load_archive(spark, path)
    settings = settings_for(archive)
    current = current_readable_files(archive.report_files)
    early = validate(archive, settings, current.filter(F.col("landed_at") < F.lit(split_at)))
    late = validate(archive, settings, current.filter(F.col("landed_at") >= F.lit(split_at)))
    return early.findings.unionByName(late.findings)


# --- history -----------------------------------------------------------------------------------

def reporting_gaps(spark: SparkSession, path: str, as_of: dt.date = REVIEW_DATE) -> DataFrame:
    """Days on which a vessel sent no report."""
    cells = cleaning.report_cells(load_archive(spark, path), ("ship_name", "start_gmt"))
    return history.reporting_gaps(cleaning.typed_reports(cells, ()), as_of)


def recurring_issues(spark: SparkSession, path: str) -> DataFrame:
    """Faults that a vessel reports several times in a row."""
    return history.recurring_issues(run_validation(spark, path).evaluated)


def correction_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Findings that a file sent again fixed, left open or brought in."""
    archive = load_archive(spark, path)
    versions = readable_files(archive.report_files)
    return history.correction_outcomes(versions, validate(archive, settings_for(archive), versions).evaluated)


def threshold_impact(spark: SparkSession, path: str) -> DataFrame:
    """Findings that each threshold profile would add and remove. Reports are cleaned once."""
    archive = load_archive(spark, path)
    v, base = run_validation(spark, path), run_dir(spark, "threshold_impact")
    names = sorted(r.profile for r in archive.threshold_profiles.select("profile").distinct().collect())
    for name in names:
        settings = settings_for(archive, name)
        evaluated = v.evaluated if name == "default" else checked_reports(
            v.reports, v.files, v.mapping, baseline_of(v.reports, v.files, settings), archive.vessel_capacities, settings)
        evaluated.select(F.lit(name).alias("profile"), "file_id", "source_row",
                         F.explode("issues.rule_id").alias("rule_id")).write.mode("append").parquet(base)
    return history.threshold_impact(spark.read.parquet(base), [name for name in names if name != "default"])


# --- review of the checks and the reports' own values --------------------------------------------

def rule_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Reports of each vessel that a rule passed only because values are missing."""
    v = run_validation(spark, path)
    context = attach_capacities(v.reports.join(v.baseline, "file_id", "left"), load_archive(spark, path).vessel_capacities)
    return coverage.rule_coverage(context, v.evaluated, v.settings)


def suggest_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Limits that would flag at most one in a hundred of the archive's own values."""
    archive = load_archive(spark, path)
    fields = tuple(dict.fromkeys(limit.measure for limit in values.LIMITS))
    cells = cleaning.report_cells(archive, (*fields, "state_name", "report_type"))
    return values.suggest_thresholds(cleaning.typed_reports(cells, fields), settings_for(archive).thresholds)


def unusual_values(spark: SparkSession, path: str) -> DataFrame:
    """Values far from what the same vessel usually reports."""
    cells = cleaning.report_cells(load_archive(spark, path), (*MEASURE_FIELDS, "ship_name", "state_name", "report_type"))
    reports = write_table(cleaning.typed_reports(cells), f"{run_dir(spark, 'unusual_values')}/reports")
    return values.unusual_values(reports)


def overlapping_reports(spark: SparkSession, path: str) -> DataFrame:
    """Reports of one vessel that cover the same time."""
    cells = cleaning.report_cells(load_archive(spark, path), ("ship_name", "start_gmt", "end_gmt"))
    return history.overlapping_reports(cleaning.typed_reports(cells, ()))


def unknown_headers(spark: SparkSession, path: str) -> DataFrame:
    """Sheet headers that no alias recognises, and what is lost by it."""
    archive = load_archive(spark, path)
    files = current_readable_files(archive.report_files)
    return unknown_of(files, archive.sheet_headers, archive.field_aliases, cleaning.report_cells(archive, ()))


# --- rankings --------------------------------------------------------------------------------

def top_issue_types(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return ranking.top_issue_types(kpis.by_issue_type(run_validation(spark, path).findings), k)


def top_vessels(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    return ranking.top_vessels(kpis.vessel_summary(_scores(run_validation(spark, path))), k)


def top_fleets(spark: SparkSession, path: str, k: int = 15) -> DataFrame:
    vessels = kpis.vessel_summary(_scores(run_validation(spark, path)))
    return ranking.top_fleets(kpis.fleet_summary(vessels), k)


def vessels_needing_attention(spark: SparkSession, path: str, k: int = 8) -> DataFrame:
    return ranking.vessels_needing_attention(kpis.vessel_summary(_scores(run_validation(spark, path))), k)


# --- scopes ----------------------------------------------------------------------------------

def scope_rules(spark: SparkSession, path: str,
                issue_types: tuple[str, ...] = ("Date", "DG Hours", "Multiple DGs")) -> DataFrame:
    return scope.scope_rules(run_validation(spark, path).findings, list(issue_types))


def scope_rules_by_keyword(spark: SparkSession, path: str,
                           keywords: tuple[str, ...] = tuple(SLUDGE_KEYWORDS)) -> DataFrame:
    return scope.hide_rules_by_keyword(run_validation(spark, path).findings, list(keywords))


def scope_states(spark: SparkSession, path: str,
                 states: tuple[str, ...] = ("Sea Passage", "Anchorage")) -> DataFrame:
    return scope.scope_states(run_validation(spark, path).findings, list(states))


def scope_fleet(spark: SparkSession, path: str, fleet: str = "Fleet 3") -> DataFrame:
    return scope.scope_fleet(run_validation(spark, path).findings, fleet)


def scope_vessel(spark: SparkSession, path: str, vessel: str | None = None) -> DataFrame:
    """Findings of one vessel; by default the first in the table of vessel ratings."""
    if vessel is None:
        vessel = load_archive(spark, path).vessel_capacities.orderBy("position").first().vessel
    return scope.scope_vessel(run_validation(spark, path).findings, vessel)


def filter_findings(spark: SparkSession, path: str,
                    issue_types: tuple[str, ...] = ("Date", "SFOC", "Low MGO ROB", "Multiple DGs"),
                    severities: tuple[str, ...] = ("High", "Medium"),
                    report_types: tuple[str, ...] = ()) -> DataFrame:
    return scope.filter_findings(run_validation(spark, path).findings, list(issue_types),
                                 list(severities), list(report_types))


def findings_on_days(spark: SparkSession, path: str, days: int = 2) -> DataFrame:
    v = run_validation(spark, path)
    return scope.findings_on_days(v.findings, v.reports, days)


def findings_last_n_days(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    return scope.findings_last_n_days(run_validation(spark, path).findings, days)


def findings_table(spark: SparkSession, path: str) -> DataFrame:
    return scope.findings_table(run_validation(spark, path).findings)


# --- messages and exports --------------------------------------------------------------------

def issue_messages(spark: SparkSession, path: str) -> DataFrame:
    return messages.issue_messages(run_validation(spark, path).findings)


def numbered_issue_messages(spark: SparkSession, path: str) -> DataFrame:
    return messages.numbered_issue_messages(run_validation(spark, path).findings).drop("chunk")


def issue_message_digest(spark: SparkSession, path: str) -> DataFrame:
    return messages.issue_message_digest(run_validation(spark, path).findings)


def issue_bullets(spark: SparkSession, path: str) -> DataFrame:
    return messages.issue_bullets(run_validation(spark, path).findings)


def captain_messages(spark: SparkSession, path: str) -> DataFrame:
    v = run_validation(spark, path)
    return messages.captain_messages(v.reports, v.findings)


def summary_bullets(spark: SparkSession, path: str) -> DataFrame:
    return _summary(run_validation(spark, path))


def _summary(v: Validation) -> DataFrame:
    types = ranking.top_issue_types(kpis.by_issue_type(v.findings), 8)
    attention = ranking.vessels_needing_attention(kpis.vessel_summary(_scores(v)), 8)
    return messages.summary_bullets(types, attention)


def message_templates(spark: SparkSession, path: str) -> DataFrame:
    v = run_validation(spark, path)
    return messages.message_templates(_scores(v), messages.issue_bullets(v.findings), _summary(v))


def export_findings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Findings with their follow-up messages as a CSV export; returns the files read back."""
    msgs = messages.issue_messages(run_validation(spark, path).findings)
    return write_csv_with_bom(msgs, f"{run_dir(spark, 'export_findings_csv')}/findings")


def export_messages_text(spark: SparkSession, path: str) -> DataFrame:
    """Each vessel's letter as its own text file (``Subject:`` line, blank line, body)."""
    v = run_validation(spark, path)
    letters = messages.captain_messages(v.reports, v.findings).select(
        "vessel_scope",
        F.concat(F.lit("Subject: "), F.col("email_subject"), F.lit("\n\n"),
                 F.col("copy_paste_message")).alias("text"),
    )
    return write_text_per_group(letters, "vessel_scope", "text",
                                f"{run_dir(spark, 'export_messages_text')}/letters")


def review_tables(v: Validation, rule_ids: list[str] | None = None) -> dict[str, DataFrame]:
    """The twelve review tables of one validation run (all rules unless ``rule_ids``).

    The letter on all vessels has every finding, so it is kept in parts."""
    spark = v.reports.sparkSession
    found = v.findings if rule_ids is None else findings_of(v.evaluated, kpis.scoped_issues(rule_ids))
    scores = _scores(v, rule_ids)
    letter = messages.captain_message_parts(v.reports, found, one_scope=scope.ALL_VESSELS)
    return {
        "summary": kpis.portfolio_summary(scores),
        "captain_message": letter,
        "recent_errors": found,
        "daily_kpis": kpis.daily_kpis(scores),
        "by_severity": kpis.by_severity(found),
        "status_summary": kpis.status_summary(scores),
        "by_rule": kpis.by_issue_type(found),
        "errors": messages.issue_messages(found),
        "checked_rows": checked_rows_of(v.evaluated),
        "skipped_rules": v.skipped_rules,
        "rules": rule_catalog(spark),
        "column_mapping": v.mapping.drop("matched_position"),
    }


def export_report_bundle(spark: SparkSession, path: str) -> DataFrame:
    """Write the twelve review tables for the whole archive; one row per table written."""
    v = run_validation(spark, path)
    return write_bundle(review_tables(v), f"{run_dir(spark, 'export_report_bundle')}/bundle")


def fleet_quality_report(spark: SparkSession, path: str,
                         hidden_keywords: tuple[str, ...] = tuple(SLUDGE_KEYWORDS),
                         states: tuple[str, ...] | None = None, fleet: str | None = None,
                         vessel: str | None = None) -> DataFrame:
    """The scoped review job: rule scope (sludge checks hidden by default), then state, fleet
    and vessel scopes; writes every KPI table, ranking and letter of that scope and returns
    one row per table written."""
    v = run_validation(spark, path)
    kept_types = [r.issue_type for r in RULES_BY_ID.values()
                  if not any(k.lower() in r.issue_type.lower() for k in hidden_keywords)]
    chosen = [r.rule_id for r in RULES_BY_ID.values() if r.issue_type in kept_types]
    evaluated = v.evaluated
    if states is not None:
        evaluated = evaluated.filter(cleaning.strip_ws(F.col("state_name")).isin(list(states)))
    if fleet is not None and fleet != scope.ALL_FLEETS:
        evaluated = evaluated.filter(cleaning.fleet_label(F.col("fleet")) == F.lit(fleet))
    scoped = Validation(v.settings, v.files, v.reports, v.mapping, v.baseline, evaluated)
    scores = _scores(scoped, chosen)
    vessels = kpis.vessel_summary(scores)
    if vessel is not None and vessel != scope.ALL_VESSELS:
        evaluated = scope.scope_vessel(evaluated, vessel)
        scoped = Validation(v.settings, v.files, v.reports, v.mapping, v.baseline, evaluated)
        scores = _scores(scoped, chosen)
    found = findings_of(evaluated, kpis.scoped_issues(chosen))
    tables = review_tables(scoped, chosen)
    tables.update({
        "vessel_summary": vessels,
        "fleet_summary": kpis.fleet_summary(vessels),
        "headline_kpis": kpis.headline_kpis(scores),
        "top_issue_types": ranking.top_issue_types(kpis.by_issue_type(found)),
        "top_vessels": ranking.top_vessels(vessels),
        "top_fleets": ranking.top_fleets(kpis.fleet_summary(vessels)),
        "vessels_needing_attention": ranking.vessels_needing_attention(vessels),
        "captain_messages": messages.captain_message_parts(evaluated, found),
    })
    return write_bundle(tables, f"{run_dir(spark, 'fleet_quality_report')}/report")
