"""The validation job: clean reports, bind headers, attach per-file and per-vessel context,
run the checks, and expose findings and per-report results.

Join plan. Reports are the only large table. Everything joined to them is small and keyed
by file or vessel: per-file context (bound headers and the consumption baseline, one row per
file) and the capacity table. They are broadcast while they are small, or else joined by shuffle, where
adaptive execution splits a file that holds a large share of rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import MEASURE_FIELDS, RULES, Rule
from ..config import RunSettings
from ..functions.display import shortest_decimal
from ..sources.tables import Archive
from ..session import fits, read_if_written, run_dir, write_table
from .cleaning import SEA_NOTE, clean_reports, report_cells, typed_reports
from .columns import bound_headers, resolve_columns, skipped_rules
from .files import current_readable_files
from .rules import PACKED_HEADERS, evaluate, evaluate_rule, finding_column
from .vessels import attach_capacities

#: Headers and baselines of up to this many files, about 1 KB each, are broadcast to their reports.
MAX_BROADCAST_CONTEXTS = 100_000

LINEAGE = (
    "file_id", "source_row", "file_name", "sheet_name", "excel_row",
    "report_id", "ship_name", "vessel_key", "fleet", "report_type",
    "start_gmt", "end_gmt", "report_date", "state_name", "is_sea",
)

FINDING_COLUMNS = (
    "file_id", "source_row", "file_name", "excel_row", "report_id", "ship_name", "fleet",
    "report_type", "start_gmt", "report_date", "state_name", "rule_id", "issue_type",
    "severity", "message", "value", "expected", "columns",
)


def consumption_baseline(reports: DataFrame, files: DataFrame, settings: RunSettings) -> DataFrame:
    """Per file: mean and count of non-zero ``difference_pct`` within the clean band.

    Over all reports of the file, sea or not. Files without such values get a null mean and a
    zero count. Partial aggregation keeps a busy file cheap.
    """
    t = settings.thresholds
    x = F.col("difference_pct")
    clean = F.when(
        (x != 0) & (x >= t["difference_pct_clean_min"]) & (x <= t["difference_pct_clean_max"]), x
    )
    stats = reports.groupBy("file_id").agg(
        F.avg(clean).alias("baseline_mean"), F.count(clean).alias("baseline_count")
    )
    return files.select("file_id").join(stats, "file_id", "left").select(
        "file_id", "baseline_mean", F.coalesce("baseline_count", F.lit(0)).cast("bigint").alias(
            "baseline_count"
        ),
    )


@dataclass(frozen=True)
class Validation:
    """Lazy results of one validation run."""

    settings: RunSettings
    files: DataFrame
    reports: DataFrame
    mapping: DataFrame
    baseline: DataFrame
    evaluated: DataFrame

    @property
    def findings(self) -> DataFrame:
        return findings_of(self.evaluated)

    @property
    def checked_rows(self) -> DataFrame:
        return checked_rows_of(self.evaluated)

    @property
    def skipped_rules(self) -> DataFrame:
        return skipped_rules(self.mapping, self.files)


def validate(
    archive: Archive, settings: RunSettings, files: DataFrame | None = None,
    workspace: str | None = None,
) -> Validation:
    """Validate the reports of ``files`` (default: every readable current file).

    The file list, the clean report table and the evaluated reports (one row per report with
    its fired findings) are written under ``workspace`` (default: a fresh folder under the
    shared folder) and everything after reads them back: the raw sheet rows are shuffled once
    and the checks run once per run, whatever is derived from them.
    """
    spark = archive.report_files.sparkSession
    base = workspace or run_dir(spark, "validation")
    if files is None:
        files = current_readable_files(archive.report_files)
    files = write_table(files, f"{base}/files")
    reports = write_table(clean_reports(archive, files), f"{base}/reports")
    return of_reports(archive, settings, files, reports, lambda checked: write_table(checked, f"{base}/evaluated"))


def of_reports(archive: Archive, settings: RunSettings, files: DataFrame, reports: DataFrame,
               evaluate: Callable[[DataFrame], DataFrame]) -> Validation:
    """The validation of clean ``reports``; ``evaluate`` stores their checked form, or reads it instead."""
    mapping = resolve_columns(files, archive.sheet_headers, archive.field_aliases)
    baseline = consumption_baseline(reports, files, settings)
    checked = checked_reports(reports, files, mapping, baseline, archive.vessel_capacities, settings)
    return Validation(settings, files, reports, mapping, baseline, evaluate(checked))


def stored_validation(archive: Archive, settings: RunSettings, store: str) -> Validation:
    """The validation kept in the folder ``store``, which is of this archive and these settings.

    The first call validates and lists its tables last, so a run that stops early leaves nothing that
    counts. Later calls read the tables and validate nothing.
    """
    spark = archive.report_files.sparkSession
    done = f"{store}/done"
    finished = read_if_written(spark, "tables string", done)
    if finished is None or not (tables := finished.agg(F.max("tables")).first()[0]):
        tables = f"{store}/{uuid.uuid4().hex}"
        validation = validate(archive, settings, workspace=tables)
        spark.createDataFrame([(tables,)], "tables string").write.mode("append").parquet(done)
        return validation

    files, reports = (spark.read.parquet(f"{tables}/{name}") for name in ("files", "reports"))
    return of_reports(archive, settings, files, reports,
                      lambda checked: spark.read.schema(checked.schema).parquet(f"{tables}/evaluated"))


def with_file_context(reports: DataFrame, per_file: DataFrame, files: DataFrame) -> DataFrame:
    """Reports with the columns of ``per_file``, which has one row for each of ``files`` at most.

    Spark cannot foresee how small that table is, and would move and sort all reports for it.
    """
    if fits(files, MAX_BROADCAST_CONTEXTS):
        per_file = F.broadcast(per_file)
    return reports.join(per_file, "file_id", "left")


def checked_reports(reports: DataFrame, files: DataFrame, mapping: DataFrame, baseline: DataFrame,
                    capacities: DataFrame, settings: RunSettings) -> DataFrame:
    """Clean reports with the findings of all checks at ``settings``."""
    headers = bound_headers(mapping)
    packed = F.struct(*[name for name in headers.columns if name != "file_id"]).alias(PACKED_HEADERS)
    per_file = headers.select("file_id", packed).join(baseline, "file_id", "right")
    context = attach_capacities(with_file_context(reports, per_file, files), capacities)
    return evaluate(context, settings, keep=list(LINEAGE))


def findings_of_rule(archive: Archive, settings: RunSettings, rule: Rule) -> DataFrame:
    """The findings of one rule, from the fields that it reads; columns as in ``rule_findings``.

    Nothing is written, and of the report rows only those fields and the two that tell sea reports
    are parsed and moved.
    """
    fields = tuple(dict.fromkeys((*rule.inputs, "state_name", "report_type")))
    measures = tuple(f for f in fields if f in MEASURE_FIELDS)
    files = current_readable_files(archive.report_files)
    reports = typed_reports(report_cells(archive, fields), measures)
    mapping = resolve_columns(files, archive.sheet_headers, archive.field_aliases)
    per_file = bound_headers(mapping.where(F.col("column_key").isin(*rule.inputs)), rule.inputs)
    if rule.rule_id == "R21":
        per_file = per_file.join(consumption_baseline(reports, files, settings), "file_id")
    context = reports.join(per_file, "file_id", "left")
    if rule.rule_id == "R25":
        context = attach_capacities(context, archive.vessel_capacities)
    return rule_findings(evaluate_rule(context, settings, rule, ["file_id", "source_row"]), rule.rule_id)


def text_or_empty(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit("")).alias(c)


def findings_of(evaluated: DataFrame, issues: Column | None = None) -> DataFrame:
    """One row per (report, fired rule) with lineage and display texts."""
    issues = F.col("issues") if issues is None else issues
    f = F.col("f")
    return evaluated.select(
        "file_id", "source_row", "file_name", "excel_row",
        *[text_or_empty(c) for c in ("report_id", "ship_name", "fleet", "report_type")],
        "start_gmt", "report_date", text_or_empty("state_name"),
        F.explode(issues).alias("f"),
    ).select(
        *FINDING_COLUMNS[:11],
        f.rule_id.alias("rule_id"), f.issue_type.alias("issue_type"), f.severity.alias("severity"),
        f.message.alias("message"),
        F.coalesce(f.value_text, shortest_decimal(f.value_num)).alias("value"),
        f.expected.alias("expected"), f.columns.alias("columns"),
    )


def rule_findings(evaluated: DataFrame, rule_id: str) -> DataFrame:
    """The findings of one rule with its raw value: file_id, source_row, value_num or
    value_text, message, expected, columns."""
    rule = next(r for r in RULES if r.rule_id == rule_id)
    f = F.col(finding_column(rule))
    return evaluated.filter(f.isNotNull()).select(
        "file_id", "source_row", f.value_num.alias("value_num"), f.value_text.alias("value_text"),
        f.message.alias("message"), f.expected.alias("expected"), f.columns.alias("columns"),
    )


def checked_rows_of(evaluated: DataFrame) -> DataFrame:
    """Every report with its scope, generator diagnostics and one message column per rule."""
    by_rule = F.map_from_entries(F.transform("issues", lambda x: F.struct(x["rule_id"], x["message"])))
    messages = [
        F.coalesce(F.try_element_at("_messages", F.lit(r.rule_id)), F.lit("")).alias(f"issue_{r.column_suffix}")
        for r in RULES
    ]
    count = F.size("issues").cast("int")
    combined = F.when(count == 0, F.lit("OK")).otherwise(
        F.array_join(F.transform("issues", lambda x: x.getField("message")), " & ")
    )
    return evaluated.withColumn("_messages", by_rule).select(
        "file_id", "source_row", "file_name", "excel_row", "report_id", "ship_name", "fleet",
        "report_type", "start_gmt", "state_name",
        F.when(F.col("is_sea"), "Sea").otherwise("Not sea").alias("scope"),
        "multiple_dgs_running_count", "multiple_dgs_load_ratio_sum", "multiple_dgs_limit",
        "multiple_dgs_status",
        *messages,
        count.alias("issue_count"),
        combined.alias("combined_issues"),
        F.when(F.col("is_sea"), F.lit("")).otherwise(F.lit(SEA_NOTE)).alias("notes"),
    )


def generator_load_of(evaluated: DataFrame) -> DataFrame:
    return evaluated.select(
        "file_id", "source_row", "multiple_dgs_running_count", "multiple_dgs_load_ratio_sum",
        "multiple_dgs_limit", "multiple_dgs_status",
    )
