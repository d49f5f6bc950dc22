"""Jobs on whole workbooks as they landed: from the bytes of each file to its cells and findings.

Every workbook is a file of its own, known by its ``workbook_id``. Files are decoded once and their
rows written; from there on they go the way of landed report rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import FIELDS
from ..operators.cleaning import MAX_BROADCAST_FILES, typed_reports
from ..operators.columns import resolve_columns
from ..operators.validation import of_reports
from ..session import broadcast_if_fits, run_dir, write_table
from ..sources.tables import load_archive
from ..sources.workbooks import read_workbooks, sheet_rows
from .archive import settings_for


@dataclass(frozen=True)
class LandedSheets:
    """Decoded workbooks: the readable ``files``, their ``headers`` and ``rows``, and what could not be read."""

    files: DataFrame
    headers: DataFrame
    rows: DataFrame
    quarantine: DataFrame


def landed_sheets(workbooks: DataFrame, folder: str) -> LandedSheets:
    """Decode ``workbooks`` into ``folder``. Rows read before a file turned out to be damaged are left out.

    Of headers with the same text the first counts.
    """
    decoded = write_table(sheet_rows(workbooks).withColumnRenamed("workbook_id", "file_id"), f"{folder}/sheets")
    files = decoded.where("excel_row = 0").select("file_id", "file_name", "sheet_name")
    rows = decoded.where("excel_row > 0").join(files.select("file_id"), "file_id", "left_semi")
    headers = (
        rows.where("excel_row = 1").select("file_id", F.explode("cells").alias("position", "header"))
        .groupBy("file_id", "header").agg(F.min("position").alias("position"))
    )
    quarantine = decoded.where("problem IS NOT NULL").select(F.col("file_id").alias("workbook_id"), "file_name", "problem")
    return LandedSheets(files, headers, rows.where("excel_row > 1"), quarantine)


def sheet_reports(sheets: LandedSheets, mapping: DataFrame) -> DataFrame:
    """Reports as raw text of the 35 fields, each from the column whose header binds to it."""
    places = mapping.groupBy("file_id").agg(
        *[F.max(F.when(F.col("column_key") == field, F.col("matched_position"))).alias(f"_at_{field}") for field in FIELDS])
    return sheets.rows.join(broadcast_if_fits(places, MAX_BROADCAST_FILES), "file_id").select(
        "file_id", F.col("excel_row").alias("source_row"), "excel_row", "file_name", "sheet_name",
        *[F.try_element_at("cells", F.col(f"_at_{field}")).alias(field) for field in FIELDS])


def ingest_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Every cell below the headers of every readable workbook, with its file, sheet, row and header.

    The header is null for columns that have none, or only repeat one to their left.
    """
    sheets = landed_sheets(read_workbooks(spark, path), run_dir(spark, "ingest_workbooks"))
    cells = sheets.rows.select("file_id", "file_name", "sheet_name", "excel_row", F.explode("cells").alias("position", "value"))
    return cells.join(sheets.headers, ["file_id", "position"], "left").select(
        F.col("file_id").alias("workbook_id"), "file_name", "sheet_name", "excel_row", "position", "header", "value")


def validate_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Validate whole workbooks. Writes findings, every report with its issue count, skipped rules, the
    column mapping and the unreadable workbooks; returns the findings as written."""
    archive, base = load_archive(spark, path), run_dir(spark, "validate_workbooks")
    sheets = landed_sheets(read_workbooks(spark, path), base)
    archive = replace(archive, sheet_headers=sheets.headers)
    mapping = write_table(resolve_columns(sheets.files, sheets.headers, archive.field_aliases), f"{base}/column_mapping")
    reports = write_table(typed_reports(sheet_reports(sheets, mapping)), f"{base}/reports")
    v = of_reports(archive, settings_for(archive), sheets.files, reports,
                   lambda checked: write_table(checked, f"{base}/evaluated"))
    write_table(v.checked_rows, f"{base}/checked_rows")
    write_table(v.skipped_rules, f"{base}/skipped_rules")
    write_table(sheets.quarantine, f"{base}/quarantine")
    found = v.findings.join(broadcast_if_fits(sheets.files.select("file_id", "sheet_name"), MAX_BROADCAST_FILES), "file_id")
    return write_table(found.select(
        F.col("file_id").alias("workbook_id"), "file_name", "sheet_name", "excel_row", "ship_name", "report_date",
        "rule_id", "issue_type", "severity", "message", "value", "expected"), f"{base}/findings")
