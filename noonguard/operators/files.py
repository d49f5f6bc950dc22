"""File-level operators: current versions, readability, quarantine and fingerprints.

A file path may land several times; the latest ``landed_at`` (ties to the larger ``file_id``)
is its current version. A file is readable when its bytes start with the ZIP signature ``PK``
and the decoder found a sheet. All of these work on ``report_files``, one row per landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import Thresholds

ZIP_SIGNATURE = bytes([0x50, 0x4B])


def starts_with_zip_signature(head: Column) -> Column:
    return F.coalesce(F.substring(head, 1, 2) == F.lit(bytearray(ZIP_SIGNATURE)), F.lit(False))


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", raw.cast("string"))


def is_readable(files: DataFrame) -> Column:
    return starts_with_zip_signature(files.head_bytes) & files.sheet_name.isNotNull()


def with_current_flag(files: DataFrame) -> DataFrame:
    """Add ``is_current``: the latest landing of each ``file_name``.

    One aggregate per path (partial aggregation first), joined back on the path; no window
    holds all landings of a busy path in one task.
    """
    latest = files.groupBy("file_name").agg(
        F.max(F.struct("landed_at", "file_id")).getField("file_id").alias("_current_id")
    )
    return (
        files.join(latest, "file_name", "left")
        .withColumn("is_current", F.col("file_id") == F.col("_current_id"))
        .drop("_current_id")
    )


def readable_files(files: DataFrame) -> DataFrame:
    """All versions of the files that can be validated; columns as in ``current_readable_files``."""
    return files.filter(is_readable(files)).select("file_id", "file_name", "sheet_name", "landed_at")


def current_readable_files(files: DataFrame) -> DataFrame:
    """The files whose reports are validated: current version and readable.

    Columns: file_id, file_name, sheet_name, landed_at.
    """
    flagged = with_current_flag(files)
    return flagged.filter(F.col("is_current") & is_readable(flagged)).select(
        "file_id", "file_name", "sheet_name", "landed_at"
    )


def quarantine_files(files: DataFrame) -> DataFrame:
    """Landed files that cannot be validated, with the reason and a text preview.

    ``not_a_workbook`` when the bytes do not start with ``PK`` (the preview is the head decoded
    as UTF-8 with invalid bytes replaced), else ``unreadable_workbook`` when no sheet was read.
    """
    zip_ok = starts_with_zip_signature(F.col("head_bytes"))
    reason = F.when(~zip_ok, F.lit("not_a_workbook")).when(
        F.col("sheet_name").isNull(), F.lit("unreadable_workbook")
    )
    return (
        files.select(
            "file_id", "file_name",
            reason.alias("reason"),
            F.when(~zip_ok, utf8_text(F.col("head_bytes"))).alias("preview"),
        )
        .filter(F.col("reason").isNotNull())
    )


def source_fingerprints(files: DataFrame, thresholds: Thresholds) -> DataFrame:
    """One row per landing: identity, size, content digest, currency and the threshold signature."""
    return with_current_flag(files).select(
        "file_id", "file_name", "byte_length", "content_md5",
        F.col("is_current"),
        F.lit(thresholds.signature()).alias("config_signature"),
    )
