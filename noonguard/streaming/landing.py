"""Validates landed files as a stream, keeping the stored findings equal to a full run.

The stream reads the list of landed files. Each micro-batch adds its files to the list in the store
and revalidates what is new. Both steps may be repeated: a file listed twice counts once, and a file
already validated is not validated again. So a stream that stops goes on from its checkpoint without
losing or doubling a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunSettings
from ..operators.files import quarantine_files
from ..plans.archive import settings_for
from ..plans.incremental import revalidate, stored_findings
from ..session import run_dir
from ..sources.tables import REPORT_FILES_SCHEMA, Archive, load_archive


def validate_landing(archive: Archive, settings: RunSettings, landing: str, store: str) -> DataFrame:
    """Validate all files listed in the folder ``landing`` that are new to ``store``.

    ``landing`` holds Parquet files with rows like ``report_files``; ``archive`` has their headers
    and rows. Unreadable files are listed in ``store``/quarantine, once for each time that their batch
    was tried. Returns the stored findings.
    """
    spark = archive.report_files.sparkSession

    def validate_batch(batch: DataFrame, number: int) -> None:
        quarantine_files(batch).write.mode("append").parquet(f"{store}/quarantine")
        batch.write.mode("append").parquet(f"{store}/landed")
        landed = batch.sparkSession.read.parquet(f"{store}/landed").dropDuplicates(["file_id"])
        revalidate(archive.restrict_files(landed), settings, store)

    (
        spark.readStream.schema(REPORT_FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        .writeStream.foreachBatch(validate_batch).option("checkpointLocation", f"{store}/progress")
        .trigger(availableNow=True).start().awaitTermination()
    )
    return stored_findings(spark, store)


def replay(report_files: DataFrame, landing: str, cuts: list[dt.datetime]) -> None:
    """List ``report_files`` in ``landing`` in the order in which they landed, one part up to each cut."""
    part = F.lit(0)
    for cut in cuts:
        part = part + (F.col("landed_at") >= F.lit(cut)).cast("int")
    for number in range(len(cuts) + 1):
        report_files.where(part == number).coalesce(1).write.mode("append").parquet(landing)


def validate_stream(spark: SparkSession, path: str) -> DataFrame:
    """Replay the landed files of an archive as a stream, half a year at a time."""
    archive, store = load_archive(spark, path), run_dir(spark, "validate_stream")
    replay(archive.report_files, f"{store}/landing", [dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1)])
    return validate_landing(archive, settings_for(archive), f"{store}/landing", store)
