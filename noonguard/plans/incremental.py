"""Validation that keeps its results and validates only what changed since the last run.

A store is a folder with four tables. ``findings`` and ``sums`` have one part for each run, with the
findings and the KPI sums of the files validated in it. They know a file by its content, not by its
id, so a file that lands again unchanged keeps its results, and its present id is attached on reading.
``manifest`` lists for each turn the files that counted then and the run that holds their results.
``turns`` has one row for each finished turn, also for one in which no file counted. It is written
last, so a run that stops early changes nothing: the next one starts from the last finished turn.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..config import RunSettings
from ..operators import kpis
from ..operators.cleaning import MAX_BROADCAST_FILES
from ..operators.files import current_readable_files
from ..operators.validation import FINDING_COLUMNS, validate
from ..session import broadcast_if_fits, read_if_written, run_dir
from ..sources.tables import Archive, load_archive
from .archive import settings_for

#: What a file is known by.
CONTENT = ("file_name", "byte_length", "content_md5")

TURNS = "turn int, signature string"
MANIFEST = "file_id bigint, content string, run string, turn int"
FINDINGS = (
    "content string, source_row bigint, file_name string, excel_row bigint, report_id string, ship_name string, "
    "fleet string, report_type string, start_gmt timestamp_ntz, report_date date, state_name string, rule_id string, "
    "issue_type string, severity string, message string, value string, expected string, columns string, run string"
)
SUMS = "content string, report_date date, fleet string, vessel string, " + ", ".join(
    f"{name} bigint" for name in kpis.SUMS) + ", run string"


def last_turn(spark: SparkSession, store: str) -> Row | None:
    """``turn`` and ``signature`` of the last finished run."""
    turns = read_if_written(spark, TURNS, f"{store}/turns")
    return None if turns is None else turns.orderBy(F.desc("turn")).first()


def counted_files(spark: SparkSession, store: str) -> DataFrame:
    """The files that count after the last finished run, with the run that holds their results."""
    turn = last_turn(spark, store)
    files = spark.read.schema(MANIFEST).parquet(f"{store}/manifest")
    return files.where(F.col("turn") == turn.turn).drop("turn")


def stored_results(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """Rows of the table ``name`` for the files that count, with their present ``file_id``."""
    files = broadcast_if_fits(counted_files(spark, store), MAX_BROADCAST_FILES)
    return spark.read.schema(schema).parquet(f"{store}/{name}").join(files, ["content", "run"])


def stored_findings(spark: SparkSession, store: str) -> DataFrame:
    """The findings of all files that count after the last finished run."""
    return stored_results(spark, store, "findings", FINDINGS).select(*FINDING_COLUMNS)


def stored_daily_kpis(spark: SparkSession, store: str) -> DataFrame:
    """Daily KPIs of all files that count, added up from the sums of each file."""
    sums = stored_results(spark, store, "sums", SUMS).where("report_date IS NOT NULL")
    return kpis.daily_rates(kpis.added_up(sums, "report_date"))


def stored_vessel_summary(spark: SparkSession, store: str) -> DataFrame:
    """The vessel summary of all files that count, added up from the sums of each file."""
    return kpis.vessel_rates(kpis.added_up(stored_results(spark, store, "sums", SUMS), "fleet", "vessel"))


def revalidate(archive: Archive, settings: RunSettings, store: str) -> DataFrame:
    """Bring the results in ``store`` up to date with ``archive`` and return the findings.

    A file is validated if the last turn has no results for the same name, size and content under
    the same thresholds and review date, and only the rows of such files are read. Files that a newer
    version replaced drop out of the manifest, and so do their findings.
    """
    spark = archive.report_files.sparkSession
    run, signature, before = uuid.uuid4().hex, settings.signature(), last_turn(spark, store)
    content = F.sha2(F.to_json(F.struct(*CONTENT)), 256).alias("content")
    files = current_readable_files(archive.report_files).join(
        archive.report_files.select("file_id", content).distinct(), "file_id")
    if before is None or before.signature != signature:
        known = spark.createDataFrame([], "content string, run string")
    else:
        known = counted_files(spark, store).select("content", "run").distinct()
    changed = files.join(known, "content", "left_anti")
    validation = validate(archive.rows_of(changed), settings, changed)
    contents = broadcast_if_fits(validation.files.select("file_id", "content"), MAX_BROADCAST_FILES)
    results = {"findings": validation.findings, "sums": kpis.file_sums(kpis.report_scores(validation.evaluated))}
    for name, rows in results.items():
        rows.join(contents, "file_id").drop("file_id").withColumn("run", F.lit(run)).write.mode(
            "append").partitionBy("run").parquet(f"{store}/{name}")
    turn = before.turn + 1 if before else 0
    files.join(known, "content", "left").select("file_id", "content", F.coalesce("run", F.lit(run)).alias("run")).withColumn(
        "turn", F.lit(turn)).write.mode("append").partitionBy("turn").parquet(f"{store}/manifest")
    spark.createDataFrame([(turn, signature)], TURNS).write.mode("append").parquet(f"{store}/turns")
    return stored_findings(spark, store)


def revalidate_changed(spark: SparkSession, path: str,
                       seen_until: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Two runs over one archive: the files landed before ``seen_until``, then all of them."""
    archive = load_archive(spark, path)
    settings, store = settings_for(archive), run_dir(spark, "revalidate_changed")
    earlier = archive.report_files.where(F.col("landed_at") < F.lit(seen_until))
    revalidate(archive.restrict_files(earlier), settings, store)
    return revalidate(archive, settings, store)
