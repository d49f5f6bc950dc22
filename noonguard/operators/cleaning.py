"""From landed sheet rows to the typed canonical report table.

Rows are deduplicated (a row delivered twice counts once), empty rows dropped, and the rest
numbered per file as a spreadsheet shows them. Measures are parsed, timestamps read, the sea
scope and lookup keys derived. The big table moves across the network once: it is
hash-partitioned by (file_id, row bucket), where a bucket holds at most ``BUCKET_ROWS``
consecutive sheet rows, so neither deduplication nor numbering ever puts a whole large file in
one task. Only files with more than one bucket need offsets, and only their rows are counted for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import FIELDS, MEASURE_FIELDS, TEXT_FIELDS
from ..functions.dates import parse_timestamp, with_parsed_timestamps
from ..functions.display import day_month_year, fixed, minute_text, pct
from ..functions.fleets import fleet_label, fleet_sort_key
from ..functions.numbers import parse_number, with_parsed_numbers
from ..functions.text import is_blank, report_key, strip_ws, vessel_key
from ..session import fits
from .files import current_readable_files

BUCKET_ROWS = 1 << 16

# Below this many files, per-file tables are broadcast to the report rows.
MAX_BROADCAST_FILES = 200_000

SEA_NOTE = "Not sea passage / sea-only checks skipped"


def any_field_present(fields=FIELDS) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in fields])


def bucket() -> Column:
    return F.expr(f"source_row DIV {BUCKET_ROWS}").alias("_bucket")


def bucket_offsets(rows: DataFrame) -> DataFrame | None:
    """Kept rows before each bucket of the files with more than one; none if there is no such file.

    Most sheets end before the first bucket does. The scan for longer ones reads the two columns that
    its filter lets through.
    """
    long = rows.where(F.col("source_row") >= BUCKET_ROWS)
    if long.isEmpty():
        return None
    kept = rows.filter(any_field_present()).join(long.select("file_id").distinct(), "file_id", "left_semi")
    sizes = (
        kept.select("file_id", bucket(), "source_row").distinct()
        .groupBy("file_id", "_bucket").agg(F.count("*").alias("_n"))
    )
    earlier = Window.partitionBy("file_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("file_id", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))


def number_rows(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Deduplicate, drop all-empty rows and number each file's rows from 2 upwards.

    ``excel_row`` is 1 plus the row's rank by ``source_row`` among its file's kept rows, so
    numbers are dense. When ``files`` (file_id, ...) is given, only those files are kept and
    its other columns are attached.
    """
    if files is not None and fits(files, MAX_BROADCAST_FILES):
        files = F.broadcast(files)
        rows = rows.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")
    placed = rows.filter(any_field_present() & F.col("file_id").isNotNull() & F.col("source_row").isNotNull())
    # Parsing follows in the same tasks and takes far longer than reading, so partitions are not merged by their size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = placed.select("*", bucket()).repartition(tasks, "file_id", "_bucket")
    in_bucket = Window.partitionBy("file_id", "_bucket").orderBy("source_row")
    # Copies stand side by side in that order, so one sort serves for both.
    ranked = kept.select(
        "*", F.dense_rank().over(in_bucket).alias("_rank"), F.lag("source_row").over(in_bucket).alias("_before")
    ).filter(~F.col("source_row").eqNullSafe(F.col("_before")))
    offsets = bucket_offsets(rows)
    ranked = ranked.withColumn("_offset", F.lit(0)) if offsets is None else ranked.join(
        offsets, ["file_id", "_bucket"], "left")
    if files is not None:
        ranked = ranked.join(files, "file_id")
    return ranked.withColumn(
        "excel_row", (F.coalesce("_offset", F.lit(0)) + F.col("_rank") + 1).cast("bigint")
    ).drop("_bucket", "_rank", "_before", "_offset")


def canonical_reports(archive, files: DataFrame | None = None) -> DataFrame:
    """Every report of a readable current file as raw text of the 35 fields, with lineage.

    ``files`` restricts the files (default: every readable current file).
    """
    if files is None:
        files = current_readable_files(archive.report_files)
    numbered = number_rows(archive.noon_reports, files.select("file_id", "file_name", "sheet_name"))
    return numbered.select(
        "file_id", "source_row", "excel_row", "file_name", "sheet_name", *FIELDS
    )


def sea_flag(state_name: Column, report_type: Column) -> Column:
    """Sea report: stripped lower-cased state is ``sea passage``, or the report type contains
    ``sea`` in any case. Nulls count as empty text."""
    state = F.lower(strip_ws(F.coalesce(state_name, F.lit(""))))
    rtype = F.lower(F.coalesce(report_type, F.lit("")))
    return (state == "sea passage") | rtype.contains("sea")


def clean_reports(archive, files: DataFrame | None = None) -> DataFrame:
    """The typed canonical report table: one row per report of a readable current file.

    Measures are doubles (null when unparseable), timestamps ``timestamp_ntz``; the text
    fields and the raw cells some rules need are carried unchanged.
    """
    return typed_reports(canonical_reports(archive, files))


def report_cells(archive, fields: tuple[str, ...]) -> DataFrame:
    """Every report as in ``clean_reports``, with the raw text of ``fields`` and nulls for the rest.

    For jobs on few fields that need no spreadsheet row numbers: copies of a row go with one
    aggregation over those fields.
    """
    files = current_readable_files(archive.report_files).select("file_id", "file_name", "sheet_name")
    rows = archive.noon_reports.filter(any_field_present()).select("file_id", "source_row", *fields).distinct()
    return rows.join(files, "file_id").withColumns(
        {f: F.lit(None).cast("string") for f in FIELDS if f not in fields} | {"excel_row": F.lit(None).cast("bigint")}
    )


def typed_reports(reports: DataFrame, measures: tuple[str, ...] = MEASURE_FIELDS) -> DataFrame:
    """Canonical reports with ``measures`` parsed, timestamps read and lookup keys derived."""
    raw = reports.select(
        "file_id", "source_row", "file_name", "sheet_name", "excel_row",
        *[F.col(f).alias(f"_raw_{f}") for f in FIELDS],
    )
    parsed = with_parsed_timestamps(
        with_parsed_numbers(raw, {f: f"_raw_{f}" for f in measures}) if measures else raw,
        {"start_gmt": "_raw_start_gmt", "end_gmt": "_raw_end_gmt"},
    )
    return parsed.select(
        "file_id", "source_row", "file_name", "sheet_name", "excel_row",
        *[F.col(f"_raw_{f}").alias(f) for f in ("report_id", "ship_name")],
        vessel_key(F.col("_raw_ship_name")).alias("vessel_key"),
        *[F.col(f"_raw_{f}").alias(f) for f in ("fleet", "report_type", "state_name", "wind_force")],
        F.col("_raw_start_gmt").alias("start_gmt_raw"),
        F.col("_raw_sludge_incinerated").alias("sludge_incinerated_raw"),
        F.col("_raw_reefer_load").alias("reefer_load_raw"),
        "start_gmt", "end_gmt",
        F.to_date("start_gmt").alias("report_date"),
        sea_flag(F.col("_raw_state_name"), F.col("_raw_report_type")).alias("is_sea"),
        *measures,
    )


def coerce_numbers(archive) -> DataFrame:
    """Every non-null measure cell of every report with its parsed value (long form)."""
    raw = canonical_reports(archive)
    cells = F.explode(
        F.array(*[F.struct(F.lit(f).alias("column_key"), F.col(f).alias("raw")) for f in MEASURE_FIELDS])
    )
    return (
        raw.select("file_id", "source_row", cells.alias("c"))
        .filter(F.col("c.raw").isNotNull())
        .select(
            "file_id", "source_row", "c.column_key", "c.raw",
            parse_number(F.col("c.raw")).alias("value"),
        )
    )


def report_dates(archive) -> DataFrame:
    raw = canonical_reports(archive)
    start = parse_timestamp(F.col("start_gmt"))
    return raw.select(
        "file_id", "source_row", start.alias("start_gmt"),
        parse_timestamp(F.col("end_gmt")).alias("end_gmt"),
        F.to_date(start).alias("report_date"),
    )


def sea_scope(archive) -> DataFrame:
    raw = canonical_reports(archive)
    sea = sea_flag(F.col("state_name"), F.col("report_type"))
    return raw.select(
        "file_id", "source_row", sea.alias("is_sea"),
        F.when(sea, "Sea").otherwise("Not sea").alias("scope"),
    )


def normalize_keys(archive) -> DataFrame:
    raw = canonical_reports(archive)
    return raw.select(
        "file_id", "source_row",
        vessel_key(F.col("ship_name")).alias("vessel_key"),
        report_key(F.col("report_id")).alias("report_key"),
    )


def fleet_labels(reports: DataFrame) -> DataFrame:
    """Every distinct raw fleet value (null included) with its label and dense label rank.

    The distinct values are a handful of spellings; the rank is a window over that small
    table, not over reports.
    """
    distinct = reports.select("fleet").distinct()
    labelled = distinct.select(
        "fleet", fleet_label(F.col("fleet")).alias("fleet_label"),
        fleet_sort_key(F.col("fleet")).alias("_key"),
    )
    return labelled.withColumn(
        "label_rank", F.dense_rank().over(Window.orderBy("_key")).cast("int")
    ).drop("_key")


def display_columns(reports: DataFrame) -> DataFrame:
    """Display texts of report values as findings, messages and exports print them."""
    return reports.select(
        "file_id", "source_row",
        F.coalesce(minute_text(F.col("start_gmt")), F.lit("")).alias("start_text"),
        F.coalesce(day_month_year(F.col("report_date")), F.lit("")).alias("date_text"),
        F.coalesce(pct(F.col("calculated_slip")), F.lit("")).alias("slip_pct"),
        fixed(F.col("sfoc"), 1).alias("sfoc_text"),
        fixed(F.col("total_dg_power"), 0).alias("power_text"),
        F.when(is_blank(F.col("ship_name")), F.lit("-")).otherwise(F.col("ship_name")).alias(
            "ship_text"
        ),
    )


TEXT_COLUMNS = TEXT_FIELDS
