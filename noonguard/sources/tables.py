"""The landed archive: six Parquet tables read with explicit schemas.

``report_files`` has one row per landed file version, ``sheet_headers`` the header row of each
readable file, ``noon_reports`` one row per decoded sheet row with the raw text of the 35
canonical fields. ``vessel_capacities``, ``field_aliases`` and ``threshold_profiles`` are small
fixed reference tables.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import FIELDS
from ..session import keep_methods_compilable

REPORT_FILES_SCHEMA = (
    "file_id bigint, file_name string, sheet_name string, byte_length bigint, "
    "content_md5 string, head_bytes binary, landed_at timestamp, source string"
)
SHEET_HEADERS_SCHEMA = "file_id bigint, position int, header string"
NOON_REPORTS_SCHEMA = "file_id bigint, source_row bigint, " + ", ".join(
    f"{f} string" for f in FIELDS
)
VESSEL_CAPACITIES_SCHEMA = "position int, vessel string, dg_mcr array<double>, me_mcr double"
FIELD_ALIASES_SCHEMA = "column_key string, alias_rank int, alias string"
THRESHOLD_PROFILES_SCHEMA = "profile string, config_key string, value double"

SCHEMAS: dict[str, str] = {
    "report_files": REPORT_FILES_SCHEMA,
    "sheet_headers": SHEET_HEADERS_SCHEMA,
    "noon_reports": NOON_REPORTS_SCHEMA,
    "vessel_capacities": VESSEL_CAPACITIES_SCHEMA,
    "field_aliases": FIELD_ALIASES_SCHEMA,
    "threshold_profiles": THRESHOLD_PROFILES_SCHEMA,
}

#: Up to this many file ids are listed in a filter.
MAX_LISTED_FILES = 1_000


@dataclass(frozen=True)
class Archive:
    """The archive tables as lazy DataFrames."""

    report_files: DataFrame
    sheet_headers: DataFrame
    noon_reports: DataFrame
    vessel_capacities: DataFrame
    field_aliases: DataFrame
    threshold_profiles: DataFrame

    def restrict_files(self, files: DataFrame) -> Archive:
        """The same archive seen through a subset of ``report_files`` (e.g. an earlier cut-off)."""
        return replace(self, report_files=files)

    def rows_of(self, files: DataFrame) -> Archive:
        """The same archive with the headers and rows of ``files`` (``file_id``), as far as a scan can tell.

        The ids of few files, or else the smallest and largest, become a filter that is pushed into the
        scans, so what is read follows the files. Rows of other files may remain where there are many.
        """
        ids = sorted(row.file_id for row in files.select("file_id").limit(MAX_LISTED_FILES + 1).collect())
        if len(ids) > MAX_LISTED_FILES:
            wanted = F.col("file_id").between(*files.agg(F.min("file_id"), F.max("file_id")).first())
        else:
            wanted = F.col("file_id").isin(ids)
        return replace(self, sheet_headers=self.sheet_headers.where(wanted), noon_reports=self.noon_reports.where(wanted))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one archive table from ``{path}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}.parquet")


def state_of(spark: SparkSession, path: str) -> str:
    """A digest of names, sizes and times of the files that hold the tables under ``path``; nothing is read."""
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [f"{path}/{name}.parquet" for name in SCHEMAS]).select("path", "length", "modificationTime")
    return str(tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))


def load_archive(spark: SparkSession, path: str) -> Archive:
    """Open the six archive tables stored under ``path``."""
    keep_methods_compilable(spark)
    return Archive(**{name: read_table(spark, path, name) for name in SCHEMAS})
