"""Session helpers: where jobs keep their outputs, and size checks before broadcasting."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only when it is unset in a single-process local session
    a fresh local folder is created and registered; a cluster without the setting is an error,
    as its executors would not see each other's files.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not SINGLE_PROCESS_MASTER.fullmatch(spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="noonguard-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


#: Folders of this process's runs.
_run_dirs: list[str] = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    _run_dirs.append(f"{shared_dir(spark)}/noonguard/{job}/{uuid.uuid4().hex}")
    return _run_dirs[-1]


def remove_run_dirs(spark: SparkSession) -> None:
    """Delete the folders that ``run_dir`` gave in this process.

    To be called when the results of these runs have been read or saved elsewhere: tables returned
    by jobs are read from these folders.
    """
    while _run_dirs:
        folder = spark._jvm.org.apache.hadoop.fs.Path(_run_dirs.pop())
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def result_dir(spark: SparkSession, *keys: str) -> str:
    """The folder for results that depend on ``keys`` alone, under the shared folder; it outlives runs."""
    return f"{shared_dir(spark)}/noonguard/results/{hashlib.sha256(repr(keys).encode()).hexdigest()}"


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, empty if it was written without rows; none if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def keep_methods_compilable(spark: SparkSession) -> None:
    """Let Spark split the code of wide projections into methods that the JVM compiles.

    HotSpot interprets methods of more than 8,000 bytes, which makes the cleaning and the checks several
    times slower. Spark's own limit is higher.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8_000)


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_fits(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` as the side of a join that moves: broadcast if counting proves it small, else both sides are sorted.

    Without a hint Spark goes by estimated sizes. Those of findings, which unfold from a few compressed columns,
    can be a thousandth of their real size, so they would be the side that is held whole.
    """
    return F.broadcast(df) if fits(df, max_rows) else df.hint("merge")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, **options: int) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, with writer ``options``, and return the written table, read back.

    The read-back table has the same columns, order and types, and no lineage to the
    computation that produced it, so later stages and retries start from the files.
    """
    writer = df.write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
