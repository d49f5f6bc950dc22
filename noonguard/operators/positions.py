"""Positions within ordered groups, computed without a per-group window.

A window partitioned by group sends a whole group to one task, which fails when one vessel
holds a large share of the findings. Here rows are range partitioned on (group, order), so a
large group spreads over many partitions; each row gets an increasing id in sorted order, the
ids are fixed by writing the rows, and the per-(group, partition) counts, a small table that reads
those columns alone, give every partition of a group its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_fits, run_dir, write_table

# Per-(group, partition) offsets are broadcast when at most this many.
MAX_BROADCAST_CHUNKS = 1_000_000


def positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str,
              chunk_col: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    ``group_cols`` must not be null. When ``chunk_col`` is given, the partition a row landed
    in is kept under that name (rows of one chunk are contiguous in the order).
    """
    sort_keys = [F.col(g).asc() for g in group_cols] + list(order)
    ranged = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_id = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    with_id = write_table(with_id, run_dir(df.sparkSession, "positions"))
    chunks = with_id.groupBy(*group_cols, "_part").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = (
        Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    joined = with_id.join(broadcast_if_fits(offsets, MAX_BROADCAST_CHUNKS), [*group_cols, "_part"])
    out = joined.withColumn(name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint"))
    if chunk_col:
        out = out.withColumnRenamed("_part", chunk_col)
    return out.drop("_id", "_first", "_offset", "_part")
