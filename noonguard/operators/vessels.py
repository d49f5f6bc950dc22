"""Generator ratings per vessel: exact name match, or a listed name shortened with ``...``.

Exact names are matched by a join, which Spark broadcasts while the rating table is small; the few
shortened names become one ordered ``CASE`` of prefix tests, evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws, vessel_key


def _listed(capacities: DataFrame) -> DataFrame:
    return capacities.select(
        "position", "dg_mcr", "me_mcr", vessel_key(F.col("vessel")).alias("listed_key")
    )


def _prefix_entries(capacities: DataFrame) -> list[tuple[str, int]]:
    """(prefix, position) of shortened names, in position order, read from the small table."""
    rows = (
        _listed(capacities)
        .filter(F.col("listed_key").contains("..."))
        .select(strip_ws(F.substring_index("listed_key", "...", 1)).alias("prefix"), "position")
        .filter(F.col("prefix") != "")
        .orderBy("position")
        .collect()
    )
    return [(r.prefix, r.position) for r in rows]


def _prefix_position(key: Column, entries: list[tuple[str, int]]) -> Column:
    expr = None
    for prefix, position in entries:
        test = key.startswith(F.lit(prefix))
        expr = F.when(test, F.lit(position)) if expr is None else expr.when(test, F.lit(position))
    return expr if expr is not None else F.lit(None).cast("int")


def attach_capacities(df: DataFrame, capacities: DataFrame, key_col: str = "vessel_key") -> DataFrame:
    """Add ``capacity_position``, ``dg_mcr`` and ``me_mcr`` of the matching capacity row.

    Exact match on the normalised name first; failing that, the lowest-position shortened
    name whose prefix starts the key. ``''`` never matches.
    """
    listed = _listed(capacities)
    exact = listed.groupBy("listed_key").agg(F.min("position").alias("_exact_position"))
    entries = _prefix_entries(capacities)
    key = F.col(key_col)
    with_exact = df.join(exact, key == F.col("listed_key"), "left").drop("listed_key")
    position = F.when(
        key != "", F.coalesce(F.col("_exact_position"), _prefix_position(key, entries))
    )
    by_position = listed.select(F.col("position").alias("capacity_position"), "dg_mcr", "me_mcr")
    return (
        with_exact.withColumn("capacity_position", position)
        .drop("_exact_position")
        .join(by_position, "capacity_position", "left")
    )


def vessel_capacity_lookup(reports: DataFrame, capacities: DataFrame) -> DataFrame:
    """One row per distinct vessel key over reports with its matched ratings (null if none)."""
    keys = reports.select("vessel_key").distinct()
    return attach_capacities(keys, capacities).select(
        "vessel_key", F.col("capacity_position").alias("position"), "dg_mcr", "me_mcr"
    )
