"""Deals documents into weighted shards through a hash tree of regions, racks and shards.

A document descends the tree: at each level every child makes a pseudo-random draw from the
document's id, scaled by the child's weight, and the smallest draw wins. A child's share is its
part of the weight, and a draw depends on nothing but the id and the child. When one weight
changes, only documents that enter or leave the subtree of that child move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table

#: regions > racks > (shard, weight)
Topology = tuple[tuple[tuple[tuple[int, float], ...], ...], ...]

ROW_OVERHEAD_BYTES = 16
SLOT_BLOCKS = 1024
DRAW_RANGE = 1 << 52


def even_topology(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> Topology:
    """A tree of equally weighted shards, numbered from 0."""
    racks = [
        tuple((shard, 1.0) for shard in range(first, min(first + shards_per_rack, shards)))
        for first in range(0, shards, shards_per_rack)
    ]
    return tuple(
        tuple(racks[first:first + racks_per_region])
        for first in range(0, len(racks), racks_per_region)
    )


def grown(topology: Topology, weight: float = 1.0) -> Topology:
    """The tree with one more shard, in a region of its own.

    A new region changes the weight of no older subtree, so documents move to the new shard only.
    """
    new = 1 + max(shard for region in topology for rack in region for shard, _ in rack)
    return (*topology, (((new, weight),),))


def winner(key: Column, children: list[tuple[str, float]]) -> Column:
    """Position of the child with the smallest weighted draw for ``key``."""
    if len(children) == 1:
        return F.lit(0)
    draws = []
    for position, (name, weight) in enumerate(children):
        share = (F.pmod(F.xxhash64(key, F.lit(name)), F.lit(DRAW_RANGE)) + F.lit(0.5)) / DRAW_RANGE
        draws.append(F.struct((-F.log(share) / weight).alias("draw"), F.lit(position).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, topology: Topology) -> Column:
    """Shard of ``key`` after its descent through ``topology``; a null key is a key like others."""

    def one_of(choice: Column, results: list[Column]) -> Column:
        return F.transform(F.array(choice), lambda c: _case(c, results))[0]

    regions = []
    for i, region in enumerate(topology):
        racks = []
        for j, rack in enumerate(region):
            shard = winner(key, [(f"shard {s}", w) for s, w in rack])
            racks.append(F.element_at(F.array(*[F.lit(s) for s, _ in rack]), shard + 1))
        weights = [(f"rack {i}.{j}", sum(w for _, w in rack)) for j, rack in enumerate(region)]
        regions.append(one_of(winner(key, weights), racks))
    weights = [(f"region {i}", sum(w for rack in r for _, w in rack)) for i, r in enumerate(topology)]
    return one_of(winner(key, weights), regions)


def _case(choice: Column, results: list[Column]) -> Column:
    case = F.when(choice == 0, results[0])
    for position, result in enumerate(results[1:], 1):
        case = case.when(choice == position, result)
    return case


def assign_shards(documents: DataFrame, topology: Topology) -> DataFrame:
    """Shard and slot of each row of ``documents`` (``doc_id``, ``text``; others are ignored).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus a fixed overhead), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard after one more is added. Slots number the
    rows of a shard from 0 without gaps. A null text counts as empty, rows with a null id share a
    shard, repeated rows each get a slot, an empty table gives an empty result.

    Slots are counted in blocks over which the rows of a shard are spread evenly, so neither a large
    shard nor a frequent id meets in one task. The offsets of the blocks are ``SLOT_BLOCKS`` rows
    a shard at most, whatever the input, and are broadcast.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), topology).alias("shard"),
        shard_of(F.col("doc_id"), grown(topology)).alias("grown_shard"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SLOT_BLOCKS)).cast("int").alias("block"),
    )
    rows = write_table(rows, run_dir(documents.sparkSession, "shards"))
    offsets = rows.groupBy("shard", "block").count().selectExpr(
        "shard", "block",
        "sum(count) OVER (PARTITION BY shard ORDER BY block) - count AS before",
    )
    return (
        rows.withColumn("place", F.expr("row_number() OVER (PARTITION BY shard, block ORDER BY doc_id)"))
        .join(F.broadcast(offsets), ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard",
                (F.col("before") + F.col("place") - 1).alias("slot"), "grown_shard")
    )


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents in 40 equal shards; the id and the number of shards decide."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    return assign_shards(documents, even_topology(40)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
