"""Joins documents whose sets of word n-grams are similar, and names the groups they form.

1. Each text becomes a set of shingles, known by a 128-bit code; equal sets are one from here on.
2. Sets that agree in a band of minimum hashes may be similar. Such sets form neighbourhoods, and
   sets from different neighbourhoods are not similar: a similar pair agrees in no band with a
   chance of about one in eight million.
3. Within a neighbourhood an exact search over inverted lists connects the similar sets.

A neighbourhood too large for one task is searched in blocks. Then one set of each class found is
compared across the blocks, those of the largest classes together, which joins the parts of a large
group of near copies. What may still be linked are sets that share a band with another class: these
are searched in pairs of blocks. So no link is lost, no task holds more than a block's elements, and
a group of near copies, however large, is never compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import positions
from ..session import run_dir, write_table
from .components import connected_components, hot_keys, join_by_key
from .set_search import SimilarSets
from .word_codes import SPACED_WORDS, chunks, mixed, runs, split_words

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 85
#: Similar sets agree in no band with a chance of one in this many.
PAIRS_PER_MISS = 8_000_000
MOST_HASHES = 500
#: Elements of the sets that one task searches at a time.
BLOCK_ELEMENTS = 1_000_000

_DRAW = np.random.default_rng(11)
_MASKS = _DRAW.integers(0, 2**32, MOST_HASHES, dtype=np.uint32)
_FACTORS = _DRAW.integers(0, 2**32, MOST_HASHES, dtype=np.uint32) | np.uint32(1)

SKETCH = "doc_id bigint, row_key binary, n_shingles bigint, code binary, bands array<bigint>"


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and hashes in each, as long as ``MOST_HASHES`` allow, for sets similar to ``percent``."""
    same = min(percent, 99) / 100
    shapes = [(ceil(-log(PAIRS_PER_MISS) / log1p(-same**hashes)), hashes) for hashes in range(1, 21)]
    return max((s for s in shapes if s[0] * s[1] <= MOST_HASHES), key=lambda s: s[1])


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Ascending codes of the distinct shingles of each text.

    A text with fewer words than a shingle has them all as its only one; one without words has none.
    """
    words = split_words(texts, SPACED_WORDS)
    codes = runs(words.codes, size)
    sets = []
    for first, end in zip(words.first.tolist(), words.first[1:].tolist()):
        if end - first >= size:
            ordered = np.sort(codes[first:end - size + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            sets.append(runs(words.codes[first:end], end - first) if end > first else codes[:0])
    return sets


def set_code(elements: np.ndarray) -> bytes:
    """A code that equal sets share."""
    return np.array([mixed(elements).sum(), mixed(elements ^ np.uint64(0x5555555555555555)).sum()]).tobytes()


def band_codes(sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """For each non-empty set, one code a band of its minimum hashes."""
    count, hashes = band_shape(percent)
    first = np.cumsum([0, *map(len, sets[:-1])])
    elements = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(sets), count * hashes), np.uint64)
    for i, (mask, factor) in enumerate(zip(_MASKS[:count * hashes], _FACTORS)):
        minima[:, i] = np.minimum.reduceat((elements ^ mask) * factor, first)
    bands = np.zeros((len(sets), count), np.uint64)
    for i in range(hashes):
        bands = mixed(bands + minima[:, i::hashes] + np.uint64(1))
    return mixed(bands + np.arange(count, dtype=np.uint64)).view(np.int64)


def sketch(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Size, code and bands of the set of each text; without words, no code and no bands."""
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = shingle_sets(part["text"], words)
            full = [s for s in sets if len(s)]
            bands = iter(band_codes(full, percent).tolist() if full else [])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["row_key"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_code(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "row_key", "n_shingles", "code", "bands"])


def search(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Connected labels ``a``, ``b`` in each block of rows; rows of a block follow each other."""
    block, index, seen = None, SimilarSets(percent), set()

    def connected() -> pa.RecordBatch:
        pairs = [(label, top) for label in list(index.above) if (top := index.class_of(label)) != label]
        return pa.RecordBatch.from_arrays(
            [pa.array([pair[i] for pair in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for part in chunks(batch, "text"):
            keys = zip(part["neighbourhood"].to_pylist(), part["block"].to_pylist())
            for key, label, code, elements in zip(keys, part["label"].to_pylist(), part["code"].to_pylist(),
                                                  shingle_sets(part["text"], words)):
                if key != block:
                    yield connected()
                    block, index, seen = key, SimilarSets(percent), set()
                if code not in seen:
                    seen.add(code)
                    index.add(label, set(elements.tolist()))
    yield connected()


def search_blocks(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Run ``search`` on ``rows`` by ``neighbourhood`` and ``block``."""
    return (
        rows.select("neighbourhood", "block", "label", "code", "text")
        .repartition("neighbourhood", "block").sortWithinPartitions("neighbourhood", "block")
        .mapInArrow(lambda batches: search(batches, words, percent), "a binary, b binary")
    )


def relabelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with each ``label`` replaced by the smallest label that ``links`` connect it with."""
    labels = connected_components(links).withColumnRenamed("node", "label")
    return sets.join(labels, "label", "left").withColumn(
        "label", F.coalesce("component", "label")).drop("component")


def with_row_key(documents: DataFrame) -> DataFrame:
    """``documents`` and ``row_key``, 128 bits that only rows with the same id and text share."""
    row = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                   F.when(F.col("text").isNull(), ",").otherwise(":"), F.coalesce("text", F.lit("")))
    return documents.withColumn("row_key", F.unhex(F.md5(row)))


def leading_sets(members: DataFrame, found: DataFrame) -> DataFrame:
    """The set that names each class of ``found``, in blocks that start with the largest classes."""
    classes = found.groupBy("neighbourhood", F.col("label").alias("code")).agg(F.count("*").alias("sets"))
    ranked = positions(classes, ["neighbourhood"], [F.desc("sets"), F.asc("code")], "place").select("code", "place")
    leaders = members.join(ranked, "code")
    sizes = leaders.groupBy("neighbourhood").agg(
        F.count("*").alias("leaders"), F.ceil(F.sum("size") / BLOCK_ELEMENTS).alias("parts"))
    return leaders.join(sizes, "neighbourhood").withColumn("label", F.col("code")).withColumn(
        "block", F.expr("(place - 1) * parts DIV leaders"))


def block_pairs(sets: DataFrame, folder: str) -> DataFrame:
    """``code``, ``label``, ``neighbourhood`` and ``block`` for sets that share a band with another class.

    They are dealt to parts of half a block, those of a large class to parts of their own. Two parts
    are a block if sets of different classes share a band in them, so a large class never meets itself.
    """
    bands = sets.withColumn("band", F.explode("bands")).drop("bands")
    mixed_bands = bands.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where(
        "low <> high").select("band")
    bands = write_table(bands.join(mixed_bands, "band"), f"{folder}/mixed_bands")
    still = bands.drop("band").distinct()
    half = BLOCK_ELEMENTS / 2
    classes = still.groupBy("label").agg(F.sum("size").alias("elements")).select(
        "label", F.when(F.col("elements") > half, F.col("label")).otherwise(F.lit(b"")).alias("own"))
    still = still.join(classes, "label")
    parts = still.groupBy("neighbourhood", "own").agg(F.ceil(F.sum("size") / half).alias("parts"))
    still = write_table(still.join(parts, ["neighbourhood", "own"]).select(
        "code", "label", "neighbourhood",
        F.xxhash64("neighbourhood", "own", F.pmod(F.xxhash64("code"), F.col("parts"))).alias("part")), f"{folder}/parts")
    held = bands.select("code", "band").join(still, "code").groupBy("band", "part").agg(
        F.min("label").alias("low"), F.max("label").alias("high"))
    pairs = held.alias("a").join(held.alias("b"), "band").where(
        "a.part <= b.part AND least(a.low, b.low) <> greatest(a.high, b.high)").select(
        F.col("a.part").alias("one"), F.col("b.part").alias("other")).distinct()
    blocks = pairs.select(F.xxhash64("one", "other").alias("block"), F.explode(
        F.array_distinct(F.array("one", "other"))).alias("part"))
    return still.join(blocks, "part").drop("part")


def similar_classes(rows: DataFrame, documents: DataFrame, folder: str, words: int, percent: int) -> DataFrame:
    """``code`` and ``label`` of the sets that are similar to another; ``label`` names their class."""
    sets = rows.where("code IS NOT NULL").groupBy("code").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    sets = write_table(sets, f"{folder}/sets")
    bands = sets.select("code", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("code").alias("b"), F.max("code").alias("last")).where("b <> last")
    near = bands.join(shared, "band").where("code <> b").select(F.col("code").alias("a"), "b").distinct()
    places = connected_components(near).select(F.col("node").alias("code"), F.col("component").alias("neighbourhood"))
    members = sets.drop("bands").join(places, "code")
    blocks = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum("size") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    members = members.join(blocks, "neighbourhood").withColumn(
        "block", F.pmod(F.hash("code"), F.col("blocks"))).withColumn("label", F.col("code"))
    texts = with_row_key(documents.select("doc_id", "text")).select("row_key", "text")
    members = write_table(members.join(texts, "row_key"), f"{folder}/members")
    found = members.drop("text").transform(relabelled, search_blocks(members, words, percent))
    found = write_table(found.select("code", "label", "neighbourhood", "blocks").distinct(), f"{folder}/found")
    large = found.where("blocks > 1")
    if large.isEmpty():
        return found.select("code", "label")

    split = members.drop("label", "block").where("blocks > 1")
    large = write_table(relabelled(large, search_blocks(leading_sets(split, large), words, percent)), f"{folder}/led")
    pairs = block_pairs(large.select("code", "label").join(sets.select("code", "size", "bands"), "code")
                        .join(places, "code"), folder)
    links = search_blocks(split.drop("neighbourhood").join(pairs, "code"), words, percent)
    return found.where("blocks = 1").select("code", "label").unionByName(
        relabelled(large, links).select("code", "label"))


def join_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``class`` for each row of ``documents``.

    Documents are similar if their sets of runs of ``words`` words have ``percent`` in common.
    ``component_id`` is the smallest id among the documents that similar ones connect, the row's own
    included. A null or empty text has no shingles and is alone; repeated rows are reported each and
    belong together; an empty table gives an empty result. ``class`` is what the rows of a group
    share, null without shingles.
    """
    folder = run_dir(documents.sparkSession, "near_duplicates")
    keyed = with_row_key(documents.select(F.col("doc_id").cast("bigint"), "text"))
    rows = write_table(keyed.mapInArrow(lambda batches: sketch(batches, words, percent), SKETCH), f"{folder}/rows")
    classes = similar_classes(rows, documents, folder, words, percent)
    placed = join_by_key(rows.drop("bands"), classes, "code").withColumn("class", F.coalesce("label", "code"))
    placed = write_table(placed.drop("code", "label"), f"{folder}/placed")
    groups = placed.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    groups = write_table(groups, f"{folder}/groups")
    hot = hot_keys(groups.select("class", "rows"), placed.count())
    return join_by_key(placed, groups.drop("rows"), "class", hot).select(
        "doc_id", "row_key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "class")


def distinct_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row of ``documents`` for each group of similar ones, all columns: that with the smallest id.

    A row with an id is preferred to one without. Rows that repeat another's id and text go; a text
    without words is in no group.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    keep = (
        join_documents(documents, words, percent)
        .groupBy("class", F.when(F.col("class").isNull(), F.col("row_key")).alias("alone"))
        .agg(F.min_by("row_key", order).alias("row_key")).select("row_key")
    )
    rows = with_row_key(documents.select("doc_id", "text", F.struct("*").alias("document"))).select("row_key", "document")
    return rows.join(keep, "row_key").dropDuplicates(["row_key"]).select("document.*")


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the size of its set and its group of near copies."""
    return join_documents(spark.read.parquet(f"{path}/documents.parquet")).select(
        "doc_id", "n_shingles", "component_id")
