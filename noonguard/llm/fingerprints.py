"""Groups documents whose 64-bit fingerprints differ in few bits.

1. A fingerprint is the majority vote of the hashes of a text's shingles, bit by bit (SimHash).
   Equal fingerprints are one from here on.
2. The 64 bits are cut into bands. Two fingerprints that differ in at most ``MOST_BITS`` bits agree in
   all but as many bands, so each goes to one bucket for every choice of bands that could agree, and
   no pair is lost. The more fingerprints there are, the more bands have to agree.
3. In a bucket, tables hold each fingerprint's distance to many reference fingerprints. The distances
   of two fingerprints to any reference differ by no more than the two differ from each other, so most
   pairs are discarded by their largest difference. Only the rest are compared bit by bit.

Large buckets are cut into parts, and each pair of parts is searched in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .components import connected_components, join_by_key
from .word_codes import SPACED_WORDS, chunks, split_words

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Fingerprints are linked if they differ in at most this many bits.
MOST_BITS = 4
#: Expected fingerprints in a bucket, above which more bands have to agree.
BUCKET_ROWS = 1_000
#: A bucket with more fingerprints than this is cut into parts.
PART_ROWS = 8_192

REFERENCES = np.random.default_rng(13).integers(0, 2**64, 32, dtype=np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are 1 where those of more than half the ``hashes`` are."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprints(texts: pa.Array) -> list[int]:
    """The fingerprint of each text; 0 for a null and a text without words."""
    words = split_words(texts, SPACED_WORDS)
    lengths = words.end - words.start
    begin = np.cumsum(lengths + 1) - lengths - 1
    line = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    line[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = words.data[SPACED_WORDS[words.data]]
    line, digest, found = line.tobytes(), xxhash.xxh64_intdigest, []
    for first, end in zip(words.first.tolist(), words.first[1:].tolist()):
        size = min(SHINGLE_WORDS, end - first)
        if not size:
            found.append(0)
            continue
        starts = begin[first:end - size + 1]
        ends = begin[first + size - 1:end] + lengths[first + size - 1:end]
        found.append(majority(np.fromiter(
            (digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))))
    return found


def fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            prints = np.array(text_fingerprints(part["text"]), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])


def unite(top: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of ``a`` and ``b``; ``top`` holds the smallest member of each row's class."""
    while len(a):
        low, high = np.minimum(top[a], top[b]), np.maximum(top[a], top[b])
        np.minimum.at(top, high, low)
        while not np.array_equal(onward := top[top], top):
            top[:] = onward
        apart = top[a] != top[b]
        a, b = a[apart], b[apart]


def near_classes(buckets: np.ndarray, prints: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints of a bucket that differ in at most ``most`` bits.

    Each pair links a fingerprint with the one that stands for its class.
    """
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).view(np.int8)
    order = np.lexsort((distances[:, 0], buckets))
    buckets, prints, distances = buckets[order], prints[order], np.ascontiguousarray(distances[order].T)
    top = np.arange(len(prints))
    rows = top.copy()
    for ahead in count(1):
        # Rows are sorted by bucket and first distance, so one that is too far ahead stays so.
        rows = rows[:np.searchsorted(rows, len(prints) - ahead)]
        rows = rows[(buckets[rows] == buckets[rows + ahead]) & (distances[0][rows + ahead] - distances[0][rows] <= most)]
        if not len(rows):
            break
        a = rows[top[rows] != top[rows + ahead]]
        for to_reference in distances[1:]:
            a = a[np.abs(to_reference[a] - to_reference[a + ahead]) <= most]
        a = a[np.bitwise_count(prints[a] ^ prints[a + ahead]) <= most]
        unite(top, a, a + ahead)
    linked = np.flatnonzero(top != np.arange(len(top)))
    return prints[linked], prints[top[linked]]


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` in each bucket; rows of a bucket follow each other."""
    def links(buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(side.view(np.int64)) for side in near_classes(buckets, prints)], ["a", "b"])

    buckets, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        prints = np.append(prints, batch["fingerprint"].to_numpy().view(np.uint64))
        whole = np.searchsorted(buckets, buckets[-1]) if len(buckets) else 0
        yield links(buckets[:whole], prints[:whole])
        buckets, prints = buckets[whole:], prints[whole:]
    yield links(buckets, prints)


def bucket_keys(fingerprint: Column, agreeing: int, most: int = MOST_BITS) -> Column:
    """A key for each choice of ``agreeing`` bands out of ``most + agreeing``."""
    edges = [64 * i // (most + agreeing) for i in range(most + agreeing + 1)]
    bands = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = np.array([sum(chosen) for chosen in combinations(bands, agreeing)], np.uint64).view(np.int64).tolist()
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])


def bands_to_agree(fingerprints: int, most: int = MOST_BITS) -> int:
    """How many bands have to agree to keep buckets near ``BUCKET_ROWS``."""
    return next((n for n in range(1, most) if fingerprints / 2 ** (64 * n / (most + n)) <= BUCKET_ROWS), most)


def fingerprint_links(prints: DataFrame, folder: str) -> DataFrame:
    """Links ``a``, ``b`` that connect the near ones among the distinct ``fingerprint`` values of ``prints``."""
    keys = bucket_keys(F.col("fingerprint"), bands_to_agree(prints.count()))
    keyed = write_table(prints.select("fingerprint", F.explode(keys).alias("key")), f"{folder}/keys")
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parted = join_by_key(keyed, sizes, "key").withColumn("part", F.expr("CAST(pmod(xxhash64(fingerprint), parts) AS INT)"))
    pairs = F.expr("transform(CASE WHEN parts = 1 THEN array(0) ELSE array_remove(sequence(0, parts - 1), part) END, "
                   "other -> xxhash64(key, least(part, other), greatest(part, other)))")
    return (
        parted.select(F.explode(pairs).alias("bucket"), "fingerprint")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a bigint, b bigint")
    )


def group_by_fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``documents``.

    Reads ``doc_id`` and the whole ``text``. ``component_id`` is the smallest id among the documents
    that near fingerprints connect, the row's own included. Texts that are null, empty or without
    words have fingerprint zero, which is linked like any other. Repeated rows are reported each; an
    empty table gives an empty result.
    """
    folder = run_dir(documents.sparkSession, "fingerprints")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    rows = write_table(texts.mapInArrow(fingerprint_rows, "doc_id bigint, fingerprint bigint"), f"{folder}/rows")
    prints = write_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), f"{folder}/distinct")
    classes = connected_components(fingerprint_links(prints, folder)).withColumnRenamed("node", "fingerprint")
    placed = write_table(prints.join(classes, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), f"{folder}/placed")
    names = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = join_by_key(placed, names, "component").select("fingerprint", "component_id")
    return join_by_key(rows, named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return group_by_fingerprint(spark.read.parquet(f"{path}/documents.parquet"))
