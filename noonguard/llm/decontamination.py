"""Finds passages of benchmark items in documents by a Wu-Manber search over words.

A window of an item's words is a pattern. A shift table, indexed by a block of neighbouring words,
tells how far the search may jump: far where the block is in no pattern, not at all where a pattern
ends in it. There, buckets of patterns by their last block give the candidates, and comparing the
words themselves confirms them.

A large benchmark is searched in blocks of items, one after the other. The words that the blocks find
in a document are then united, so tasks hold one block's patterns at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .word_codes import LETTERS_AND_DIGITS, Words, chunks, runs, split_words

WINDOW_WORDS = 13
BLOCK_WORDS = 3
SHIFT_BITS = 20
LANE_WORDS = 480
#: Text of the benchmark items whose patterns a task holds at a time.
BLOCK_BYTES = 4 << 20

RESULT = ("doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
          "contaminated boolean")
RESULT_COLUMNS = [field.split()[0] for field in RESULT.split(", ")]
FOUND = pa.schema([
    ("place", pa.int64()), ("n_words", pa.int64()),
    ("ranges", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])


@dataclass(frozen=True)
class Matcher:
    """Patterns of one length, sorted by the code of their last block of words."""

    length: int
    block: int
    shift: np.ndarray
    last_block: np.ndarray
    whole: np.ndarray
    text: list[bytes]
    items: list[tuple[str, ...]]

    def candidate_ends(self, words: Words, blocks: np.ndarray) -> np.ndarray:
        """Places of last words at which the shift table stops, over all texts.

        The texts are cut into lanes that advance together, each by its own shifts.
        """
        counts = np.maximum(np.diff(words.first) - self.length + 1, 0)
        lanes = -(-counts // LANE_WORDS)
        text = np.repeat(np.arange(len(counts)), lanes)
        lane = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = words.first[text] + self.length - 1 + lane * LANE_WORDS
        stop = np.minimum(at + LANE_WORDS, words.first[text + 1])
        mask, found = np.uint64((1 << SHIFT_BITS) - 1), []
        while len(at):
            jump = self.shift[blocks[at - self.block + 1] & mask]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and patterns of all occurrences."""
        blocks = runs(words.codes, self.block)
        ends = self.candidate_ends(words, blocks)
        last = blocks[ends - self.block + 1]
        low = np.searchsorted(self.last_block, last, "left")
        sizes = np.searchsorted(self.last_block, last, "right") - low
        start = np.repeat(ends - self.length + 1, sizes)
        pattern = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        if not len(start):
            return start, pattern
        same = runs(words.codes, self.length)[start] == self.whole[pattern]
        start, pattern = start[same], pattern[same]
        equal = np.fromiter((words.joined(s, s + self.length) == self.text[p]
                             for s, p in zip(start.tolist(), pattern.tolist())), bool, len(start))
        return start[equal], pattern[equal]


def build_matchers(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> list[Matcher]:
    """One matcher for each length of pattern: ``window`` words, or a shorter item as a whole."""
    words = split_words(pa.array([text for _, text in items], pa.string()), LETTERS_AND_DIGITS)
    owners: dict[int, dict[bytes, tuple[int, set[str]]]] = {}
    for (item, _), first, end in zip(items, words.first.tolist(), words.first[1:].tolist()):
        length = min(window, end - first)
        for start in range(first, end - length + 1) if length else ():
            text = words.joined(start, start + length)
            owners.setdefault(length, {}).setdefault(text, (start, set()))[1].add(item)
    matchers = []
    for length, patterns in owners.items():
        block = min(BLOCK_WORDS, length)
        starts = np.array([start for start, _ in patterns.values()])
        blocks = runs(words.codes, block)
        shift = np.full(1 << SHIFT_BITS, length - block + 1, np.int64)
        mask = np.uint64((1 << SHIFT_BITS) - 1)
        for left in range(length - block, -1, -1):
            shift[blocks[starts + length - block - left] & mask] = left
        last = blocks[starts + length - block]
        order = np.argsort(last, kind="stable")
        texts, names = list(patterns), [tuple(ids) for _, ids in patterns.values()]
        matchers.append(Matcher(length, block, shift, last[order], runs(words.codes, length)[starts][order],
                                [texts[i] for i in order], [names[i] for i in order]))
    return matchers


def occurring(words: Words, matchers: list[Matcher]) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Whether each word is inside an occurrence, and the items that occur in each text."""
    opened = np.zeros(len(words.codes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for matcher in matchers:
        start, pattern = matcher.occurrences(words)
        np.add.at(opened, start, 1)
        np.add.at(opened, start + matcher.length, -1)
        for text, p in zip((np.searchsorted(words.first, start, "right") - 1).tolist(), pattern.tolist()):
            items.setdefault(text, set()).update(matcher.items[p])
    return np.cumsum(opened[:-1]) > 0, items


def scan(texts: pa.Array, matchers: list[Matcher]) -> Iterator[tuple[int, int, set[str]]]:
    """Words, words inside occurrences, and items that occur, for each text."""
    words = split_words(texts, LETTERS_AND_DIGITS)
    inside, items = occurring(words, matchers)
    hits = np.concatenate([[0], np.cumsum(inside)])
    n_hit = hits[words.first[1:]] - hits[words.first[:-1]]
    for text, (n, hit) in enumerate(zip(np.diff(words.first).tolist(), n_hit.tolist())):
        yield n, hit, items.get(text, set())


def benchmark_blocks(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Items (``item_id``, ``text``) with their ``block``, and the number of blocks; those without text are left out."""
    items = benchmark.where("text IS NOT NULL").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    return items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), blocks


def block_matchers(items: DataFrame, block: int) -> Broadcast[list[Matcher]]:
    rows = items.where(F.col("block") == block).select("item_id", "text").collect()
    return items.sparkSession.sparkContext.broadcast(build_matchers(sorted(map(tuple, rows))))


def search_block(texts: DataFrame, matchers: Broadcast[list[Matcher]], every: bool) -> DataFrame:
    """Ranges of words inside occurrences, and items, for each ``place`` with any, or for ``every`` one."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words, rows = split_words(part["text"], LETTERS_AND_DIGITS), []
                inside, items = occurring(words, matchers.value)
                bounds = words.first.tolist()
                for text, place in enumerate(part["place"].to_pylist()):
                    if every or text in items:
                        edges = np.flatnonzero(np.diff(inside[bounds[text]:bounds[text + 1]], prepend=False, append=False))
                        ranges = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                        rows.append({"place": place, "n_words": bounds[text + 1] - bounds[text], "ranges": ranges,
                                     "items": sorted(items.get(text, ()))})
                yield pa.RecordBatch.from_pylist(rows, FOUND)

    return texts.mapInArrow(search, "place bigint, n_words bigint, ranges array<struct<start: bigint, end: bigint>>, "
                                    "items array<string>")


def search_in_blocks(documents: DataFrame, items: DataFrame, blocks: int) -> DataFrame:
    """Each row as ``document``, with the columns of ``RESULT`` but the id, for a benchmark of many blocks."""
    folder = run_dir(documents.sparkSession, "decontamination")
    rows = write_table(documents.select(F.struct("*").alias("document")).withColumn(
        "place", F.monotonically_increasing_id()), f"{folder}/rows")
    texts, found = rows.select("place", F.col("document.text").alias("text")), None
    for block in range(blocks):
        matchers = block_matchers(items, block)
        part = write_table(search_block(texts, matchers, block == 0), f"{folder}/found/{block}")
        matchers.destroy()
        found = part if found is None else found.unionByName(part)
    united = found.groupBy("place").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("ranges"))).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    n_hit = F.expr("aggregate(ranges, struct(0L AS hit, 0L AS end), (all, r) -> struct("
                   "all.hit + greatest(0L, r.end - greatest(r.start, all.end)) AS hit, greatest(all.end, r.end) AS end), "
                   "all -> all.hit)")
    return rows.join(united.withColumn("n_hit", n_hit), "place").select(
        "document", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words and items found in each row of ``documents`` (``doc_id``, ``text``).

    A document is contaminated if at least a twentieth of its words lie in occurrences. Null and
    empty texts have no words and are clean; repeated rows are reported each; an empty benchmark
    leaves all documents clean. Ids of items count once however often the item is listed.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    items, blocks = benchmark_blocks(benchmark)
    if blocks > 1:
        return search_in_blocks(documents, items, blocks).select("document.doc_id", *RESULT_COLUMNS[1:])
    matchers = block_matchers(items, 0)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = [
                    (n, hit, len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                     hit > 0 and 20 * hit >= n)
                    for n, hit, items in scan(part["text"], matchers.value)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, zip(*rows))],
                    RESULT_COLUMNS)

    return documents.mapInArrow(report, RESULT)


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, all columns."""
    items, blocks = benchmark_blocks(benchmark)
    if blocks > 1:
        return search_in_blocks(documents, items, blocks).where("NOT contaminated").select("document.*")
    matchers = block_matchers(items, 0)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                yield part.filter(pa.array([not hit or 20 * hit < n for n, hit, _ in scan(part["text"], matchers.value)]))

    return documents.mapInArrow(clean, documents.schema)


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the benchmark passages that it holds."""
    return find_contamination(
        spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet")
    )
