"""Aligns the tokens of two tokenizers in every document, and counts which tokens meet.

Both tokenizers cut the same bytes. Every token points to the farthest-right token that overlaps it.
Following the pointers of pointers doubles the distance in each step, until all tokens between two
common cuts point to the last one: they are a group.

How often two ids meet is counted over the whole corpus. A part of the corpus lists each pair of ids
that meets in it once, with its number of links, and gets back the counts of those pairs alone. So what
travels is much smaller than the tokens, and no task needs all pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import run_dir, write_table
from .tokens import encoding, token_ids, vocabulary_text
from .word_codes import chunks

PIECES = "piece_bpe_32k.model"
#: Text of a part of the corpus, and text that is aligned at a time.
PART_BYTES = 1 << 19
ALIGN_BYTES = 1 << 18
#: A row holds a whole part, and Spark reads up to thousands of rows at a time, but never beyond a row
#: group. So these are kept small, however many parts a task writes.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 16}

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: A part of the corpus: its documents, the pairs of ids in it with their number of links, and for each
#: document the places of its links' pairs among them.
PARTS = ("documents array<struct<doc_id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, "
         "groups_sha256: string>>, pairs array<bigint>, times array<bigint>, links array<array<int>>")


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.encoder = encoding(vocabulary)
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * self.encoder.fast.n_vocab
        for token in self.encoder.fast.token_byte_values():
            self.bytes_a[self.encoder.fast.encode_single_token(token)] = token
        self.bytes_b = [self.piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        numbers = list(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))
        #: Each id as text with what may follow it in a list of groups.
        self.written = np.array([number + mark for mark in ",|;" for number in numbers], object)
        self.length_a, self.length_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))

    def piece_bytes(self, token: int) -> bytes:
        piece = self.pieces.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both for a space and ``text``; none if the tokens do not spell it."""
        if not text:
            return [], []
        raw = b" " + text.encode()
        a, b = token_ids(" " + text, self.encoder, special=False).tolist(), self.pieces.encode(text)
        spelled = all(b"".join(map(table.__getitem__, ids)) == raw for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if spelled else ([], [])


@lru_cache(maxsize=1)
def tokenizers(vocabulary: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(vocabulary, pieces)


def last_in_group(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the number of the B token that ends its group.

    ``end_a`` and ``end_b`` are the ascending ends of tokens that cut the same bytes.
    """
    if not len(end_b):
        return end_a, end_b
    over_a, over_b = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    own = np.arange(len(end_b))
    ahead = np.concatenate([np.where(end_a[over_b] == end_b, own, len(end_b) + over_b), over_a])
    while not np.array_equal(onward := ahead[ahead], ahead):
        ahead = onward
    return ahead[len(end_b):], ahead[:len(end_b)]


def align(texts: list[str | None], both: Tokenizers) -> tuple[list[np.ndarray], list[str], np.ndarray]:
    """``COUNTS`` and checksum of the groups of each text, and the pair of ids of every link in order."""
    ids = [both.encode(text) for text in texts]
    n_a, n_b = (np.array([len(pair[side]) for pair in ids], np.int64) for side in (0, 1))
    a, b = (np.array([i for pair in ids for i in pair[side]], np.int64) for side in (0, 1))
    end_a, end_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
    group_a, group_b = last_in_group(end_a, end_b)

    # Two tokens share exactly one stretch between neighbouring cuts, so every stretch is a link.
    cuts = np.union1d(end_a, end_b)
    pairs = a[np.searchsorted(end_a, cuts)] << 32 | b[np.searchsorted(end_b, cuts)]
    closed = np.concatenate([[0], np.cumsum(group_b == np.arange(len(b)))])
    upto_b = np.cumsum(n_b)
    n_groups = closed[upto_b] - closed[upto_b - n_b]

    place = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    last = np.append(place[1:] != place[:-1], True)[:len(place)]
    marks = np.where(last, 1 + place % 2, 0) * (len(both.written) // 3)
    written = both.written[np.concatenate([a, b])[order] + marks].tolist()
    sums, start = [], 0
    for size in (n_a + n_b).tolist():
        text = "".join(written[start:start + size])[:-1]
        sums.append(hashlib.sha256(text.encode()).hexdigest() if size else "")
        start += size
    return [n_a, n_b, n_groups, n_a + n_b - n_groups], sums, pairs


def list_array(values: pa.Array) -> pa.Array:
    """One row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def sums_of(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each stretch of ``values``; the stretches follow each other and have these ``sizes``."""
    upto, ends = np.append(0, np.cumsum(values)), np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def judge_part(part: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of one part, with what the whole corpus says about the pairs of their links.

    ``known`` has ``place``, ``total`` and ``best`` of each pair of ids in the part.
    """
    rows = pa.Table.from_struct_array(pc.list_flatten(part["documents"]))
    linked = pc.list_flatten(part["links"])
    sizes = pc.list_value_length(linked).to_numpy().astype(np.int64)
    links, place = pc.list_flatten(linked).to_numpy(), known["place"].to_numpy()
    for name, column in (("n_best", "best"), ("count_sum", "total")):
        of_pair = np.zeros(len(place), np.int64)
        of_pair[place] = known[column].to_numpy()
        rows = rows.append_column(name, pa.array(sums_of(of_pair[links], sizes), pa.int64()))
    return rows.select(["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"])


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the tokens of ``VOCABULARY`` (A) and ``PIECES`` (B) for each row of ``documents``.

    Reads ``doc_id`` and the whole ``text``; returns ``doc_id``, ``COUNTS``, ``n_best`` (links whose
    pair of ids is the one that its B id is in most often in the corpus, ties included), ``count_sum``
    (over links, how often their pair is linked in the corpus) and ``groups_sha256``. Texts that are
    null or empty, or that the tokens of one side do not spell, have no tokens: zeros and an empty
    text. Repeated rows are counted and reported each; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "token_alignment")
    pieces = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECES).read_bytes()
    files = spark.sparkContext.broadcast((vocabulary_text(tokenizer_dir), pieces))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*files.value)
        for batch in batches:
            for part in chunks(batch, "text", PART_BYTES):
                aligned = [align(few["text"].to_pylist(), both) for few in chunks(part, "text", ALIGN_BYTES)]
                counts = [np.concatenate(found) for found in zip(*(counts for counts, _, _ in aligned))]
                sums = [digest for _, found, _ in aligned for digest in found]
                pairs = np.concatenate([found for *_, found in aligned])
                met, links, times = np.unique(pairs, return_inverse=True, return_counts=True)
                bounds = pa.array(np.append(0, np.cumsum(counts[-1])), pa.int32())
                links = pa.ListArray.from_arrays(bounds, pa.array(links, pa.int32()))
                rows = pa.StructArray.from_arrays(
                    [part["doc_id"], *map(pa.array, counts), pa.array(sums, pa.string())], ["doc_id", *COUNTS, "groups_sha256"])
                yield pa.RecordBatch.from_arrays(
                    [list_array(column) for column in (rows, pa.array(met), pa.array(times), links)],
                    ["documents", "pairs", "times", "links"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    parts = write_table(texts.mapInArrow(count_links, PARTS).withColumn("part", F.monotonically_increasing_id()),
                        f"{folder}/parts", **SMALL_ROW_GROUPS)
    met = parts.select("part", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "met")).select(
        "part", "place", F.col("met.pairs").alias("pair"), F.col("met.times").alias("times"))
    totals = write_table(met.groupBy("pair").agg(F.sum("times").alias("total")), f"{folder}/totals")
    id_b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    most = totals.groupBy(id_b).agg(F.max("total").alias("most"))
    judged = totals.withColumn("b", id_b).join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = met.join(judged, "pair").select(F.col("part").alias("of_part"), "place", "total", F.col("best").cast("bigint").alias("best"))
    columns = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNTS, "n_best", "count_sum"))
    return parts.select("part", "documents", "links").groupBy("part").cogroup(known.groupBy("of_part")).applyInArrow(
        judge_part, f"{columns}, groups_sha256 string")


def aligned_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the alignment of its tokens."""
    return align_documents(spark.read.parquet(f"{path}/documents.parquet"))
