"""Packs tokenised documents into training sequences of fixed length.

First-fit decreasing: pieces go, longest first, into the first sequence with room. A tournament
tree over the free room of all sequences, where each node holds the most of its two children, leads
to that sequence in one descent. Documents are dealt to random groups that are packed apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .tokens import encoding, token_ids, vocabulary_text
from .word_codes import chunks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 16_384

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each length, taken in the given order, each in the first bin with room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
    """``pieces`` with ``bin``, numbered from 0, and ``offset``, the place in it."""
    pieces = pieces.sort_values("length", ascending=False, kind="stable")
    pieces["bin"] = first_fit(pieces["length"].tolist(), SEQUENCE_TOKENS)
    pieces["offset"] = pieces.groupby("bin")["length"].cumsum() - pieces["length"]
    return pieces


def cut_documents(documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``SEQUENCE_TOKENS`` tokens of each document, with a checksum of their ids.

    ``with_ids`` adds the ids themselves.

    A document's ids end with ``END_OF_DOCUMENT``, the only id of a null or empty text.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary_text(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = np.append(token_ids(text or "", encoder), np.array([END_OF_DOCUMENT], "<u4"))
                    for start in range(0, len(ids), SEQUENCE_TOKENS):
                        piece = ids[start:start + SEQUENCE_TOKENS]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype("i4")))
                *numbers, ids = zip(*rows)
                columns = [pa.array(column, pa.int64()) for column in numbers]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    schema = f"{PIECES}, ids array<int>" if with_ids else PIECES
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``, and its ``ids`` if ``with_ids``.

    Reads ``doc_id`` and the whole ``text``. Repeated rows are packed each; an empty table gives an
    empty result. The pieces are written once, so that texts are tokenised once and a lost task
    cannot deal them anew; the groups have about ``GROUP_PIECES`` pieces at every size.
    """
    pieces = cut_documents(documents, tokenizer_dir, with_ids).withColumn("place", F.monotonically_increasing_id())
    pieces = write_table(pieces, run_dir(documents.sparkSession, "pieces"))
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    packed = (
        pieces.drop("ids").withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack_group, f"{PIECES}, place bigint, group bigint, bin bigint, offset bigint")
    )
    if with_ids:
        packed = packed.join(pieces.select("place", "ids"), "place")
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("bin") * groups + F.col("group")).alias("sequence_id"), "offset",
        *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{path}/documents.parquet"))
