"""Finds the documents that score highest for each of many query texts.

1. Each document becomes a vector: for every term that any query has, its number of occurrences.
2. From these vectors come the corpus-wide counts that weigh the terms. A document's score for a query
   is then a sum over the query's terms of one whole number for each term and document.
3. In every task a tree over the documents and one over the queries are searched together. A node of
   documents holds the largest number of any of them for each term, a node of queries the terms of any
   of them. Together they bound the scores of all their pairs. Where the bound is below the weakest
   score that still counts for these queries, all pairs are left out at once.

A first search over a few documents gives scores that the best ones of all documents reach at least, so
tasks leave out most documents from the start. Which documents it reads changes the work, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, write_table
from .word_codes import LETTERS_AND_DIGITS, chunks, split_words

BEST = 50
#: Query text that is searched in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: One in so many documents is searched first.
FIRST_SHARE = 64

#: Queries and documents in a node of each level, from the top.
NODE_QUERIES = (16, 4, 1)
NODE_DOCUMENTS = (512, 64, 8)
#: Numbers that the lowest level of a document tree may hold.
TREE_CELLS = 1 << 22

VECTORS = "doc_id bigint, n bigint, terms array<int>, times array<bigint>"
FOUND = "query int, doc_id bigint, score bigint"
LAST_ID = np.iinfo(np.int64).max


def distinct_terms(texts: list[str]) -> list[np.ndarray]:
    """Ascending codes of the distinct terms of each text."""
    words = split_words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
    return [np.unique(words.codes[a:b]) for a, b in zip(words.first, words.first[1:])]


def term_vectors(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms, and occurrences of the terms of ``vocabulary``, for each document."""
    for batch in batches:
        for part in chunks(batch, "text"):
            words = split_words(part["text"], LETTERS_AND_DIGITS)
            n = np.diff(words.first)
            term = np.minimum(np.searchsorted(vocabulary, words.codes), len(vocabulary) - 1)
            known = vocabulary[term] == words.codes
            keys = np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + term[known]
            keys, times = np.unique(keys, return_counts=True)
            bounds = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n),
                 pa.ListArray.from_arrays(bounds, pa.array(keys % len(vocabulary), pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(times))], ["doc_id", "n", "terms", "times"])


class Ranking:
    """The best documents so far for each query.

    ``queries`` holds the term numbers of each query, ``weights`` the weight of each term, and
    ``least`` a score for each query that its best documents reach at least. ``scale`` has the number
    of documents with terms and the number of all terms.
    """

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, least: np.ndarray, scale: tuple[int, int]):
        # Queries whose weightiest term is the same lie side by side.
        self.order = sorted(range(len(queries)), key=lambda q: queries[q][np.argmax(weights[queries[q]])])
        self.nodes = [[np.unique(np.concatenate([queries[q] for q in self.order[i:i + size]]))
                       for i in range(0, len(queries), size)] for size in NODE_QUERIES]
        self.weights, self.scale = weights, scale
        self.weakest = np.maximum(least, 1)[self.order]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        most = NODE_DOCUMENTS[-1] * TREE_CELLS // len(weights)
        self.documents = max(most // NODE_DOCUMENTS[0], 1) * NODE_DOCUMENTS[0]

    def add(self, doc_id: np.ndarray, n: np.ndarray, size: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search documents with ``n`` terms, of which the next ``size`` entries of ``terms`` are in queries."""
        documents, all_terms = self.scale
        norm = 50 + 50 * n * documents // all_terms
        owner = np.repeat(np.arange(len(n)), size)
        scores = self.weights[terms] * (1_000_000_000 * times // (1_000 * times + 20 * norm[owner]))
        # Documents whose strongest term is the same share nodes.
        strongest = terms[np.lexsort((scores, owner))[np.cumsum(size) - 1]]
        order = np.argsort(strongest, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        entries = np.argsort(place[owner], kind="stable")
        self.doc_id, self.size = doc_id[order], size[order]
        self.start = np.cumsum(self.size) - self.size
        self.terms, self.scores = terms[entries], scores[entries]

        tops = -(-len(n) // NODE_DOCUMENTS[0])
        lowest = tops * NODE_DOCUMENTS[0] // NODE_DOCUMENTS[-1]
        largest = np.zeros(len(self.weights) * lowest, np.int64)
        np.maximum.at(largest, self.terms.astype(np.int64) * lowest + place[owner][entries] // NODE_DOCUMENTS[-1], self.scores)
        self.largest = [largest.reshape(len(self.weights), lowest)]
        for above, below in zip(NODE_DOCUMENTS[-2::-1], NODE_DOCUMENTS[:0:-1]):
            self.largest.insert(0, self.largest[0].reshape(len(self.weights), -1, above // below).max(axis=2))
        for node in range(len(self.nodes[0])):
            self.descend(0, node, np.arange(tops))

    def descend(self, level: int, node: int, documents: np.ndarray) -> None:
        """Search the queries of ``node`` in those of the nodes ``documents`` that may hold a better one."""
        weakest = self.weakest[node * NODE_QUERIES[level]:(node + 1) * NODE_QUERIES[level]].min()
        bound = self.largest[level][self.nodes[level][node][:, None], documents].sum(axis=0)
        documents = documents[bound >= weakest]
        if not len(documents):
            return
        if level + 1 == len(NODE_QUERIES):
            inside = (documents[:, None] * NODE_DOCUMENTS[-1] + np.arange(NODE_DOCUMENTS[-1])).ravel()
            self.rank(node, inside[inside < len(self.doc_id)])
            return
        wide, parts = NODE_DOCUMENTS[level] // NODE_DOCUMENTS[level + 1], NODE_QUERIES[level] // NODE_QUERIES[level + 1]
        below = (documents[:, None] * wide + np.arange(wide)).ravel()
        for child in range(node * parts, min((node + 1) * parts, len(self.nodes[level + 1]))):
            self.descend(level + 1, child, below)

    def rank(self, query: int, documents: np.ndarray) -> None:
        """Score ``documents`` for ``query`` and keep the best."""
        own = np.zeros(len(self.weights), bool)
        own[self.nodes[-1][query]] = True
        size = self.size[documents]
        first = np.cumsum(size) - size
        entries = np.repeat(self.start[documents] - first, size) + np.arange(int(size.sum()))
        scores = np.add.reduceat(self.scores[entries] * own[self.terms[entries]], first)
        good = scores >= self.weakest[query]
        if not good.any():
            return
        scores = np.append(self.best[query][0], scores[good])
        ids = np.append(self.best[query][1], self.doc_id[documents[good]])
        order = np.lexsort((ids, -scores))[:BEST]
        self.best[query] = scores[order], ids[order]
        if len(order) == BEST:
            self.weakest[query] = max(self.weakest[query], scores[order[-1]])

    def found(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.best]
        scores, ids = (np.concatenate([pair[side] for pair in self.best]) for side in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.order, sizes), pa.int32()), pa.array(ids, mask=ids == LAST_ID), pa.array(scores)],
            ["query", "doc_id", "score"])


def best_documents(vectors: DataFrame, ranking: tuple) -> DataFrame:
    """The ``BEST`` rows of ``vectors`` for each query with their ``rank``; ``ranking`` has what ``Ranking`` takes."""
    shared = vectors.sparkSession.sparkContext.broadcast(ranking)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ranking.documents):
                part = batch.slice(start, ranking.documents)
                ranking.add(*(column.to_numpy() for column in (
                    pc.fill_null(part["doc_id"], LAST_ID), part["n"], pc.list_value_length(part["terms"]),
                    part["terms"].flatten(), part["times"].flatten())))
        yield ranking.found()

    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return vectors.where(F.size("terms") > 0).mapInArrow(search, FOUND).withColumn(
        "rank", F.row_number().over(best_first)).where(F.col("rank") <= BEST)


def search_block(texts: DataFrame, items: list[tuple[str, str]], folder: str) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` for the queries ``items``."""
    spark = texts.sparkSession
    codes = distinct_terms([text for _, text in items])
    names = [name for (name, _), terms in zip(items, codes) if len(terms)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]))
    if not names:
        return spark.createDataFrame([], "item_id string, rank int, doc_id bigint, score bigint")
    shared = spark.sparkContext.broadcast(vocabulary)
    vectors = write_table(texts.mapInArrow(lambda batches: term_vectors(batches, shared.value), VECTORS), f"{folder}/vectors")
    documents, terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * count + 1))) for count in holding.tolist()])
    queries = [np.searchsorted(vocabulary, terms) for terms in codes if len(terms)]

    least = np.zeros(len(queries), np.int64)
    some = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0)
    for query, score in best_documents(some, (queries, weights, least, (documents, terms))).where(
            F.col("rank") == BEST).select("query", "score").collect():
        least[query] = score
    found = best_documents(vectors, (queries, weights, least, (documents, terms)))
    named = spark.createDataFrame(list(enumerate(names)), "query int, item_id string")
    return found.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` highest-scoring rows of ``documents`` for each row of ``items``.

    Reads ``doc_id`` and the whole ``text`` of documents, ``item_id`` and ``text`` of items; returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Documents without any term of an item are
    not listed; equal scores go by id, rows without an id last. Repeated documents are ranked each,
    repeated items once. Texts that are null, empty or without terms neither find nor are found; an
    empty table gives an empty result. Items are searched in blocks of about ``BLOCK_BYTES`` of text,
    each of which reads all documents.
    """
    folder = run_dir(documents.sparkSession, "ranked_search")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = None
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").collect()
        part = search_block(texts, sorted(map(tuple, rows), key=str), f"{folder}/{block}")
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, path: str) -> DataFrame:
    """The best documents for each item of the benchmark."""
    return rank_documents(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))
