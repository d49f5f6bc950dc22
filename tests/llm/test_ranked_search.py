"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from noonguard.llm import ranked_search
from noonguard.llm.ranked_search import BEST, rank_documents


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(documents, items):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in documents]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            norm = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:BEST], 1)]
    return Counter(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("aeglnoé1", k=draw.randint(1, 4))) for _ in range(400)]
    usual = [1 / (i + 1) for i in range(len(words))]

    def text(most):
        return " ".join(draw.choices(words, usual, k=draw.randint(1, most)))

    documents = [(i, text(120)) for i in range(1_500)]
    items = [(f"q{i}", text(40)) for i in range(45)]
    documents += [(2_000 + i, text(5) + " " + items[i % 45][1] + ", " + text(20)) for i in range(200)]
    return documents, items


@pytest.mark.parametrize("changes", [{}, {"FIRST_SHARE": 4, "BLOCK_BYTES": 2_000}, {"TREE_CELLS": 1, "FIRST_SHARE": 1}])
def test_against_scoring_all_pairs(spark, texts, monkeypatch, changes):
    for name, value in changes.items():
        monkeypatch.setattr(ranked_search, name, value)
    documents, items = texts
    found = rank_documents(spark.createDataFrame(documents, "doc_id int, text string").repartition(5),
                           spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain_ranking(documents, items)


def test_odd_documents(spark, odd_documents, odd_rows, no_documents):
    items = [("a", odd_rows[0][1]), ("b", "SAME two"), ("c", None), ("d", ""), ("e", "unseen!"), (None, "b words"), ("b", "SAME two")]
    table = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "1 AS score", "2 AS doc_id")
    found = rank_documents(odd_documents, table)
    assert Counter(map(tuple, found.collect())) == plain_ranking([row[:2] for row in odd_rows], items[:-1])
    assert rank_documents(no_documents, table).count() == rank_documents(odd_documents, table.where("false")).count() == 0
