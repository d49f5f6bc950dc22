"""Benchmark passages in documents against comparing every window."""

import hashlib
import re

from noonguard.llm import decontamination
from noonguard.llm.decontamination import clean_documents, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items):
    patterns = {}
    for item, text in items:
        found = words(text)
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            patterns.setdefault(tuple(found[i:i + size]), set()).add("" if item is None else str(item))
    results = []
    for doc_id, text, *_ in rows:
        found, hit, ids = words(text), set(), set()
        for size in {len(p) for p in patterns}:
            for i in range(len(found) - size + 1):
                if (window := tuple(found[i:i + size])) in patterns:
                    hit |= set(range(i, i + size))
                    ids |= patterns[window]
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        results.append((doc_id, len(found), len(hit), len(ids), digest, 0 < len(hit) and 20 * len(hit) >= len(found)))
    return results


def test_odd_documents_and_items(spark, odd_documents, odd_rows, no_documents):
    long, base = odd_rows[9][1], odd_rows[0][1]
    items = [(1, base[100:400].upper()), (2, long[5_000:5_400]), (2, "two words"), (None, base[300:500]), (3, None),
             (4, "same"), (5, ""), (10, base[100:400])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert [tuple(r) for r in find_contamination(odd_documents, benchmark).collect()] == expected(odd_rows, items)
    clean = clean_documents(odd_documents, benchmark)
    assert clean.columns == odd_documents.columns
    assert [r.doc_id for r in clean.collect()] == [r[0] for r in expected(odd_rows, items) if not r[5]]
    assert find_contamination(no_documents, benchmark).count() == 0
    assert not any(r.contaminated for r in find_contamination(odd_documents, benchmark.where("false")).collect())


def test_a_benchmark_of_many_blocks(spark, monkeypatch, odd_documents, odd_rows):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1_000)
    long, base = odd_rows[9][1], odd_rows[0][1]
    items = [(i, long[i * 300:i * 300 + 400]) for i in range(10)] + [(2, "two words"), (None, base[300:500]), (20, base[400:700])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    results = expected(odd_rows, items)
    assert sorted(map(str, map(tuple, find_contamination(odd_documents, benchmark).collect()))) == sorted(map(str, results))
    clean = clean_documents(odd_documents, benchmark)
    assert clean.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(r[0]) for r in results if not r[5])
