"""Groups of similar documents against comparing all pairs."""

import random
import re

import pytest

import corpus_pipeline
from noonguard.llm import near_duplicates
from noonguard.llm.set_search import occurring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def all_pairs(rows):
    sets, group = [shingles(text) for _, text, *_ in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, *_), g in zip(rows, group):
        smallest[g] = min(filter(None, (smallest.get(g), doc_id)), default=None)
    return sorted(map(str, ((row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group))))


def joined(documents):
    return sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in near_duplicates.join_documents(documents).collect())


def test_odd_documents(odd_documents, odd_rows, no_documents):
    assert joined(odd_documents) == all_pairs(odd_rows)
    assert joined(no_documents) == []


@pytest.mark.parametrize("block_elements", [1_000_000, 400])
def test_a_chain_of_copies(spark, monkeypatch, block_elements):
    """Copies that drift apart: neighbours are similar, the ends are not."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", block_elements)
    draw, words, rows = random.Random(3), [f"w{i}" for i in range(120)], []
    for doc_id in range(60):
        words[draw.randrange(120)] = f"new{doc_id}"
        rows.append((doc_id + 1, " ".join(words)))
    assert joined(spark.createDataFrame(rows, "doc_id bigint, text string")) == all_pairs(rows)


def test_related_sets_stay_in_bounded_blocks(spark, monkeypatch):
    """Texts from one template, most too different to be linked, with near copies in between."""
    draw, template, rows = random.Random(7), [f"w{i}" for i in range(100)], []
    for doc_id in range(1, 121):
        own = [f"own{doc_id}x{i}" for i in range(draw.choice((20, 25, 30)))]
        rows.append((doc_id, " ".join(template + own)))
        if doc_id % 10 == 0:
            rows.append((1_000 + doc_id, " ".join(template + own + ["more"])))
    held, search_blocks = [], near_duplicates.search_blocks

    def watched(sets, *likeness):
        held.extend(row["n"] for row in sets.groupBy("neighbourhood", "block").agg({"size": "sum"}).toDF(
            "neighbourhood", "block", "n").collect())
        return search_blocks(sets, *likeness)

    monkeypatch.setattr(near_duplicates, "search_blocks", watched)
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", 4_000)
    assert joined(spark.createDataFrame(rows, "doc_id bigint, text string")) == all_pairs(rows)
    assert len(held) > 4 and max(held) < 2 * 4_000


def test_classes_with_many_rows(spark, monkeypatch):
    """Exact and near copies so frequent that their rows are not dealt by key."""
    monkeypatch.setattr("noonguard.llm.components.HOT_ROWS", 5)
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(i, text) for i in range(30, 60)] + [(i, f"{text} more{i}") for i in range(10, 30)] + [(5, "other"), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert joined(documents) == all_pairs(rows)
    assert sorted(r.doc_id for r in near_duplicates.distinct_documents(documents).collect()) == [5, 6, 10]


def test_row_keys_tell_rows_apart(spark):
    rows = [(None, None), (None, ""), (1, None), (1, ""), (1, "1"), (11, ""), (None, "1:"), (-1, ":"), (1, ":")]
    keyed = near_duplicates.with_row_key(spark.createDataFrame(rows * 2, "doc_id bigint, text string"))
    assert keyed.select("row_key").distinct().count() == len(rows)


def test_one_document_of_each_group_stays(odd_documents):
    kept = near_duplicates.distinct_documents(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(
        ["1", "4", "5", "6", "7", "9", "None", "None", "11", "12", "13", "14"])


def test_a_copy_with_a_fifth_appended_goes_from_the_corpus(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text), (2, text + "".join(f" more{i}" for i in range(70)))]
    kept = corpus_pipeline.keep_distinct(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert [row.doc_id for row in kept.collect()] == [1]


def test_ids_of_type_int(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = spark.createDataFrame([(1, text), (2, text + " more"), (3, "other")], "doc_id int, text string")
    assert sorted(row.doc_id for row in near_duplicates.distinct_documents(rows).collect()) == [1, 3]


def test_occurrences_against_counting():
    draw = random.Random(5)
    for _ in range(300):
        lists = [sorted(draw.sample(range(40), draw.choice((1, 2, 5, 35)))) for _ in range(draw.randint(1, 12))]
        least = draw.randint(1, 12)
        assert occurring(lists, least) == [n for n in range(40) if sum(n in numbers for numbers in lists) >= least]
