"""Text statistics against plain counting, learned rules and scores against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from noonguard.llm.boosted_trees import fit_forest
from noonguard.llm.quality_classifier import fit_classifier, score_documents
from noonguard.llm.quality_rules import covers, fit_rules, judge, learn_rules, passing_documents
from noonguard.llm.text_stats import COUNTS, FEATURES, with_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated),
            len(re.findall("[A-Z]", text)), len(re.findall("[!?]", text)), len(re.findall("[0-9]", text)),
            len(set(words)), sum(a == b for a, b in zip(words, words[1:])), len(lines) - len(set(lines)), len(lines))


def test_counts(odd_documents, no_documents):
    rows = with_counts(odd_documents, "doc_id", "text").collect()
    assert [tuple(row[name] for name in COUNTS) for row in rows] == [counted(row.text) for row in rows]
    assert with_counts(no_documents, "doc_id").count() == 0


def corpus(spark, data_dir):
    return (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))


def test_rules_keep_good_documents(spark, data_dir):
    documents, labels = corpus(spark, data_dir)
    judged = judge(documents, fit_rules(documents, labels), "doc_id").join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in judged if row.quality == 1 and not row.base_failed]) > 0.98
    assert np.mean([row.kept for row in judged if row.quality == 0]) < 0.1


def test_passing_rows_are_unchanged(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id bigint, quality int")
    kept = passing_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == ["1", "10", "14", "2", "2", "3", "9", "None"]
    assert passing_documents(no_documents, labels).count() == 0


def test_a_rule_is_found_and_stated():
    draw = np.random.default_rng(0)
    table = {"words": draw.random(600), "symbols_per_word": draw.random(600)}
    bad = (table["words"] > 0.5) & (table["symbols_per_word"] > 0.7)
    rules = learn_rules(table, bad)
    assert {condition.feature for condition in rules[0]} == {"words", "symbols_per_word"}
    assert learn_rules(table, np.zeros(600, bool)) == []


def test_rules_in_spark_against_numpy(spark, data_dir):
    """The conditions that Spark evaluates pick the same first rule as the learner's own test of each rule."""
    documents, labels = corpus(spark, data_dir)
    rules = fit_rules(documents, labels)
    rows = judge(documents, rules, "doc_id").select("rule", *(F.expr(sql).cast("double").alias(f) for f, sql in FEATURES.items())).collect()
    table = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    first, every = np.zeros(len(rows), int), np.ones(len(rows), bool)
    for position, rule in reversed(list(enumerate(rules, 1))):
        first[covers(rule, table, every)] = position
    assert [row.rule for row in rows] == first.tolist()
    assert len(set(first.tolist())) > 1


def test_classifier_on_the_held_out_fold(spark, data_dir):
    documents, labels = corpus(spark, data_dir)
    rows = score_documents(documents, fit_classifier(documents, labels)).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95


def test_scores_without_labels_or_rows(odd_documents, no_documents, spark):
    forest = fit_classifier(odd_documents, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {row.score for row in score_documents(odd_documents, forest).collect()} == {0.5}
    assert score_documents(no_documents, forest).count() == 0


@pytest.mark.parametrize("rule", [lambda x: x[:, 0] > 0.3, lambda x: (x[:, 0] > 0.5) != (x[:, 1] > 0.5)])
def test_forest_learns(rule):
    rows = np.random.default_rng(1).random((3000, 3))
    forest = fit_forest(rows[:2000], rule(rows[:2000]).astype(float))
    assert ((forest.predict(rows[2000:]) > 0.5) == rule(rows[2000:])).mean() > 0.95


def test_a_first_split_against_trying_every_threshold():
    draw = np.random.default_rng(4)
    rows = draw.integers(0, 12, (200, 3)).astype(float)
    target = (rows[:, 1] + draw.normal(0, 3, 200) > 6).astype(float)
    forest = fit_forest(rows, target, trees=1, depth=1, smoothing=2.0, rate=1.0)
    share = (target.sum() + 1) / 202

    def leaf(part):
        return (target[part] - share).sum() / (part.sum() * share * (1 - share) + 2)

    def gain(f, cut):
        over = rows[:, f] > cut
        return sum((target[part] - share).sum() * leaf(part) for part in (over, ~over))

    tried = {(f, cut): gain(f, cut) for f in range(3) for cut in range(11)}
    f, cut = forest.feature[0, 0], forest.threshold[0, 0]
    assert gain(f, cut) == pytest.approx(max(tried.values()))
    assert forest.leaf[0] == pytest.approx([leaf(rows[:, f] <= cut), leaf(rows[:, f] > cut)])


def test_rows_descend_together_as_they_would_alone():
    draw = np.random.default_rng(5)
    rows = draw.random((300, 4))
    forest = fit_forest(rows, (rows[:, 0] * rows[:, 1] > 0.2).astype(float), trees=12, depth=3)
    for row, chance in zip(rows, forest.predict(rows), strict=True):
        odds = forest.base
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            odds += leaf[node - len(feature)]
        assert chance == pytest.approx(1 / (1 + np.exp(-odds)))
