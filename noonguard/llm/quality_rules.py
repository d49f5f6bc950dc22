"""Quality rules learned as a decision list and applied as Spark conditional expressions.

Sequential covering over labelled text statistics: a rule is grown one threshold at a time until
it holds unwanted texts only, pruned against rows that it has not seen, and kept if it is still
precise there; the rows that it covers leave the table and the next rule is learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import labelled_features
from .text_stats import FEATURES, with_counts

TRAINING_ROWS = 8_000
LEAST_PRECISION = 0.9
LEAST_COVER = 4
MOST_CONDITIONS = 4

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``feature <= threshold`` where ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        over = table[self.feature] > self.threshold
        return over if self.above else ~over

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Which of ``rows`` (a mask) meet every condition of ``rule``."""
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def best_condition(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Condition | None:
    """The threshold that most raises the share of unwanted texts, weighted by those it keeps."""
    best, found = 1e-9, None
    y = bad[rows]
    before = np.log2(y.mean())
    for feature, column in table.items():
        order = np.argsort(column[rows], kind="stable")
        values, hits = column[rows][order], np.cumsum(y[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        below, below_bad = cuts + 1, hits[cuts]
        for above, size, kept in ((False, below, below_bad), (True, len(y) - below, hits[-1] - below_bad)):
            gain = np.where(kept > 0, kept * (np.log2(np.maximum(kept, 1) / size) - before), 0)
            if gain.max() > best:
                cut = cuts[gain.argmax()]
                best = gain.max()
                found = Condition(feature, above, float((values[cut] + values[cut + 1]) / 2))
    return found


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rules that find the rows where ``bad`` is true; none without such rows."""
    grow = np.arange(len(bad)) % 3 != 0
    left, rules = np.ones(len(bad), bool), []
    while (bad & left & grow).sum() >= LEAST_COVER:
        rule: Rule = ()
        rows = left & grow
        while len(rule) < MOST_CONDITIONS and not bad[rows].all():
            condition = best_condition(table, bad, rows)
            if condition is None:
                break
            rule, rows = (*rule, condition), covers((condition,), table, rows)

        def worth(candidate: Rule) -> float:
            hit = covers(candidate, table, left & ~grow)
            return (2 * bad[hit].sum() - hit.sum()) / (hit.sum() + 1)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        hit = covers(rule, table, left)
        if not rule or hit.sum() < LEAST_COVER or bad[hit].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """1-based position of the first rule that a text meets, 0 if none; needs the text counts."""
    if not rules:
        return F.lit(0)
    case = F
    for position, rule in enumerate(rules, 1):
        case = case.when(F.expr(" AND ".join(c.sql() for c in rule)), position)
    return case.otherwise(0)


def fit_rules(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules from at most ``most_rows`` labelled documents that pass the fixed base checks."""
    sample = labelled_features(documents, labels, "quality", most_rows, f"NOT ({BASE_FAILED})").collect()
    rows = np.array(sorted(map(tuple, sample)), dtype=float).reshape(-1, 1 + len(FEATURES))
    rows = rows[np.random.default_rng(0).permutation(len(rows))]
    return learn_rules({name: rows[:, i] for i, name in enumerate(FEATURES, 1)}, rows[:, 0] == 0)


def judge(documents: DataFrame, rules: list[Rule], *keep: str) -> DataFrame:
    """``keep`` columns, the text counts, ``base_failed``, ``rule`` (see ``verdict``) and ``kept``.

    Reads ``text`` whole. A null or empty text has no words and fails the base checks. Each row is
    judged by itself: repeated rows get the same answer and an empty table gives an empty result.
    """
    return (
        with_counts(documents, *keep)
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("rule", verdict(rules))
        .withColumn("kept", F.expr("NOT base_failed AND rule = 0"))
    )


def judged_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its word, symbol and repetition counts and whether it is kept."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    rules = fit_rules(documents, spark.read.parquet(f"{path}/labels.parquet"))
    return judge(documents, rules, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule",
    )


def passing_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the base checks and the learned rules keep, all columns."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return judge(rows, fit_rules(documents, labels), "document").where("kept").select("document.*")
