"""Scores the quality of documents with boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosted_trees import Forest, fit_forest
from .labelled import labelled_features
from .text_stats import FEATURES, features, with_counts

TRAINING_ROWS = 20_000
GOOD_FROM = 0.3
FOLDS = 5

#: SQL that is true for the fifth of the documents from whose labels nothing is learned.
HELD_OUT = f"coalesce(crc32(cast(doc_id AS string)) % {FOLDS} = 0, false)"


def fit_classifier(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Forest:
    """A forest for ``quality`` from at most ``most_rows`` labelled documents outside the held-out fold."""
    sample = labelled_features(documents, labels.where(f"NOT {HELD_OUT}"), "quality", most_rows).collect()
    rows = np.array(sorted(map(tuple, sample)), dtype=float).reshape(-1, 1 + len(FEATURES))
    return fit_forest(rows[:, 1:], rows[:, 0])


def score_documents(documents: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``documents``.

    The score depends on the text alone: repeated texts score alike, and a null text scores as an
    empty one. Rows with a null id are not held out. An empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(forest.predict(np.column_stack([c.to_numpy(float) for c in columns])))

    return (
        with_counts(documents, "doc_id")
        .select("doc_id", F.expr(HELD_OUT).alias("held_out"), score(*features()).alias("score"))
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
    )


def scored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its quality score, learned from the labelled ones."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    return score_documents(documents, fit_classifier(documents, spark.read.parquet(f"{path}/labels.parquet")))
