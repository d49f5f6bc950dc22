"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_stats import features, with_counts


def labelled_features(documents: DataFrame, labels: DataFrame, target: str, most_rows: int,
                      condition: str = "true") -> DataFrame:
    """Text features and the 0/1 label ``y`` of at most ``most_rows`` labelled documents.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``target``. Labels that
    are null are left out, and an id with several labels takes the largest. Which ids are taken
    follows from a hash of the id. The ids taken are broadcast, being ``most_rows`` at most.
    ``condition`` is SQL over the text counts that a document must meet.
    """
    ids = (
        labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(target).alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return with_counts(texts, "y").where(condition).select(F.col("y").cast("double"), *features()).limit(most_rows)
