"""Turns a corpus of documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the
corpus, which also holds the labels and the benchmark. All but the last return documents with the
columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noonguard.llm.decontamination import clean_documents
from noonguard.llm.near_duplicates import distinct_documents
from noonguard.llm.packing import pack_documents
from noonguard.llm.personal_data import mask_personal_data
from noonguard.llm.quality_rules import passing_documents
from noonguard.session import run_dir, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return passing_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: four fifths of their runs of five words are the same."""
    return distinct_documents(docs, words=5, percent=80)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked and ``n_chars`` counted anew."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of fixed length, with their token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; each stage's result is written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
