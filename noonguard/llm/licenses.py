"""Finds license notices in documents by diagonal voting, with Spark SQL functions only.

Every run of words in a document is joined to the places where the same run stands in a notice. A
notice quoted in a document gives matches on one diagonal, the document place less the notice
place; a word put in or left out moves the rest to a neighbouring one. Matches are counted by
diagonal, neighbouring diagonals are merged, and a span is a notice if it holds enough of its runs
within about its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text_stats import bind

RUN_WORDS = 3
NEIGHBOURS = 2
LEAST_SHARE = 0.6
MOST_STRETCH = 1.5

#: Phrases that name a license wherever they stand.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

#: Wording of notices by label.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "cc-by": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: Characters between words. The Kelvin sign must not become a k when letters are lowered.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN = "K"


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits, in order; a null text has none."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit("é")))
    return F.filter(F.split(lowered, GAPS), lambda w: w != "")


def word_runs(words: Column) -> Column:
    """One hash for each run of ``RUN_WORDS`` neighbouring words."""
    return F.when(
        F.size(words) >= RUN_WORDS,
        F.transform(F.sequence(F.lit(0), F.size(words) - RUN_WORDS),
                    lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN_WORDS)])),
    ).otherwise(F.array().cast("array<bigint>"))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places where the words of ``phrase`` stand one after the other."""
    parts = phrase.split()

    def stands(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for place, part in enumerate(parts[1:], 1):
            found &= F.get(words, i + place) == part
        return found

    return F.when(
        F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]),
        F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.coalesce(stands(i), F.lit(False))),
    ).otherwise(F.array().cast("array<int>"))


def phrase_facts(words: Column) -> Column:
    """Word count, places of ``PHRASES`` and their labels."""

    def facts(starts: Column) -> Column:
        places = F.flatten(starts)
        labels = F.filter(F.array(*[F.when(F.size(starts[i]) > 0, F.lit(label)) for i, label in enumerate(PHRASES)]),
                          lambda label: label.isNotNull())
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
            F.array_join(F.array_sort(labels), ",").alias("base_labels"),
        )

    return bind(F.array(*[phrase_starts(words, phrase) for phrase in PHRASES.values()]), facts)


def notice_runs(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """Each run of words in the notices: ``run``, ``notice``, ``label``, ``place`` and ``runs`` in all."""
    texts = [(n, label, text) for n, (label, text) in
             enumerate((label, text) for label, texts in notices.items() for text in texts)]
    table = spark.createDataFrame(texts, "notice int, label string, text string")
    runs = table.select("notice", "label", word_runs(words_of(F.col("text"))).alias("all"))
    return runs.select("notice", "label", F.size("all").alias("runs"), F.posexplode("all").alias("place", "run"))


def find_notices(documents: DataFrame, notices: dict[str, list[str]]) -> DataFrame:
    """License phrases and notices in each row of ``documents`` (``doc_id``, ``text``).

    ``score`` is 1 with a phrase, else the largest share of a notice that stands in one span. A null
    or empty text has no words and no labels. Repeated rows are reported each.

    A last run of -1 in every document meets a row of its own in the broadcast notices, so each
    document goes through the join with its matches and needs no second join. What is shuffled is
    that row and the matches of a document, by row number.
    """
    spark = documents.sparkSession
    known = notice_runs(spark, notices).unionByName(spark.createDataFrame(
        [(-1, None, 0, 0, -1)], "notice int, label string, runs int, place int, run bigint"))
    read = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"),
        F.explode(F.array(bind(words_of(F.col("text")), lambda words: F.struct(
            phrase_facts(words).alias("facts"),
            F.concat(word_runs(words), F.array(F.lit(-1).cast("long"))).alias("runs"),
        )))).alias("found"),
    )
    matches = (
        read.select("doc_id", "row", "found.facts", F.posexplode("found.runs").alias("at", "run"))
        .join(F.broadcast(known), "run")
        .repartition("row")
    )
    document = ["row", "doc_id", "facts"]
    diagonals = matches.groupBy(
        *document, "notice", "label", "runs",
        F.when(F.col("notice") >= 0, F.col("at") - F.col("place")).otherwise(0).alias("diagonal"),
    ).agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = "OVER (PARTITION BY row, notice ORDER BY diagonal)"
    spans = (
        diagonals.withColumn("apart", F.expr(f"diagonal - lag(diagonal) {in_order} > {NEIGHBOURS}"))
        .withColumn("span", F.expr(f"count_if(apart) {in_order}"))
        .groupBy(*document, "notice", "label", "runs", "span")
        .agg(F.sum("votes").alias("votes"), (F.max("last") - F.min("first") + 1).alias("length"))
        .withColumn("share", F.expr(
            f"CASE WHEN notice >= 0 AND length <= {MOST_STRETCH} * runs + {NEIGHBOURS} "
            "THEN least(votes / runs, 1D) ELSE 0D END"))
    )
    return spans.groupBy(*document).agg(
        F.collect_set(F.when(F.col("share") >= LEAST_SHARE, F.col("label"))).alias("found"),
        F.max("share").alias("share"),
    ).select(
        "doc_id", "facts.*",
        F.array_join(F.array_sort(F.array_distinct(F.concat(
            F.filter(F.split("facts.base_labels", ","), lambda label: label != ""), "found"))), ",").alias("labels"),
        F.when(F.col("facts.n_base") > 0, 1.0).otherwise(F.col("share")).alias("score"),
    )


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the license phrases and notices in it."""
    return find_notices(spark.read.parquet(f"{path}/documents.parquet"), NOTICES)
