"""Statistics of a whole text as Spark expressions: counts, repetition, letter case, symbols."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 5

#: The counts of ``text_counts``, in order.
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_repeat_words", "n_capitals", "n_marks", "n_digits",
    "n_distinct_words", "n_doubled_words", "n_dup_lines", "n_lines",
)

#: Shares and sizes made from the counts, comparable between short and long texts.
FEATURES = {
    "words": "cast(n_words AS double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "doubled_share": "n_doubled_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between white space, in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def matched_chars(text: Column, pattern: str) -> Column:
    """Characters of ``text`` inside matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that occur at least twice in the text.

    Windows are compared by 64-bit hash. Texts without a repeated window, which are most, end at
    the comparison of two sizes; the others sort their windows to find equal neighbours.
    """
    last = F.size(words) - WINDOW_WORDS
    windows = F.when(
        last >= 1,
        F.transform(F.sequence(F.lit(0), last),
                    lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"],
        )))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda total, n: total + n,
        ))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_counts(text: Column) -> Column:
    """An array of ``COUNTS`` over the whole of ``text``; a null or empty text has zeros."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def line_counts(kept: Column) -> Column:
        return F.array(F.size(kept) - F.size(F.array_distinct(kept)), F.size(kept))

    def counts(words: Column) -> Column:
        return F.array(
            F.size(words), F.length(F.array_join(words, "")), matched_chars(whole, SYMBOLS), repeated_words(words),
            matched_chars(whole, "[A-Z]+"), matched_chars(whole, "[!?]+"), matched_chars(whole, "[0-9]+"),
            F.size(F.array_distinct(words)),
            F.size(F.filter(words, lambda w, i: F.get(words, i + 1) == w)),
        )

    return F.concat(bind(words_of(text), counts), bind(lines, line_counts))


def with_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns of ``documents`` and the counts of ``text``, one column each.

    Exploding an array of one element computes the counts once a row: filters on them stay above
    it instead of repeating the whole expression.
    """
    counted = documents.select(*keep, F.explode(F.array(text_counts(F.col("text")))).alias("text counts"))
    return counted.select(
        *keep, *[F.col("text counts")[i].cast("long").alias(name) for i, name in enumerate(COUNTS)]
    )


def features() -> list[Column]:
    """The columns of ``FEATURES`` over a table that has the counts."""
    return [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
