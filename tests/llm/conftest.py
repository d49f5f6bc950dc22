"""Odd documents that every operator has to take, all invented for these tests."""

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, n_chars bigint"


def prose(words, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeginorstué") for _ in range(draw.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    long = prose(30_000, 1)
    base = prose(200, 2)
    return [
        (1, base, "en", 1), (2, base + " one more", "en", 2), (2, base + " one more", "en", 2), (3, base, None, 3),
        (4, None, "en", 0), (5, "", "en", 0), (6, " \t\n ", "en", 4), (7, "two words", "en", 9), (8, "two words", "fr", 9),
        (9, long, "de", 5), (10, long[:-40], "de", 6), (None, prose(50, 3), "es", 7), (None, None, None, None),
        (11, "same same same same same " * 30, "en", 8), (12, "a\nb c\nb c\n\n\nb c", "en", 9),
        (13, "x### y%%% <z> & " * 20, "en", 1), (14, prose(300, 4).upper(), "en", 1),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows, with further columns named like the operators' own results."""
    return spark.createDataFrame(odd_rows, COLUMNS).selectExpr(
        "*", "1 AS n_words", "'x' AS kept", "'y' AS row_key", "2 AS score", "3 AS label", "4 AS counts", "5 AS shard")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
