"""Finds personal data in documents: exact patterns, and a trained tagger for other ways of writing.

The patterns define e-mail addresses, IP addresses, card numbers and phone numbers. The tagger adds
values that they miss, such as phone numbers without a country code and secret tokens. It reads
overlapping windows; each character takes its tag from the window in whose middle half it lies, and
values are put together over the whole text. Windows that cannot hold part of a value are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .private_examples import KINDS, labelled_lines
from .sequence_tagger import OTHER, Tagger, char_classes, fit_tagger
from .word_codes import chunks

Span = tuple[str, int, int]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CARD_NUMBER = re.compile(r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])")
CLUE = re.compile(r"[0-9@]+")

WINDOW = 128
HALF = WINDOW // 2
REACH = 24
WINDOWS_AT_ONCE = 512
#: Digits that a value found by the tagger has at least.
LEAST_DIGITS = {"email": 0, "ip": 4, "phone": 8, "secret": 2}
LEAST_LENGTH = 7

RESULT = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
          "spans string")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses around each ``@``, found outwards from it so that long words cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(free, at + 1))


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Values that the fixed patterns define, by kind and start."""
    if not CLUE.search(text):
        return []
    ips = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    cards = [m.span() for m in CARD.finditer(text)
             if 16 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d)]
    phones = [m.span() for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return [*emails(text), *(("ip", *s) for s in ips), *(("card", *s) for s in cards), *(("phone", *s) for s in phones)]


@lru_cache(maxsize=2)
def trained_tagger(lines: int = 4_000, length: int = 80, epochs: int = 6) -> Tagger:
    """The tagger, trained on labelled lines; the same numbers give the same model."""
    examples = labelled_lines(lines, length)
    return fit_tagger(np.stack([char_classes(t) for t, _ in examples]), np.stack([y for _, y in examples]),
                      1 + 2 * len(KINDS), epochs=epochs)


def blocks_of(start: int, end: int) -> range:
    """Numbers of the windows whose own characters cover those from ``start`` up to ``end``."""
    return range(max(0, start - HALF // 2) // HALF, max(0, end - 1 - HALF // 2) // HALF + 1)


def own_tags(texts: list[str], places: list[tuple[int, int]], tagger: Tagger) -> dict[tuple[int, int], np.ndarray]:
    """For each (text, window) the kinds of the window's own characters: its middle half, the first one's start too."""
    found = {}
    for first in range(0, len(places), WINDOWS_AT_ONCE):
        some = places[first:first + WINDOWS_AT_ONCE]
        x = np.full((len(some), WINDOW), OTHER)
        for row, (i, block) in zip(x, some, strict=True):
            classes = char_classes(texts[i][block * HALF:block * HALF + WINDOW])
            row[:len(classes)] = classes
        kinds = ((tagger.decode(x) + 1) // 2).astype(np.int8)
        for row, place in zip(kinds, some, strict=True):
            found[place] = row[HALF // 2 if place[1] else 0:WINDOW - HALF // 2].copy()
    return found


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Values that the tagger finds in each text; the same as if it read every window.

    Windows around digits and ``@`` are read first, as every value has one. Where a value goes on beyond
    them, further windows follow, twice as many each time.
    """
    wanted = {(i, block) for i, text in enumerate(texts) for clue in CLUE.finditer(text)
              for block in blocks_of(clue.start() - REACH, min(len(text), clue.end() + REACH))}
    tags: dict[tuple[int, int], np.ndarray] = {}
    more = 1
    while wanted:
        new = own_tags(texts, sorted(wanted), tagger)
        tags |= new
        wanted = {(i, block) for (i, last), kinds in new.items() if kinds[-1]
                  for block in range(last + 1, min(last + more, blocks_of(0, len(texts[i]))[-1]) + 1)}
        wanted |= {(i, block) for (i, first), kinds in new.items() if kinds[0] for block in range(max(0, first - more), first)}
        wanted -= tags.keys()
        more *= 2
    found: list[list[Span]] = [[] for _ in texts]
    for i, block in sorted(tags):
        kinds, start = tags[i, block], block * HALF + (HALF // 2 if block else 0)
        edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
        for a, b in zip(edges.tolist(), edges[1:].tolist()):
            if kinds[a]:
                span = KINDS[kinds[a] - 1], start + a, start + b
                if found[i] and found[i][-1][0] == span[0] and found[i][-1][2] == span[1]:
                    span = span[0], found[i].pop()[1], span[2]
                found[i].append(span)
    return [[value for span in spans for value in trimmed(text, span)]
            for text, spans in zip(texts, found, strict=True)]


def trimmed(text: str, span: Span) -> Iterator[Span]:
    """The whole values in a span of the tagger, without marks and spaces at their ends.

    Card numbers written one after the other may come as one span; only those with a right check
    digit are values.
    """
    kind, start, end = span
    if kind == "card":
        for number in CARD_NUMBER.finditer(text, start, end):
            if passes_luhn(digits_of(number[0])):
                yield kind, *number.span()
        return
    end = min(end, len(text))
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    value = text[start:end]
    if len(value) >= LEAST_LENGTH and len(digits_of(value)) >= LEAST_DIGITS[kind] and (kind != "email" or "@" in value):
        yield kind, start, end


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the values of the fixed patterns, and all values with those that the tagger
    adds where no pattern matches. Both are in order of kind, then start."""
    results = []
    for text, more in zip(texts, tagged_spans(texts, tagger), strict=True):
        base = pattern_spans(text)
        added = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        results.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return results


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each value replaced by its kind in angle brackets; overlapping ones by one."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join([*parts, text[free:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and places (code points, end exclusive) of personal data in each row of ``documents``.

    Reads ``doc_id`` and the whole ``text``; a null text counts as empty, repeated rows are reported
    each, an empty table gives an empty result.
    """
    tagger = documents.sparkSession.sparkContext.broadcast(trained_tagger())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for base, spans in find_spans([t or "" for t in part["text"].to_pylist()], tagger.value):
                    counts = [sum(kind == k for k, _, _ in base) for kind in KINDS[:4]]
                    rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, zip(*rows))],
                    ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(report, RESULT)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with all columns, personal data in ``text`` replaced by its kind; null stays null.

    A column ``n_chars`` is counted anew, but stays as it is where the text is null.
    """
    tagger = documents.sparkSession.sparkContext.broadcast(trained_tagger())

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = part["text"].to_pylist()
                found = find_spans([text or "" for text in texts], tagger.value)
                clean = [text and masked(text, spans) for text, (_, spans) in zip(texts, found, strict=True)]
                place = part.schema.get_field_index("text")
                yield part.set_column(place, part.schema.field(place), pa.array(clean, part.schema.field(place).type))

    result = documents.mapInArrow(mask, documents.schema)
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(documents.schema["n_chars"].dataType))
    return result


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the personal data in it."""
    return find_personal_data(spark.read.parquet(f"{path}/documents.parquet"))
