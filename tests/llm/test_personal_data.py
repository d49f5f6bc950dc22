"""Personal data. All addresses, numbers and tokens here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from noonguard.llm import personal_data
from noonguard.llm.personal_data import (
    find_personal_data, find_spans, mask_personal_data, masked, passes_luhn, pattern_spans, trained_tagger)
from noonguard.llm.private_examples import labelled_lines
from noonguard.llm.sequence_tagger import CLASSES, Tagger, char_classes

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_patterns_against_their_plain_form():
    draw = random.Random(1)
    for _ in range(5_000):
        text = "".join(draw.choice("a1.@-+ 4") for _ in range(draw.randrange(40)))
        plain = [("email", *m.span()) for m in EMAIL.finditer(text)] + [
            ("ip", *m.span()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[0] in ("email", "ip")] == plain


def digits(text):
    return [int(c) for c in text if c.isdigit()]


def has_check_digit(number):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_values(text):
    """Kind, start and end of all values of the fixed patterns, each pattern run over the whole text."""
    return [("email", *m.span()) for m in EMAIL.finditer(text)] + [
        ("ip", *m.span()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))] + [
        ("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        if 16 <= len(digits(m[0])) <= 19 and has_check_digit(digits(m[0]))] + [
        ("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]


def test_reported_values_against_the_plain_patterns(spark):
    """Random marks and digits, with card numbers made up to pass or fail the check."""
    draw, texts = random.Random(2), [None, ""]
    for _ in range(400):
        parts = []
        for _ in range(draw.randrange(1, 6)):
            number = [draw.randrange(10) for _ in range(draw.randint(14, 20))]
            if draw.random() < 0.7:
                number[-1] = next(d for d in range(10) if has_check_digit([*number[:-1], d]))
            parts.append(draw.choice((
                "".join(f"{d}{draw.choice(['', '', '', ' ', '-'])}" for d in number),
                "+" + "".join(draw.choice("0123456789 ().-") for _ in range(draw.randint(6, 20))),
                "".join(draw.choice("ab1.@-é") for _ in range(12)), ".".join(str(draw.randrange(300)) for _ in range(4)))))
        texts.append(draw.choice((" ", ", ", "\n", "x")).join(parts))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    totals = Counter()
    for row in find_personal_data(rows).collect():
        found = plain_values(texts[row.doc_id] or "")
        counts = Counter(kind for kind, *_ in found)
        totals += counts
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))
    assert min(totals[kind] for kind in ("email", "ip", "card", "phone")) > 20


def test_check_digits():
    assert passes_luhn("4111111111111111")
    assert not passes_luhn("4111111111111112")


def test_gradients():
    model, draw = Tagger.random(5, 4, 1), np.random.default_rng(0)
    for name in ("inputs", "states", "out", "bias", "moves"):
        setattr(model, name, getattr(model, name).astype(float))
    x, y = draw.integers(0, CLASSES, (3, 6)), draw.integers(0, 5, (3, 6))
    for weight, gradient in zip(model.weights(), model.gradients(x, y)[1]):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weight[place] += step
            losses.append(model.gradients(x, y)[0])
        weight[place] += 1e-5
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(gradient[place], rel=1e-4)


def test_tagger_on_lines_it_has_not_seen():
    lines = labelled_lines(300, 80, seed=9)
    right = trained_tagger().decode(np.stack([char_classes(t) for t, _ in lines])) == np.stack([y for _, y in lines])
    assert right.mean() > 0.98


def test_tagger_adds_what_patterns_miss():
    filler = "the ship left the harbour at noon and "
    text = f'{filler * 9}token = "{"0a1b2c3d4e" * 4}" {filler * 9}+1 (201) 555-0123 190.137.20.15 {filler}'
    base, spans = find_spans([text], trained_tagger())[0]
    assert {kind for kind, *_ in base} == {"ip"}
    assert {(kind, text[a:b]) for kind, a, b in spans} == {
        ("ip", "190.137.20.15"), ("secret", "0a1b2c3d4e" * 4), ("phone", "+1 (201) 555-0123")}
    assert find_spans([filler * 50], trained_tagger())[0] == ([], [])


def test_masks():
    assert masked("a 1.2.3.4 b", [("ip", 2, 9)]) == "a <IP> b"
    assert masked("abcdef", [("email", 1, 4), ("phone", 2, 5)]) == "a<EMAIL>f"


def test_tables(odd_documents, no_documents, odd_rows):
    assert [r.doc_id for r in find_personal_data(odd_documents).collect()] == [r[0] for r in odd_rows]
    assert find_personal_data(no_documents).count() == 0
    same = mask_personal_data(odd_documents)
    assert same.columns == odd_documents.columns
    assert [(r.text, r.n_chars) for r in same.collect()] == [(r[1], r[3] if r[1] is None else len(r[1])) for r in odd_rows]


def test_windows_left_out_hold_no_values(monkeypatch):
    # All values are made up: generated lines, and long tokens that reach far beyond their digits.
    lines = [text for text, _ in labelled_lines(60, 80)]
    words = "plain words without any value in them " * 8
    texts = [words.join(lines[n::6]) for n in range(6)]
    texts += [f"{words}secret token=sk_live_{'abcdefghijklm' * n}42 {words}" for n in (1, 5, 30)]
    quick = personal_data.tagged_spans(texts, personal_data.trained_tagger())
    monkeypatch.setattr(personal_data, "CLUE", re.compile("(?s)."))
    assert quick == personal_data.tagged_spans(texts, personal_data.trained_tagger())
    assert all(quick[:6])
