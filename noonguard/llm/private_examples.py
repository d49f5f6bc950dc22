"""Labelled lines for training the tagger of personal data. All values in them are invented."""

from __future__ import annotations

import numpy as np

KINDS = ("email", "ip", "card", "phone", "secret")

#: Per kind, patterns of made-up values: 9 a digit, a a small letter, A a capital, h a hex digit;
#: other characters stand for themselves. Text in braces comes before the value and is not labelled.
VALUES = {
    "email": ("aaaa.99@aaaa9.aaaaaaa.aaa", "aaaaaa@aaaaa.aaa", "aaa_aaaa@aaaa-aa.aa", "99.aaaa@aaaaaa.aaa"),
    "ip": ("99.999.99.9", "999.99.999.999", "9.99.9.99", "hhhh:hh::hhhh:h"),
    "card": ("9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999"),
    "phone": ("+9 (999) 999-9999", "+99 99 9999999", "(999) 999-9999", "999-999-9999"),
    "secret": ('{token = "}' + "h" * 40, '{token = "}' + "H" * 40, '{api_key: }' + "hA9a" * 8,
               '{TOKEN = "}' + "H" * 40, "{password=}aA9a9AaA99a"),
}

#: Numbers and references that are no personal data, written in the same way.
HARMLESS = ("9", "99", "9999", "9.9", "99,999", "9999-99-99", "99:99", "99%", "$99.99", "Version 9.9", "version 9",
            "(9999)", "No. 999", "9aa", "@aaaa", "a = 9", "aaa_9", '"aaaaaa"', "[99]", "9/99", "#999", "hhhh")

MARKS = ("", "", "", "", "###", "***", "%%%", "$$$", "&&&", "!!", ",", ".", ";", " |", '"')

_DRAWS = {"9": "0123456789", "a": "abcdefghijklmnoprstuvwyz", "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
          "h": "0123456789abcdef", "H": "0123456789ABCDEF"}


def labelled_lines(count: int, length: int, seed: int = 0) -> list[tuple[str, np.ndarray]]:
    """``count`` lines of ``length`` characters, each with a tag a character.

    Tag 0 is plain text; kind ``k`` has 1 + 2k for its first character and 2 + 2k for the rest.
    """
    draw = np.random.default_rng(seed)

    def pick(options):
        return options[int(draw.integers(len(options)))]

    def filled(pattern: str) -> str:
        return "".join(pick(_DRAWS[c]) if c in _DRAWS else c for c in pattern)

    def word() -> str:
        text = "".join(pick("aeioubcdfghlmnprstvéèüäñó") for _ in range(int(draw.integers(1, 11))))
        return pick((text, text, text, text.capitalize(), text.upper()))

    lines = []
    for _ in range(count):
        text, tags = "", []
        while len(text) < 2 * length:
            chance, tag = draw.random(), 0
            before, part = "", word()
            if chance < 0.12:
                kind = int(draw.integers(len(KINDS)))
                before, _, part = pick(VALUES[KINDS[kind]]).rpartition("}")
                before, part, tag = before.lstrip("{"), filled(part), 1 + 2 * kind
            elif chance < 0.22:
                part = "".join(c if c.isalpha() and c not in "ah" else filled(c) for c in pick(HARMLESS))
            after = pick(MARKS) + pick((" ", " ", " ", "\n"))
            tags += [0] * len(before) + [tag] + [tag and tag + 1] * (len(part) - 1) + [0] * len(after)
            text += before + part + after
        start = int(draw.integers(length))
        lines.append((text[start:start + length], np.array(tags[start:start + length])))
    return lines
