"""Infers how the pages of a site are built: a regular expression over tokens, without unions.

Streams of one site are aligned one after the other. Tokens that all have are fixed, what only some
have becomes an optional group, neighbours of the same form are a repeated group (streams hold them
once), and each text is a slot.
"""

from __future__ import annotations

from difflib import SequenceMatcher

from .page_streams import END, TEXT

Wrapper = list[tuple[str, bool]]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with the same token, in order in both."""
    blocks = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    return [(i + k, j + k) for i, j, size in blocks for k in range(size)]


def merge(wrapper: Wrapper, stream: Wrapper) -> Wrapper:
    """A wrapper for all that either matches; tokens that only one has are optional."""
    merged, i, j = [], 0, 0
    for at, place in [*align([t for t, _ in wrapper], [t for t, _ in stream]), (len(wrapper), len(stream))]:
        merged += [(token, True) for token, _ in wrapper[i:at] + stream[j:place]]
        if at < len(wrapper):
            merged.append((wrapper[at][0], wrapper[at][1] or stream[place][1]))
        i, j = at + 1, place + 1
    return merged


def slots_in(wrapper: list[str], stream: list[str]) -> list[int]:
    """For each text of ``stream`` its slot in ``wrapper``, or -1."""
    places = {j: i for i, j in align(wrapper, stream)}
    numbers = {i: n for n, i in enumerate(i for i, token in enumerate(wrapper) if token == TEXT)}
    return [numbers.get(places.get(j), -1) for j, token in enumerate(stream) if token == TEXT]


def paths(stream: list[str]) -> list[list[str]]:
    """For each text of ``stream`` the names of the elements around it, outermost first."""
    stack, found = [], []
    for token in stream:
        if token == TEXT:
            found.append(list(stack))
        elif token.startswith(END):
            if stack:
                stack.pop()
        else:
            stack.append(token)
    return found


def expression(wrapper: Wrapper) -> str:
    """The wrapper as text, with optional groups in brackets followed by a question mark."""
    parts, inside = [], False
    for token, optional in wrapper:
        if optional != inside:
            parts.append("(" if optional else ")?")
        inside = optional
        parts.append(token)
    return " ".join([*parts, ")?"] if inside else parts)
