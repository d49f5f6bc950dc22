"""Splits Arrow text columns into words and gives each word a 64-bit code, without a loop over words.

Words are runs of member bytes in the UTF-8 text. As every byte of a non-ASCII character is above
0x7F, a set of bytes states any word rule whose exceptions are ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False

LETTERS_AND_DIGITS = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    LETTERS_AND_DIGITS[_first:_last + 1] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_CODES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

CHUNK_BYTES = 2 << 20


def powers(count: int) -> np.ndarray:
    """``_STEP`` to the powers 0 to ``count - 1``, modulo 2**64."""
    factors = np.full(count, _STEP, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of ``codes``."""
    codes = (codes ^ (codes >> np.uint64(31))) * _MIX
    return codes ^ (codes >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """Words of some texts. Those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def joined(self, start: int, end: int) -> bytes:
        """The words ``start`` to ``end - 1`` with a space between each."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[start:end], self.end[start:end]))


def split_words(texts: pa.Array, members: np.ndarray) -> Words:
    """Words of each text, with A-Z lowered; a null has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0]) if len(bounds) else 0
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]] if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    data, inside = LOWER[raw], members[raw]
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, bounds)
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), first)
    lengths = end - start
    begin = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    codes = np.add.reduceat(_BYTE_CODES[data[inside]] * powers(int(lengths.max()))[place], begin)
    return Words(data, start, end, mixed(codes), first)


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """One code for each run of ``length`` neighbouring codes, by the place of its first."""
    if len(codes) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(codes) - length + 1, np.uint64)
    for place, factor in enumerate(powers(length + 1)[1:]):
        total += codes[place:len(codes) - length + 1 + place] * factor
    return mixed(total)


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each; a longer text is one slice."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
