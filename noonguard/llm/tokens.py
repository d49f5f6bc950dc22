"""Token ids of texts under a byte-level vocabulary file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

#: How the vocabulary's texts are cut into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_text(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / VOCABULARY).read_text(encoding="utf-8")


@dataclass(frozen=True)
class Encoder:
    """The fast encoder of a vocabulary file, and the file's text."""

    fast: tiktoken.Encoding
    vocabulary: str


@lru_cache(maxsize=1)
def plain_encoder(vocabulary: str) -> Tokenizer:
    """A slower encoder, which takes white space of any length."""
    return Tokenizer.from_str(vocabulary)


@lru_cache(maxsize=1)
def encoding(vocabulary: str) -> Encoder:
    """An encoder for the text of a vocabulary file.

    Its ids are those of the ``tokenizers`` library for the same file, several times faster. In the
    file printable Latin-1 characters stand for their own byte, the others for the bytes left over.
    """
    model = json.loads(vocabulary)
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return Encoder(fast, vocabulary)


def token_ids(text: str, encoder: Encoder, special: bool = True) -> np.ndarray:
    """Ids of ``text``; a special token written out in it counts as that token only if ``special``.

    The fast encoder's word pattern fails on about a million white-space characters in a row.
    """
    try:
        ids = encoder.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        return ids.astype("<u4", copy=False)
    except ValueError:
        plain = plain_encoder(encoder.vocabulary)
        plain.encode_special_tokens = not special
        return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4")
