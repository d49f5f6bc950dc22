"""Token alignment against comparing the byte ranges of all tokens of a text."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from noonguard import session
from noonguard.llm import token_alignment
from noonguard.llm.token_alignment import PIECES, align_documents, last_in_group
from noonguard.llm.tokens import VOCABULARY

ODD_TEXTS = ["naïve café 日本語 \U0001f600!", "a▁b", "<|endoftext|> <s> <0x41>", "  two  spaces ", "x\ty\r\n\n", "\x00 zero"]


def spans(tokens):
    """``(id, start, end)`` of each token, given as pairs of id and bytes."""
    found, at = [], 0
    for token, raw in tokens:
        found.append((token, at, at + len(raw)))
        at += len(raw)
    return found


def plain_tokens(text, plain, pieces, byte_of):
    raw = b" " + (text or "").encode()
    a = [(i, bytes(byte_of[c] for c in plain.id_to_token(i))) for i in plain.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    spelled = text and all(b"".join(token for _, token in side) == raw for side in (a, b))
    return (spans(a), spans(b)) if spelled else ([], [])


def plain_groups(a, b):
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups, start = [], 0
    for cut in cuts:
        sides = [",".join(str(i) for i, first, end in side if start <= first and end <= cut) for side in (a, b)]
        groups.append("|".join(sides))
        start = cut
    return groups


def test_documents(spark, odd_documents, odd_rows, no_documents):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    rows = [(i, text) for i, text, *_ in odd_rows if len(text or "") < 10_000] + [(50 + i, text) for i, text in enumerate(ODD_TEXTS)]
    tokens = [plain_tokens(text, plain, pieces, byte_of) for _, text in rows]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    total = Counter(pair for found in links for pair in found)
    most = {}
    for (_, j), times in total.items():
        most[j] = max(times, most.get(j, 0))
    expected = Counter()
    for (doc_id, _), (a, b), found in zip(rows, tokens, links):
        groups = plain_groups(a, b)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected[doc_id, len(a), len(b), len(groups), len(found), sum(total[p] == most[p[1]] for p in found),
                 sum(total[p] for p in found), digest] += 1
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS part", "2 AS links", "3 AS n_a")
    assert Counter(map(tuple, align_documents(documents.repartition(3)).collect())) == expected
    assert sum(row[1] == 0 for row in expected) >= 3
    assert align_documents(odd_documents).count() == len(odd_rows)
    assert align_documents(no_documents).count() == 0


def test_few_parts_share_a_row_group(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_BYTES", 100)
    texts = spark.range(200).selectExpr("id AS doc_id", "repeat(concat('word ', id, ' '), 20) AS text").coalesce(1)
    rows = align_documents(texts).collect()
    assert len(rows) == 200 and all(row.n_best <= row.n_links < row.count_sum for row in rows)
    files = list(Path(session._run_dirs[-1].removeprefix("file:"), "parts").glob("*.parquet"))
    groups = [meta.row_group(i).num_rows for meta in map(pq.read_metadata, files) for i in range(meta.num_row_groups)]
    assert sum(groups) == 200 and max(groups) <= 16


def test_a_long_group_ends_at_its_last_token():
    end_a = np.append(np.arange(1, 4001, 2), 4002)
    end_b = np.arange(2, 4003, 2)
    group_a, group_b = last_in_group(end_a, end_b)
    assert set(group_a.tolist()) == set(group_b.tolist()) == {len(end_b) - 1}
