"""Sharding, packing and license notices over odd and ordinary documents."""

import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from noonguard.llm.licenses import NOTICES, PHRASES, find_notices
from noonguard.llm.packing import SEQUENCE_TOKENS, first_fit, pack_documents
from noonguard.llm.sharding import assign_shards, even_topology
from noonguard.llm.tokens import VOCABULARY, encoding, token_ids, vocabulary_text


def test_shards(spark, odd_documents, odd_rows, no_documents):
    rows = assign_shards(odd_documents, even_topology(4, 2, 1)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len(t.encode()) + 16 if t else 16, zlib.crc32((t or "").encode())) for i, t, *_ in odd_rows)
    assert assign_shards(no_documents, even_topology(4)).count() == 0
    many = assign_shards(spark.range(20_000).selectExpr("id AS doc_id", "'' AS text"), even_topology(40)).collect()
    slots = defaultdict(list)
    for row in many:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len(slots) == 40 and max(map(len, slots.values())) < 620
    moved = [row for row in many if row.grown_shard != row.shard]
    assert {row.grown_shard for row in moved} == {40} and 380 < len(moved) < 600


def test_a_heavier_shard_moves_documents_within_its_tree_only(spark):
    documents = spark.range(4_000).selectExpr("id AS doc_id", "'' AS text")
    before = (((0, 1.0), (1, 1.0)), ((2, 1.0), (3, 1.0))), (((4, 2.0),),)
    after = (((0, 1.0), (1, 1.0)), ((2, 1.5), (3, 0.5))), (((4, 2.0),),)
    was, now = ({r.doc_id: r.shard for r in assign_shards(documents, t).collect()} for t in (before, after))
    assert {(was[i], now[i]) for i in was if was[i] != now[i]} == {(3, 2)}


def test_the_descent_against_one_key_at_a_time(spark):
    """Each level draws a number for every child from the key and the child's name, scaled by its weight."""
    topology = ((((0, 1.0), (1, 3.0)), ((2, 0.5),)), (((3, 2.0), (4, 1.0), (5, 1.0)),), (((6, 1.5),), ((7, 1.0), (8, 1.0))))

    def weight(tree):
        return tree[1] if isinstance(tree[0], int) else sum(map(weight, tree))

    def drawn(key, name, share):
        first = xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        number = xxhash.xxh64(name.encode(), seed=first).intdigest() % (1 << 52)
        return -math.log((number + 0.5) / (1 << 52)) / share

    def shard(key):
        i = min(range(len(topology)), key=lambda i: drawn(key, f"region {i}", weight(topology[i])))
        j = min(range(len(topology[i])), key=lambda j: drawn(key, f"rack {i}.{j}", weight(topology[i][j])))
        return min(topology[i][j], key=lambda leaf: drawn(key, f"shard {leaf[0]}", leaf[1]))[0]

    documents = spark.range(-500, 2_500).selectExpr("id AS doc_id", "'' AS text")
    found = {row.doc_id: row.shard for row in assign_shards(documents, topology).collect()}
    assert found == {key: shard(key) for key in range(-500, 2_500)}


def test_token_ids_are_those_of_the_vocabulary_file():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoder = encoding(vocabulary_text())
    for text in ("", "Hello  world's\n\n 123 é漢­ x\t ", "a<|endoftext|>b", "\U0001f600" * 9, " " * 500 + "x", "a" + " " * 1_000_001 + "x"):
        assert token_ids(text, encoder).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_first_fit_against_trying_every_bin():
    lengths = sorted(np.random.default_rng(0).integers(1, 100, 300).tolist(), reverse=True)
    room, bins = [], []
    for length in lengths:
        place = next((i for i, left in enumerate(room) if left >= length), len(room))
        room += [100] * (place == len(room))
        room[place] -= length
        bins.append(place)
    assert first_fit(lengths, 100) == bins


def test_packing(odd_documents, odd_rows, no_documents):
    encoder, sequences, pieces = encoding(vocabulary_text()), defaultdict(list), Counter()
    for row in pack_documents(odd_documents).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id, row.start, row.length, row.ids_crc32, row.doc_tokens] += 1
    for found in sequences.values():
        ends = np.cumsum([length for _, length in sorted(found)])
        assert [offset for offset, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= SEQUENCE_TOKENS
    expected = Counter()
    for doc_id, text, *_ in odd_rows:
        ids = np.append(token_ids(text or "", encoder), [1]).astype("<u4")
        for start in range(0, len(ids), SEQUENCE_TOKENS):
            piece = ids[start:start + SEQUENCE_TOKENS]
            expected[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert pieces == expected
    for row in pack_documents(odd_documents, with_ids=True).collect():
        assert len(row.ids) == row.length and zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32
    assert pack_documents(no_documents).count() == 0


def test_notices(spark, odd_rows, no_documents):
    notices = [(100 + i, f"some words before. {text}, and after", None, None)
               for i, text in enumerate(text for texts in NOTICES.values() for text in texts)]
    more = [(200, "Released under the very MIT License", None, None), (201, "the MIT and the License", None, None),
            (202, "CC-BY all rights reserved cc by", None, None), (203, "ALKL rights reserved", None, None)]
    rows = [*odd_rows, *notices, *more]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, labels string, score int")
    found = find_notices(documents, NOTICES).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        expected[doc_id, len(words), len(places), first, last, ",".join(sorted({label for _, label in places}))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == expected
    labels = {r.doc_id: r.labels.split(",") for r in found if r.doc_id}
    assert all(label in labels[100 + i] for i, label in
               enumerate(label for label, texts in NOTICES.items() for _ in texts))
    assert labels[201] == [""] and labels[202] == ["cc-by", "reserved"]
    assert all(labels[r[0]] == [""] for r in odd_rows if r[0])
    assert find_notices(no_documents, NOTICES).count() == 0
