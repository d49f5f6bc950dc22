"""Fingerprints and their groups against comparing every pair."""

import random
import re
from collections import Counter

import numpy as np
import xxhash

from noonguard.llm import fingerprints
from noonguard.llm.components import connected_components
from noonguard.llm.fingerprints import bucket_keys, fingerprint_links, group_by_fingerprint, near_classes


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_connected(links):
    """The smallest node that ``links`` connect each node with, by following them one by one."""
    near, found = {}, {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for node in sorted(near):
        queue = [node]
        while queue:
            if (at := queue.pop()) not in found:
                found[at] = node
                queue += near[at]
    return found


def pairs_within(prints, most=4):
    return [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= most]


def flipped(start, bits, draw):
    for bit in draw.sample(range(64), bits):
        start ^= 1 << bit
    return start


def signed(number):
    return number - (1 << 64) if number >> 63 else number


def test_documents(spark, odd_documents, odd_rows, no_documents):
    draw = random.Random(8)
    base = ["".join(draw.choices("aeglnorst", k=6)) for _ in range(400)]
    near = [(100 + i, " ".join([*base[:i], "changed", *base[i + 1:]]), "en", 0) for i in range(0, 60, 3)]
    rows = odd_rows + near
    documents = odd_documents.select("doc_id", "text", "lang", "n_chars").union(spark.createDataFrame(near, "doc_id bigint, text string, lang string, n_chars bigint"))
    prints = [plain_fingerprint(text) for _, text, *_ in rows]
    top = smallest_connected(pairs_within(set(prints)))
    ids = {}
    for (doc_id, *_), value in zip(rows, prints):
        ids.setdefault(top[value], set()).add(doc_id)
    expected = Counter((doc_id, f"{value:016x}", min(i for i in ids[top[value]] if i is not None)
                        if ids[top[value]] != {None} else None) for (doc_id, *_), value in zip(rows, prints))
    assert Counter(map(tuple, group_by_fingerprint(documents).collect())) == expected
    assert group_by_fingerprint(odd_documents).columns == ["doc_id", "fingerprint", "component_id"]
    assert group_by_fingerprint(no_documents).count() == 0


def test_links_connect_all_near_fingerprints(spark, tmp_path, monkeypatch):
    """Also where more bands have to agree and buckets are cut into parts."""
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(300)}
    prints |= {flipped(start, bits, draw) for start in list(prints)[:60] for bits in (1, 3, 4, 5)}
    center = draw.getrandbits(64)
    prints |= {flipped(center, bits, draw) for bits in (1, 2, 3, 4) for _ in range(40)}
    expected = smallest_connected(pairs_within(prints))
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    for bucket_rows, part_rows in ((1_000, 8_192), (0.01, 8_192), (1_000, 16)):
        monkeypatch.setattr(fingerprints, "BUCKET_ROWS", bucket_rows)
        monkeypatch.setattr(fingerprints, "PART_ROWS", part_rows)
        links = fingerprint_links(table, str(tmp_path / f"{bucket_rows}-{part_rows}")).collect()
        found = smallest_connected([(a % 2**64, b % 2**64) for a, b in links])
        assert {p: found.get(p, p) for p in prints} == expected


def test_near_classes_in_one_bucket():
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(40)]
    prints = np.array([flipped(p, bits, draw) for p in prints for bits in range(6)], np.uint64)
    links = zip(*(side.tolist() for side in near_classes(np.zeros(len(prints), np.int64), prints)))
    alone = [(p, p) for p in prints.tolist()]
    assert smallest_connected([*links, *alone]) == smallest_connected(pairs_within(prints.tolist()))


def test_keys_of_near_fingerprints_meet(spark):
    draw = random.Random(7)
    rows = [(signed(p), signed(flipped(p, 4, draw))) for p in (draw.getrandbits(64) for _ in range(50))]
    table = spark.createDataFrame(rows, "a bigint, b bigint")
    for agreeing in (1, 2, 3, 4):
        keys = [bucket_keys(table[side], agreeing).alias(side) for side in ("a", "b")]
        assert all(set(row.a) & set(row.b) for row in table.select(*keys).collect())


def test_components_of_paths_stars_and_rings(spark, monkeypatch):
    monkeypatch.setattr("noonguard.llm.components.HOT_ROWS", 20)
    draw = random.Random(1)
    names = draw.sample(range(10_000), 700)
    links = [*zip(names[:150], names[1:150]), *((names[150], n) for n in names[151:400]), (names[400], names[400])]
    links += [*zip(names[401:600], names[402:600]), (names[599], names[401]), *((b, a) for a, b in links[:20])]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert dict(map(tuple, found)) == smallest_connected(links) and len(found) == len({n for link in links for n in link})
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
