"""Archives: what is written reads back, and damage costs only the records it touches."""

import gzip
import hashlib

import pytest

from noonguard.llm.warc import build_member, build_record, read_archives, salvage, write_archives


def record(number, payload=b"<p>text</p>" * 20):
    digest = hashlib.sha256(payload).hexdigest()
    return build_record(number, f"http://a.example/{number}", payload, digest, None, False, "2024-01-01T00:00:00Z")


def summary(data):
    return [(fields.get("page-id"), error) for _, _, error, fields, _ in salvage(data)]


@pytest.mark.parametrize("pack", [build_member, bytes])
def test_damage_is_skipped_and_reported(pack):
    parts = [pack(record(n)) for n in range(5)]
    whole = b"".join(parts)
    assert summary(whole) == [(str(n), None) for n in range(5)]
    broken = bytearray(whole)
    broken[len(parts[0]) + len(parts[1]) - 60] ^= 0xFF
    found = list(salvage(bytes(broken[:-30])))
    assert [fields["page-id"] for _, _, error, fields, _ in found if error is None] == ["0", "2", "3"]
    gaps = [(start, length) for start, length, error, _, _ in found if error]
    assert gaps == [(len(parts[0]), len(parts[1])), (sum(map(len, parts[:4])), len(parts[4]) - 30)]
    assert sum(length for _, length, *_ in found) == len(broken) - 30


def test_whole_records_of_a_damaged_member_are_kept():
    filler = [hashlib.sha256(bytes([n])).digest() * 40 for n in range(50)]
    records = [record(n, payload) for n, payload in enumerate(filler)]
    whole = gzip.compress(b"".join(records))
    assert summary(whole) == [(str(n), None) for n in range(50)]
    cut = summary(whole[:len(whole) // 2])
    kept = [number for number, error in cut if error is None]
    assert kept == [str(n) for n in range(len(kept))] and len(kept) > 20 and cut[-1][1] == "member cut short"
    altered = bytearray(b"".join(records))
    altered[sum(map(len, records[:7])) + len(records[7]) - 50] ^= 1
    found = summary(gzip.compress(bytes(altered)) + build_member(record(50)))
    assert [number for number, error in found if error is None] == [str(n) for n in range(51) if n != 7]
    assert sum(length for _, length, *_ in salvage(whole[:-9])) == len(whole) - 9


def test_members_end_with_zero_and_unpack_to_records():
    long = record(1, b"x" * (16 << 20))
    for data in (record(0), long):
        member = build_member(data)
        assert member.endswith(b"\0")
        assert gzip.decompress(member) == data


def test_archives_without_records():
    assert summary(b"") == []
    assert summary(b"no archive at all") == [(None, "no record header")]


def test_round_trip_of_odd_pages(spark, tmp_path):
    long = "<p>é" + "long page " * 30_000
    rows = [(3, "u3", long), (1, "u1", long), (2, "u 2", "short"), (4, None, "short"), (5, "u5", None),
            (None, "u6", "no id" * 40), (6, "u7", ""), (1, "u1", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS digest")
    write_archives(pages, str(tmp_path / "archives"))
    back = read_archives(spark, str(tmp_path / "archives")).collect()
    assert all(row.error is None for row in back)
    assert {(r.page_id, r.record_type, r.payload_bytes, r.refers_to) for r in back} == {
        (1, "response", len(long.encode()), None), (3, "revisit", len(long.encode()), 1), (2, "response", 5, None),
        (4, "response", 5, None), (5, "response", 0, None), (6, "response", 0, None), (None, "response", 200, None)}
    assert len(back) == len(rows)
    assert {r.payload_digest for r in back if r.page_id in (1, 3)} == {hashlib.sha256(long.encode()).hexdigest()}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
