"""Writes web pages as WARC archives and reads archives back, damaged ones included.

Each record is a gzip member of its own. A reader that meets a member or record that fails its
checks keeps the whole records before the damage, looks for the next valid member or version line,
goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import logging
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, write_table

LOG = logging.getLogger(__name__)

#: A payload of fewer bytes is stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: An archive ends at either; one is read as a whole, so it has to fit into a task's memory.
RECORDS_PER_FILE = 4_096
FILE_BYTES = 1 << 28

VERSION = b"WARC/1.1"
MEMBER_START, RECORD_START = b"\x1f\x8b\x08", b"WARC/1."
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
STEP_BYTES = 1 << 16

RECORDS = ("path string, start bigint, length bigint, error string, record_type string, page_id bigint, "
           "url string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint")


def record_id(page_id: int | None, digest: str) -> str:
    """The id of a page's record, which records that refer to it can work out."""
    return f"<urn:uuid:{UUID(bytes=hashlib.sha256(f'{page_id} {digest}'.encode()).digest()[:16], version=4)}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 first: int | None, revisit: bool, date: str) -> bytes:
    """One record; a revisit has the header of the response but no payload."""
    block = HTTP_HEADER if revisit else HTTP_HEADER + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "Payload-Length": len(payload),
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(first, digest), "Refers-To-Page-ID": first}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return VERSION + b"\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_member(record: bytes) -> bytes:
    """``record`` as gzip bytes that end with a zero byte.

    The last byte is the highest of the record's length. From 16 MB on it may not be zero, and an
    empty member follows, which ends with zeros.
    """
    member = _gzip(record)
    return member if member.endswith(b"\0") else member + _gzip(b"")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def parse_record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and end of the record at ``start``; ValueError if a check fails."""
    split = data.find(b"\r\n\r\n", start)
    if not data.startswith(RECORD_START, start) or split < 0:
        raise ValueError("no record header")
    lines = data[start:split].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    begin, end = split + 4, split + 4 + int(length)
    block = data[begin:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record cut short or of another length")
    kind, _, digest = fields.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        raise ValueError("block digest differs")
    return fields, block, end + 4


def unpack_member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """Contents and end of the gzip member at ``start``; of a damaged one what lies before the damage, and the error."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        piece, before = data[at:at + STEP_BYTES], unpacker.copy()
        if not piece:
            return b"".join(parts), at, "member cut short"
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error as error:
            # Once more from the last good state, byte by byte up to the damage.
            try:
                for i in range(len(piece)):
                    parts.append(before.decompress(piece[i:i + 1]))
            except zlib.error:
                pass
            return b"".join(parts), at, f"damaged member: {error}"
        at += len(piece)
    return b"".join(parts), at - len(unpacker.unused_data), None


def read_at(data: bytes, at: int, marks: tuple[bytes, ...]) -> tuple[list[tuple[dict[str, str], bytes]], int | None, str | None]:
    """The whole records of the member, or the plain record, at ``at``; where it ends, if that is known; any error."""
    if MEMBER_START in marks and data.startswith(MEMBER_START, at):
        inside, end, error = unpack_member(data, at)
        found = list(salvage(inside, (RECORD_START,)))
        records = [(fields, block) for _, _, wrong, fields, block in found if wrong is None]
        return records, None if error else end, error or next((wrong for _, _, wrong, _, _ in found if wrong), None)
    try:
        fields, block, end = parse_record(data, at)
    except ValueError as wrong:
        return [], None, str(wrong)
    return [(fields, block)], end, None


def salvage(data: bytes, marks: tuple[bytes, ...] = (MEMBER_START, RECORD_START)
            ) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Start, length, error, header fields and block of each record and each gap of an archive.

    A record has no error; a gap has that of its first byte, no fields and no block. Records have the
    place of their gzip member. Whole records of a damaged member have length 0, as the gap covers it.
    """
    at, gap, reason = 0, None, None
    while at < len(data):
        records, end, error = read_at(data, at, marks)
        if error is None and gap is not None:
            yield gap, at - gap, reason, {}, b""
            gap = None
        elif error is not None and gap is None:
            gap, reason = at, error
        for fields, block in records:
            yield at, end - at if error is None else 0, None, fields, block
        if end is None:
            end = min((place for mark in marks if (place := data.find(mark, at + 1)) >= 0), default=len(data))
        at = end
    if gap is not None:
        yield gap, len(data) - gap, reason, {}, b""


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``path``.

    Of pages with the same payload of at least ``LEAST_REVISIT_BYTES`` that with the smallest id is
    stored, as are rows that repeat its id; the others refer to it. A null page counts as empty.
    Archives are written by Spark's text writer, whose line separator is the zero byte at the end of
    each member, so a task that is lost and run again leaves one copy.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    largest = rows.agg(F.max(F.octet_length("payload"))).first()[0] or 0
    first = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    records = rows.join(first, "digest", "left").withColumn(
        "revisit", F.expr("first IS NOT NULL AND NOT page_id <=> first")
    ).select("page_id", "url", F.col("payload").cast("binary"), "digest", "first", "revisit")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(start, 256).columns))
                packed = [build_member(build_record(*row, date))[:-1] for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    (
        records.mapInArrow(members, "member binary").select(F.col("member").cast("string").alias("value"))
        .write.option("lineSep", "\0").option(
            "maxRecordsPerFile", min(RECORDS_PER_FILE, FILE_BYTES // (largest + 1) + 1)).text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives in ``path``; gaps have an ``error`` and no ``record_type``.

    ``payload`` is null for revisits; the size and digest are those of the full payload.
    """

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
                            for name, kind in (field.split() for field in RECORDS.split(", "))])
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for start, length, error, fields, block in salvage(content.as_py()):
                    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha256:")
                    payload, size = None, number(fields.get("payload-length"))
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((name, start, length, error, kind, number(fields.get("page-id")),
                                 fields.get("warc-target-uri"), payload, size, digest or None,
                                 number(fields.get("refers-to-page-id"))))
                    if len(rows) == 512:
                        yield _batch(rows, schema)
                        rows = []
                yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive all pages and report each as read back from the archives; gaps are logged."""
    archives = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{path}/pages.parquet"), archives)
    back = write_table(read_archives(spark, archives).drop("payload"), run_dir(spark, "archived"))
    gaps = back.where("error IS NOT NULL").agg(F.count("*").alias("count"), F.sum("length").alias("bytes")).first()
    if gaps["count"]:
        LOG.warning("%d gaps of %d bytes in all in the archives under %s", gaps["count"], gaps.bytes, archives)
    return back.where("record_type IS NOT NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
