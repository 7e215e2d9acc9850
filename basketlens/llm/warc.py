"""Writing web pages as WARC archives and reading archives back.

An archive is a sequence of gzip members with one record each, so a reader
can start at any record.  Pages whose payload was seen before are stored as
revisit records that name the record holding the payload.

Spark's text writer stores the archives: it works on every file system
Spark writes to, and a failed task leaves no partial file.  It ends each row
with a separator, and a gzip member of less than 16 MiB ends with a zero
byte, the top byte of its length.  That byte is left off the row and written
as the separator; after a longer record an empty gzip member supplies it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.rows import batches_of
from basketlens.operators.ordering import checkpointed

END = b"\r\n"
PIECE = 1 << 16
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary, record_id string, refers_to_id string"
)


class Record(NamedTuple):
    """One page of an archive; a revisit has no ``payload`` of its own.

    ``page_id`` and ``refers_to`` are known for archives written here; the
    ids of any record are texts.
    """

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int
    payload: bytes | None
    record_id: str | None = None
    refers_to_id: str | None = None


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _gzip(data: bytes, level: int) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def write_record(record: Record, date: str, level: int = 3) -> bytes:
    """The gzip member of one record."""
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n"
    ).encode()
    block = http + (record.payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {record.record_type}", f"WARC-Record-ID: {_urn(record.page_id)}", f"WARC-Date: {date}"]
    if record.url is not None:
        # A line break in a URL would end the header.
        head.append("WARC-Target-URI: " + record.url.replace("\r", "%0D").replace("\n", "%0A"))
    if record.record_type == "revisit":
        head += [
            f"WARC-Refers-To: {_urn(record.refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head += [
        f"WARC-Payload-Digest: sha1:{record.payload_digest}",
        f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return _gzip("\r\n".join(head).encode() + END * 2 + block + END * 2, level)


def _members(data: bytes) -> Iterator[bytes]:
    """Decompress one gzip member after another, a piece of input at a time."""
    view, at = memoryview(data), 0
    while at < len(view):
        unpacker, out = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("archive ends within a record")
            piece = view[at : at + PIECE]
            out.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(out)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verified(fields: dict[str, str], kind: str, data: bytes) -> None:
    """Compare ``data`` with its SHA-1 digest, if the record has one; other digests are left alone."""
    method, _, digest = fields.get(f"warc-{kind}-digest", "").partition(":")
    if method.lower() == "sha1" and digest != base32_sha1(data):
        raise ValueError(f"record {fields.get('warc-record-id')} has a wrong {kind} digest")


def read_records(data: bytes) -> Iterator[Record]:
    """The pages of an archive in order, framed by the content lengths of its records.

    Responses and revisits are returned; requests, notes on the archive and
    other records are checked and passed over.  Digests may be missing, and so
    may the length in a response's own header.  A revisit has the digest and
    length that it states of its payload; without a length it counts as 0.

    Raises ``ValueError`` for a truncated archive and for a record whose
    length or digest is wrong.
    """
    for member in _members(data):
        if not member:
            continue
        head, _, rest = member.partition(END * 2)
        fields = _headers(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if len(block) != length or rest[length:] != END * 2:
            raise ValueError(f"record {fields.get('warc-record-id')} has a wrong length")
        _verified(fields, "block", block)
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(END * 2) if block.startswith(b"HTTP/") else (b"", b"", block)
        revisit = fields["warc-type"] == "revisit"
        if not revisit:
            _verified(fields, "payload", payload)
        stated = fields.get("warc-payload-digest", "").partition(":")[2]
        yield Record(
            _page_id(fields.get("warc-record-id")),
            fields.get("warc-target-uri"),
            fields["warc-type"],
            _page_id(fields.get("warc-refers-to")),
            stated or (base32_sha1(payload) if not revisit else None),
            int(_headers(http).get("content-length", 0)) if revisit else len(payload),
            None if revisit else payload,
            fields.get("warc-record-id"),
            fields.get("warc-refers-to"),
        )


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, archive_bytes: int = 16_000_000
) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record below ``folder``.

    The payload is the UTF-8 html, NULL as empty.  Among pages with equal
    payloads of at least ``least_bytes`` the one with the largest ``page_id``
    is the response and the others revisit it; rows that repeat that id are
    responses too.  NULL ids count as the smallest.  Smaller payloads are
    always responses.  An archive closes once it holds ``archive_bytes``.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and original is not null")
        .select("digest", "original")
    )
    # Written first, so that the join below can split a payload with many copies.
    rows = rows.join(checkpointed(copied), "digest", "left").select("page_id", "url", "payload", "original")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty, held, size = _gzip(b"", 1), [], 0

        def closed() -> pa.RecordBatch:
            if held[-1][-1]:
                held.append(empty)
            return pa.RecordBatch.from_arrays([pa.array([b"".join(held)[:-1]], pa.binary())], names=["value"])

        for batch in batches:
            for page_id, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                revisit = original is not None and original != page_id
                record = Record(
                    page_id, url, "revisit" if revisit else "response", original if revisit else None,
                    base32_sha1(payload), len(payload), None if revisit else payload,
                )
                held.append(write_record(record, date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield closed()
                    held, size = [], 0
        if held:
            yield closed()

    made = rows.mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
    made.write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``, in ``RECORD_SCHEMA``.

    Without ``payloads`` that column is NULL; records are verified all the same.
    """
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("record_id", pa.string()), ("refers_to_id", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (r for batch in batches for data in batch.column(0) for r in read_records(data.as_py()))
        yield from batches_of((r if payloads else r._replace(payload=None) for r in records), schema, 256)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(read, RECORD_SCHEMA)
