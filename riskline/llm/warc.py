"""Write web pages as WARC archives and read archives back.

An archive is a file of gzip members, one for each record. The reader is
sequential: it inflates a member in pieces, takes the block by its declared
Content-Length and checks the SHA-1 digests of block and payload. Pages whose
payload was written already become revisit records, which name the record that
holds it.

Both sides go through Spark's own file writers and readers, so archives can lie
in any store that the cluster reaches, and a lost task leaves no half-written
file behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.session import shared_dir, ship_package, table_path

RECORDS_PER_ARCHIVE = 50_000
PIECE = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b\x08"


def record_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}')}>"


def _gzip(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One page as a gzip member: a response, or a revisit of page ``refers_to``."""
    digest = record_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": captured,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if url is not None:
        head["WARC-Target-URI"] = " ".join(url.split())
    if page_id is not None:
        head["X-Page-Id"] = str(page_id)
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to, digest), "X-Refers-To-Page-Id": str(refers_to)}
    head |= {"WARC-Block-Digest": f"sha1:{record_digest(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return _gzip(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n")


def write_pages(pages: DataFrame, folder: str, captured: str, min_bytes: int = 0) -> None:
    """Write a record for every page (page_id, url, html) into archives in a new folder.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``min_bytes``, the one with the largest page_id is a response and the others
    revisit it; without any page_id all are responses. Rows that repeat page_id
    and html are the same capture and are written alike. ``captured`` is the
    date of all records, as 2024-01-31T00:00:00Z.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    copies = hashed.filter(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    linked = hashed.join(copies.filter("copies > 1"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )
    empty = _gzip(b"")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(4))):
                member = page_record(*(x.as_py() for x in row), captured)
                # The file writer ends each row with a zero byte. It is the last byte of the member itself:
                # the top byte of the size, which is zero below 16 MiB. A larger one is followed by an empty member.
                member = member if member[-1] == 0 else member + empty
                yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], ["member"])

    members = linked.mapInArrow(records, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """The member that starts at ``at``, and where it ends."""
    inflate, out = zlib.decompressobj(31), []
    while not inflate.eof:
        if at >= len(data):
            raise ValueError("the archive ends within a record")
        piece = data[at : at + PIECE]
        out.append(inflate.decompress(piece))
        at += len(piece) - len(inflate.unused_data)
    return b"".join(out), at


def _headers(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in rest)}


def parse_record(data: bytes) -> dict:
    """Fields of one inflated record. Raises ValueError if its framing or a digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    if not found or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = int(fields.get("content-length", -1))
    block = rest[:length]
    if length < 0 or len(block) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError("Content-Length does not match the block")
    kind, http = fields.get("warc-type"), fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    size = int(_headers(http_head)[1].get("content-length", len(payload))) if kind == "revisit" else len(payload)
    declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    checks = [(fields.get("warc-block-digest"), block)] + [(fields.get("warc-payload-digest"), payload)] * (kind != "revisit")
    for digest, part in checks:
        if digest and digest.startswith("sha1:") and digest[5:].upper() != record_digest(part):
            raise ValueError("a digest does not match its data")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "headers": list(fields.items()),
        "payload": None if kind == "revisit" else payload,
        "payload_bytes": size,
        "payload_digest": declared or record_digest(payload),
    }


RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, target_uri string, headers map<string,string>, "
    "payload binary, payload_bytes long, payload_digest string, error string"
)
_RECORD_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("error", pa.string()),
    ]
)


def archive_records(archive: str, data: memoryview) -> Iterator[dict]:
    """The records of one archive, in order. Damage gives a row with an ``error``; reading goes on at the next member."""
    at = 0
    while at < len(data):
        start = at
        try:
            record, at = _inflate(data, at)
            if record:
                yield {"archive": archive, "offset": start} | parse_record(record)
        except (ValueError, zlib.error) as error:
            yield {"archive": archive, "offset": start, "error": str(error)}
            if at == start:
                following = bytes(data[start + 1 :]).find(GZIP_MAGIC)
                at = len(data) if following < 0 else start + 1 + following


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives (up to 2 GB each) in a folder, as ``RECORD_SCHEMA``.

    ``payload`` is the body without its HTTP head, null for revisits;
    ``payload_bytes`` and ``payload_digest`` describe the full payload for both.
    """
    ship_package(spark)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                held, size = [], 0
                for record in archive_records(archive.as_py(), memoryview(content.as_buffer())):
                    held.append(record)
                    size += record.get("payload_bytes", 0)
                    if size > 4 << 20 or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, _RECORD_ARROW)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _RECORD_ARROW)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the stored pages in shared storage, read the archives back and report each page's record."""
    folder = f"{shared_dir(spark)}/riskline/archives/{uuid.uuid4().hex}"
    write_pages(spark.read.parquet(table_path(tables_dir, "pages")), folder, captured="2024-01-01T00:00:00Z")
    return read_archives(spark, folder).select(
        F.col("headers")["x-page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")["x-refers-to-page-id"].cast("long").alias("refers_to"),
        "target_uri",
        "error",
    )
