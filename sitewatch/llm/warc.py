"""WARC archives: one gzip member per record, written by the tasks and read
back in sequence.

Of records with equal payloads only one stores the payload; the others are
``revisit`` records that refer to it.  The reader decompresses member by
member, takes header and block by their declared lengths and checks both
digests, so a damaged or cut archive raises an error instead of losing rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewatch.llm.tables import looked_up, stored
from sitewatch.session import new_run_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"
READ_BYTES = 1 << 18
MANIFEST_SCHEMA = "archive string, records bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_label(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, revisit: bool, date: str
) -> bytes:
    """One WARC record before compression."""
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{ID_PREFIX}{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: {sha1_label(digest)}",
        f"WARC-Block-Digest: {sha1_label(hashlib.sha1(block).digest())}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        head += [f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, from a stream read piece by piece."""
    rest = stream.read(READ_BYTES)
    while rest:
        inflate, content = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            content.append(inflate.decompress(rest))
            rest = inflate.unused_data if inflate.eof else stream.read(READ_BYTES)
        yield b"".join(content)
        rest = rest or stream.read(READ_BYTES)


def header_fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order, each checked against its lengths and
    digests."""
    for content in members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        headers = header_fields(head)
        length = int(headers["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} does not fit its length")
        if sha1_label(hashlib.sha1(block).digest()) != headers["warc-block-digest"]:
            raise ValueError(f"record {headers['warc-record-id']} does not match its block digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] == "response" and (
            sha1_label(hashlib.sha1(payload).digest()) != headers["warc-payload-digest"]
        ):
            raise ValueError(f"record {headers['warc-record-id']} does not match its payload digest")
        yield Record(headers, header_fields(http), payload)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; ``file:/a`` is also understood."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def plan_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and, for pages whose
    payload of at least ``least_bytes`` another page with a larger id has too,
    ``refers_to``: the largest such id."""
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", F.encode(html, "UTF-8").alias("payload")).withColumn(
        "digest", F.sha1("payload")
    )
    large = rows.where(F.octet_length("payload") >= least_bytes)
    groups = large.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("n > 1").select("digest", "response"), "equal-payloads")
    joined = looked_up(rows, groups, "digest", "left")
    return joined.select(
        "page_id", "url", "payload", "digest", F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to")
    )


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 1 << 28
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``)
    into archives under ``folder``, which all executors must reach.  Returns
    the archives and their record counts.

    A null html is an empty payload, a null url leaves its header out.  A task
    that runs again writes new files; only those of the attempt that counted
    are listed."""

    def write(batches):
        store, root = opened(folder)
        store.create_dir(root, recursive=True)
        out, name, size, count = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                revisit = row["refers_to"] is not None
                record = record_bytes(
                    row["page_id"], row["url"], row["payload"], bytes.fromhex(row["digest"]), row["refers_to"], revisit, date
                )
                squeeze = zlib.compressobj(level=1, wbits=31)
                member = squeeze.compress(record) + squeeze.flush()
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return stored(plan_revisits(pages, least_bytes).mapInArrow(write, MANIFEST_SCHEMA), "archives")


def page_of(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the listed archives.  ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) are those of the full payload, also
    for a revisit, whose ``payload`` is null."""
    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def row_of(record: Record) -> dict:
        headers, revisit = record.headers, record.headers["warc-type"] == "revisit"
        return {
            "page_id": page_of(headers["warc-record-id"]),
            "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"],
            "refers_to": page_of(headers.get("warc-refers-to")),
            "payload_bytes": int(record.http["content-length"]),
            "payload_digest": base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex(),
            "payload": record.payload if with_payload and not revisit else None,
        }

    def read(batches):
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, name = opened(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for record in records(stream):
                        rows.append(row_of(record))
                        held += len(record.payload) if with_payload else 200
                        if held >= 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    parts = max(1, min(archives.count(), 100_000))
    return archives.repartition(parts).mapInArrow(read, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read them back."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, least_bytes), with_payload=False)
