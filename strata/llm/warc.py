"""WARC archives of web pages: writing with revisits, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every record's length
and digest. Where a check fails it looks for the next place at which a valid
member or version line begins, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
GZIP = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"
_START = re.compile(re.escape(GZIP) + rb"|WARC/1\.[01]\r\n")
#: A gzip member without content. Spark's text writer ends each value with a separator, and readers of gzip skip this one.
EMPTY_MEMBER = GZIP + bytes(6) + b"\xff\x03\x00" + bytes(8)
RECORD = "type string, record_id string, uri string, refers_to string, payload_digest string, payload binary"


def digest(data: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: object, url: str | None, payload: bytes, first: object, date: str) -> bytes:
    """A compressed record; a revisit if the page ``first`` has the same payload."""
    revisit = first != page_id
    block = HTTP_HEADER + (b"" if revisit else payload)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else None,
        "WARC-Refers-To": f"<{_ID}{first}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = "2024-01-01T00:00:00Z"
) -> None:
    """Write one record per page to archives under ``path``.

    Of pages with equal payloads, that with the smallest key is a response and the others revisit
    it. A NULL payload is empty, a NULL url is left out, and a NULL key is a response without a number. Repeated rows each get
    a record. The archives are written by Spark's own writer, so a lost executor leaves no part of one behind.
    """
    own = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    own = own.withColumn("content", F.sha2("html", 256))
    firsts = own.groupBy("content").agg(F.min("key").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("key", "url", "html", "first"))
            records = [record_bytes(k, u, h.encode(), k if k is None else f, date) for k, u, h, f in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    records = own.join(firsts, "content").drop("content").mapInArrow(write, "value binary")
    records.select(F.col("value").cast("string")).write.options(
        encoding="ISO-8859-1", lineSep=EMPTY_MEMBER.decode("latin-1")
    ).text(path)


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, whose checksum holds, and where the member ends."""
    unpacker = zlib.decompressobj(31)
    parts, at = [], start
    while not unpacker.eof:
        if at >= len(data):
            raise ValueError("the member is cut off")
        parts.append(unpacker.decompress(data[at : at + 16384]))
        at += 16384
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def _record(data: bytes, start: int) -> tuple[dict, int]:
    """The uncompressed record at ``start``, whose length and digests hold, and where it ends."""
    head = data.find(b"\r\n\r\n", start)
    if not data.startswith(b"WARC/1.", start) or head < 0:
        raise ValueError("no record header")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no length")
    end = head + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its length says")
    block = data[head + 4 : end]
    if headers.get("warc-block-digest", "sha1:").startswith("sha1:") and headers.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
        raise ValueError("the block's digest doesn't match")
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    kind, stated = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and len(stated) == 32 and stated != digest(payload):
        raise ValueError("the payload's digest doesn't match")
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return {
        "type": kind,
        "record_id": bare("warc-record-id"),
        "uri": bare("warc-target-uri"),
        "refers_to": bare("warc-refers-to"),
        "payload_digest": stated or None,
        "payload": payload,
    }, end + 4


def _records(content: bytes) -> list[dict]:
    """The valid records of an unpacked member, with an ``error`` in place of each damaged stretch between them."""
    found, at = [], 0
    while at < len(content):
        try:
            record, at = _record(content, at)
            found.append(record)
        except ValueError as failure:
            if not found or "error" not in found[-1]:
                found.append({"error": str(failure)})
            following = content.find(b"\nWARC/1.", at)
            at = following + 1 if following >= 0 else len(content)
    if found and all("error" in f for f in found):
        raise ValueError(found[0]["error"])
    return found


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive, compressed or not, and the gaps between them.

    Each has ``start`` and ``end``, its bytes in the archive; a gap has ``error``, the first check that failed.
    What lies in a compressed member of several records has the bytes of the member.
    """
    view, at, gap, error = memoryview(data), 0, None, None
    while at < len(data):
        found, begin = [], at
        try:
            if data.startswith(GZIP, at):
                content, end = _member(view, at)
                found = _records(content)
            else:
                record, end = _record(data, at)
                found.append(record)
        except (ValueError, zlib.error) as failure:
            if gap is None:
                gap, error = at, str(failure)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "error": error}
            gap = None
        for record in found:
            yield {"start": begin, "end": end, **record}
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "error": error}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``.

    Columns: ``file``, ``start``, ``end`` (bytes in it), ``error`` (set for gaps only), and of a record ``type``,
    ``record_id``, ``uri``, ``refers_to``, ``payload_digest`` and ``payload``. An archive is read by one task, as a whole.
    """
    fields = ["start", "end", "error", "type", "record_id", "uri", "refers_to", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 6, pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows: list[dict] = []
                size = 0
                for row in salvage(content.as_py()):
                    rows.append(row)
                    size += len(row.get("payload", b""))
                    if size > 1 << 22:
                        yield out(file.as_py(), rows)
                        rows, size = [], 0
                yield out(file.as_py(), rows)

    def out(file: str, rows: list[dict]) -> pa.RecordBatch:
        columns = [pa.array([r.get(f) for r in rows], kind) for f, kind in zip(fields, kinds)]
        return pa.RecordBatch.from_arrays([pa.array([file] * len(rows), pa.string()), *columns], names=["file", *fields])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, f"file string, start bigint, end bigint, error string, {RECORD}")


def page_number(record_id):
    """The page key in a record id written by ``write_archives``, as text."""
    return F.nullif(F.substring(record_id, len(_ID) + 1, 1 << 30), F.lit(""))
