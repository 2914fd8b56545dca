"""WARC archives: one gzip member per record, read back in byte ranges.

Writing: every task writes one archive of its pages. Pages with equal payloads
are stored once, as the response with the smallest page id; the others become
revisit records that name it. Only archives of finished tasks enter the list
of files, so a repeated task leaves no double records.

Reading: a task gets a byte range of an archive. It looks for the gzip magic
number, accepts a place only if the bytes there inflate to a WARC header, and
reads each record that starts in its range, even if the record ends beyond it.
Large archives are thus read by many tasks without an index.

Archives are opened with ``pyarrow.fs``, which reaches local folders, HDFS and
the common object stores by URI.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
_READ_BYTES = 1 << 20
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, record_id string, refers_to_id string, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file given as a URI or plain path."""
    scheme, colon, rest = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else uri).lstrip("/")
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def write_archives(pages: DataFrame, folder: str, written_at: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives in ``folder``; returns the files' ``path`` and ``bytes``.

    A null html has an empty payload. Payloads under ``revisit_from`` bytes are
    always stored whole. The returned table is stored in ``folder`` too, so
    that using it twice doesn't write the archives again.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.filter(F.length("payload") >= revisit_from)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    rows = rows.join(shared, "digest", "left")
    rows = rows.withColumn("refers_to", F.when((F.col("first_id") != F.col("page_id")) & (F.length("payload") >= revisit_from), F.col("first_id")))
    rows = rows.select("page_id", "url", "refers_to", "digest", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), F.length("payload").cast("long").alias("size"))
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    rows.mapInArrow(lambda batches: _write_archive(batches, folder, written_at), "path string, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def _write_archive(batches: Iterator[pa.RecordBatch], folder: str, written_at: str) -> Iterator[pa.RecordBatch]:
    store, path = open_store(folder)
    name = f"{uuid.uuid4().hex}.warc.gz"
    size = 0
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        for batch in batches:
            for i in range(batch.num_rows):
                member = _record(*(column[i].as_py() for column in batch.columns), written_at)
                out.write(member)
                size += len(member)
    if size:
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})


def _record(page_id: int, url: str | None, refers_to: int | None, digest: str, payload: bytes | None, size: int, written_at: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {written_at}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', ''))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (``path``, ``bytes``), one row each.

    Archives from elsewhere can be read too, with records of any type.
    ``record_id`` and ``refers_to_id`` are the ids as stored; ``page_id`` and
    ``refers_to`` are null unless ``write_archives`` made them. Size and digest
    are those of the payload as read; for a revisit they are the stored ones, if
    any, and the payload is null. A record that breaks off or doesn't inflate
    gives a row of type ``damaged``, with what its header still tells.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))).alias("start"))
    tasks = max(1, ranges.count())
    return ranges.repartition(tasks).mapInArrow(lambda batches: _read_ranges(batches, range_bytes), RECORDS)


def _read_ranges(batches: Iterator[pa.RecordBatch], range_bytes: int) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "record_id", "refers_to_id", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    for batch in batches:
        for row in batch.to_pylist():
            held, held_bytes = [], 0
            for record in _records(row["path"], row["start"], row["start"] + range_bytes):
                held.append(record)
                held_bytes += len(record[-1] or b"")
                if held_bytes > 4 << 20 or len(held) >= 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                    held, held_bytes = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _records(path: str, start: int, end: int) -> Iterator[tuple]:
    store, inner = open_store(path)
    with store.open_input_file(inner) as raw:
        stream = io.BufferedReader(raw, _READ_BYTES)
        place = find_magic(stream, start, end)
        while place is not None:
            content, length = inflate_member(stream, place)
            if content is not None:
                yield parse_record(content, intact=length is not None)
            place = find_magic(stream, place + (length or 1), end)


def find_magic(stream: io.BufferedIOBase, start: int, end: int) -> int | None:
    """First place in [start, end) where the gzip magic number begins."""
    stream.seek(start)
    before = b""
    while start - len(before) < end:
        block = stream.read(4096)
        if not block:
            return None
        found = (before + block).find(GZIP_MAGIC)
        if found >= 0:
            place = start - len(before) + found
            return place if place < end else None
        before = (before + block)[-2:]
        start += len(block)
    return None


def inflate_member(stream: io.BufferedIOBase, place: int) -> tuple[bytes | None, int | None]:
    """Content and stored length of the record at ``place``; None if no WARC record begins there.

    Of a damaged record there is only what came before the damage, and no length.
    """
    stream.seek(place)
    unpacker, parts, stored, checked = zlib.decompressobj(31), [], 0, False
    try:
        while not unpacker.eof:
            block = stream.read(16384)
            if not block:
                break
            stored += len(block)
            parts.append(unpacker.decompress(block))
            if not checked and sum(map(len, parts)) >= 5:
                if not b"".join(parts).startswith(b"WARC/"):
                    return None, None
                checked = True
    except zlib.error:
        pass
    return (b"".join(parts), stored - len(unpacker.unused_data) if unpacker.eof else None) if checked else (None, None)


def parse_record(content: bytes, intact: bool = True) -> tuple:
    """Row of one record, in the order of ``RECORDS``."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind = fields.get("warc-type") if intact else "damaged"
    block = rest[: _number(fields.get("content-length"), len(rest))]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    if kind in ("revisit", "damaged"):
        size = _number(_fields(http).get("content-length"), None)
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload = None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    url = unquote(fields["warc-target-uri"]) if "warc-target-uri" in fields else None
    record_id, refers_to = fields.get("warc-record-id"), fields.get("warc-refers-to")
    return _page_id(record_id), url, kind, _page_id(refers_to), size, digest, record_id, refers_to, payload


def _number(text: str | None, otherwise: int | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else otherwise


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _page_id(record_id: str | None) -> int | None:
    """The page that an id made by ``write_archives`` names."""
    found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", record_id or "")
    return int(found[1]) if found else None
