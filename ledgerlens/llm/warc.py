"""WARC archives of web pages: written with one gzip member per record, and read
back one record at a time.

Each task writes archive files of its own and reports them in a manifest, which
Spark commits.  Files of lost or repeated tasks are in no manifest, so readers
never see them.  Files are opened through pyarrow's file systems, so folders can
be local, on HDFS or in an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import stage

#: Compressed bytes after which a task begins a new file, and bytes read at once.
FILE_BYTES, BLOCK = 256 << 20, 1 << 20
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
           "payload_digest string, payload binary, verified boolean")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id with an equal payload of at least
    ``min_bytes``, or null for that page itself and for payloads without equals."""
    digest = F.sha1(F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")))
    pages = pages.drop("refers_to")
    names = [F.col(f"`{c}`") for c in pages.columns]
    size = F.coalesce(F.octet_length(payload_col), F.lit(0))
    groups = stage(pages.where(size >= min_bytes).groupBy(digest.alias("_digest"))
                   .agg(F.max(id_col).alias("_keep"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
                   .select("_digest", "_keep"), "equal-pages")
    # Packed into one column, the rows' own columns can't clash with those used here.
    packed = pages.select(F.struct(*names).alias("_page"), F.col(id_col).alias("_id"), digest.alias("_digest"))
    return packed.join(groups, "_digest", "left").select(
        "_page.*", F.when(~F.col("_id").eqNullSafe(F.col("_keep")), F.col("_keep")).alias("refers_to"))


def _record(date: str, record_id: str, uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """One uncompressed record.  A revisit keeps the payload's digest and length but not the payload."""
    kind = "revisit" if refers_to is not None else "response"
    uri = re.sub(r"[\r\n]+", " ", uri or "")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {uri}"] if uri else []),
        "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", level: int = 6) -> DataFrame:
    """Write one record per row into WARC files in ``folder``; returns the manifest
    (``path``, ``records``).

    Rows with ``refers_to`` (see :func:`mark_revisits`) become revisit records, the
    others responses.  A null payload is empty, a null address leaves its header
    out, and a null id is written as ``none``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(F.coalesce(F.col(id_col).cast("string"), F.lit("none")), uri_col,
                          F.col("refers_to").cast("string"), F.col(payload_col).cast("binary"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        name, out, records = "", None, 0
        for batch in batches:
            for record_id, uri, refers_to, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, records = store.open_output_stream(f"{base}/{name}", compression=None), 0
                packer = zlib.compressobj(level, wbits=31)
                out.write(packer.compress(_record(date, record_id, uri, refers_to, payload or b"")) + packer.flush())
                records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stage(source.mapInArrow(run, "path string, records long"), "warc-manifest")


def members(source) -> Iterator[bytes]:
    """Contents of each gzip member of an open file, decompressed block by block."""
    unpacker, parts, data = zlib.decompressobj(wbits=31), [], source.read(BLOCK)
    begun = bool(data)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts, begun = zlib.decompressobj(wbits=31), [], False
        data = data or source.read(BLOCK)
        begun = begun or bool(data)
    if begun:
        raise ValueError("the archive ends within a record")


def parse_record(data: bytes) -> dict:
    """Fields of one record, framed by its Content-Length; ``verified`` tells whether
    the digests of the block and, unless it is a revisit, of the payload are right."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record does not end where its length says")
    block = rest[:size]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    told = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    named = lambda key: fields[key].removeprefix("<urn:page:").removesuffix(">") if key in fields else None
    return {
        "record_id": named("warc-record-id"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
        "refers_to": named("warc-refers-to"), "payload_bytes": int(told[1]) if told else len(payload),
        "payload_digest": digest, "payload": None if revisit else payload,
        "verified": fields.get("warc-block-digest") == f"sha1:{_digest(block)}" and (revisit or digest == _digest(payload)),
    }


def read_archives(manifest: DataFrame, payload: bool = True) -> DataFrame:
    """Every record of the files in ``manifest`` (column ``path``); each file is read
    from front to end by one task, holding one record at a time.  Without
    ``payload``, payloads are verified but come back null."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary()), ("verified", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, base = _open(path)
                held, size = [], 0
                with store.open_input_stream(base, compression=None) as source:
                    for data in members(source):
                        record = parse_record(data)
                        held.append(record if payload else record | {"payload": None})
                        size += len(data)
                        if size >= 8 * BLOCK:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = manifest.select("path")
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(run, RECORDS)
