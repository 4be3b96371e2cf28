"""Secrets in texts: assignments, access keys and long hex strings by pattern, and
keys and signed tokens by structure.

A run of base64 or hex characters is decoded, and counts as a key or token only if
the bytes parse as one from end to end: nested ASN.1 lengths that fit each other,
length-prefixed SSH fields, or a JSON header that names a signature algorithm.
Random strings don't.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.spans import SPANS, Span, span_array

#: Kinds by pattern, then kinds by structure, in the order of equal starts.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "key", "ssh")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Encoded runs worth decoding: tokens of three parts, PEM bodies, base64 and hex.
TOKEN = re.compile(r"(?<![\w.-])eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*", re.A)
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]*)PRIVATE KEY-----((?:[^-]|-(?!----))*)-----END \1PRIVATE KEY-----")
#: Line breaks as strings in JSON or source code write them, and header lines of PEM bodies.
ESCAPED_BREAK = re.compile(r"\\+(?:[nrt]|u000[ad])", re.I)
HEADER = re.compile(r"(?:Proc-Type|DEK-Info): *\S+|^[ \t]*(?!Proc-Type|DEK-Info)[\w-]+:.*$", re.M)
#: Object identifiers of encryption with a password, from PKCS #5 and PKCS #12.
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")


def _decoded(run: str) -> Iterator[bytes]:
    """The bytes that a run stands for, as hex and as base64 in either alphabet."""
    run = re.sub(r"\s+", "", run)
    if len(run) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", run):
        yield bytes.fromhex(run)
    try:
        bare = run.rstrip("=").translate({45: "+", 95: "/"})
        yield base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except binascii.Error:
        pass


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """ASN.1 elements (tag, content) that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size > 0x80:
            wide = size - 0x80
            if wide > 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is a DER private key: RSA numbers, an EC key, or a wrapped key
    that names its algorithm, or how a password encrypts it."""
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _fields(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:
        named = _fields(inner[0][1])
        return bool(named) and named[0][0] == 0x06 and named[0][1].startswith(PASSWORD_BASED)
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if tags[1:3] == [0x30, 0x04]:
        named = _fields(inner[1][1])
        return bool(named) and named[0][0] == 0x06
    return tags[1:2] == [0x04] and len(inner[1][1]) >= 20 or len(tags) >= 6 and set(tags) == {0x02}


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an SSH private key file: its name, then length-prefixed fields."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):
        if at + 4 > len(data):
            return False
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at + 4 <= len(data)


def is_signed_token(run: str) -> bool:
    """Whether the first two parts of ``run`` are JSON objects and the first names an algorithm."""
    try:
        head, body = (json.loads(next(_decoded(part), b"")) for part in run.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(body, dict) and isinstance(head.get("alg"), str)


def _kind_of(run: str) -> str | None:
    for data in _decoded(run):
        if is_private_key(data):
            return "key"
        if is_ssh_key(data):
            return "ssh"
    return None


def _kind_of_pem(body: str) -> str | None:
    """The kind of key between BEGIN and END marks.  A body that its header calls
    encrypted has no structure to check, so there it only has to be base64."""
    body = ESCAPED_BREAK.sub("\n", body).replace("\\", "")
    run = HEADER.sub("", body)
    if "DEK-Info:" in body:
        return "key" if any(_decoded(run)) else None
    return _kind_of(run)


def find_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) in characters, by start, then by kind as in ``KINDS``."""
    spans = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    if "PRIVATE KEY-----" in text:
        spans += [(kind, *m.span()) for m in PEM.finditer(text) if (kind := _kind_of_pem(m[2]))]
    spans += [(kind, *m.span()) for m in ENCODED.finditer(text) if (kind := _kind_of(m[0]))]
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``secrets``: an array of (kind, start, end), in characters,
    end exclusive, empty if there are none.  A null text counts as empty; repeated
    rows and null ids are scanned like any other."""
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), span_array(found)], [id_col, "secrets"])

    return source.mapInArrow(run, docs.select(id_col).schema.add("secrets", SPANS))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``.  Overlapping spans
    are replaced as one; a null text stays null; other columns stay as they are."""
    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find_secrets(text or ""):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text

    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t) for t in batch.column(place).to_pylist()], batch.column(place).type)
            yield batch.set_column(place, text_col, texts)

    return docs.mapInArrow(run, docs.schema)

