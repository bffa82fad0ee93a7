"""Format and parse WARC 1.1 records (ISO 28500). Each is written as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
_VERSION = b"WARC/1.1"
_CRLF = b"\r\n"
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEX_SHA1 = re.compile("[0-9a-fA-F]{40}")
_ACRONYMS = {"warc", "id", "ip", "uri"}


def format_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Return a gzipped record, omitting None fields and percent-encoding control characters."""
    lines = [
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), f"{name}: {value}").encode()
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = _CRLF.join([_VERSION, *lines, b"", block, b"", b""])
    return gzip.compress(record, level, mtime=0)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block. Raise on corrupt input."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}"
            )
        fields, name = {}, None
        while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t\r\n")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def canonicalize_field_name(name: str) -> str:
    """A lower-case field name as the standard spells it, such as ``WARC-Target-URI``."""
    return "-".join(
        word.upper() if word in _ACRONYMS else word.title() for word in name.split("-")
    )


def compute_digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(field: str) -> str | None:
    """Convert a hex or base32 SHA-1 digest to the ``compute_digest`` format.

    Digests from other algorithms are returned unchanged, including their prefix.
    """
    algorithm, _, value = field.rpartition(":")
    if algorithm.lower() not in ("", "sha1", "sha-1"):
        return field
    if _HEX_SHA1.fullmatch(value):
        return base64.b32encode(bytes.fromhex(value)).decode()
    return value.upper() or None


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the trailing blank line, and its payload."""
    separator = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def build_default_http_head(payload_bytes: int) -> bytes:
    """Build a default HTTP status line and headers for a page captured without them."""
    fields = [
        b"Content-Type: text/html; charset=utf-8",
        b"Content-Length: %d" % payload_bytes,
    ]
    return _CRLF.join([b"HTTP/1.1 200 OK", *fields, b"", b""])
