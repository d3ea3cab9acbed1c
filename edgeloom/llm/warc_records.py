"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"

# HTTP/1.1 (RFC 9112) patterns for the end of the headers, the chunked Transfer-Encoding header and
# a chunk-size line. A bare LF is also accepted as a line terminator.
_END_OF_HEAD = re.compile(rb"\n\r?\n")
_CHUNKED_ENCODING = re.compile(
    rb"\ntransfer-encoding:[^\n]*\bchunked\s*\n", re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header ``fields`` that are None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _CRLF * 2, block, _CRLF * 2])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and content block of each record.

    Raises ``ValueError`` if a record is truncated or malformed.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            if name and line[:1] in b" \t":
                fields[name] += " " + line.strip().decode(errors="replace")
            else:
                raw_name, _, value = line.partition(b":")
                name = raw_name.decode(errors="replace").lower()
                fields[name] = value.strip().decode(errors="replace")
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def format_http_head(content_length: int) -> bytes:
    """Return the HTTP status line and response headers for a UTF-8 HTML page."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Extract a response's payload, stripping any HTTP headers and chunked transfer encoding."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return block
    if not (separator := _END_OF_HEAD.search(block)):
        return b""
    body = block[separator.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED_ENCODING.search(block, 0, separator.end())
        else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, tolerating truncation.

    Some crawlers decode the chunks but keep the Transfer-Encoding header, so a body that does not
    start with a chunk size is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body
