"""Serialisation and parsing of WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"


def encode_base32(digest: bytes) -> str:
    """Base32-encode a digest for a WARC header, without the algorithm prefix."""
    return base64.b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``content``."""
    return encode_base32(hashlib.sha1(content).digest())


def build_http_header(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for HTML of the given size."""
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{header}Content-Length: {payload_bytes}".encode() + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and gzip a record, adding its length and block digest and omitting None fields."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    all_fields = {**fields, **computed_fields}.items()
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in all_fields if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE, 3, mtime=0
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped archive.

    Field names are lower-cased. Raises ``ValueError`` for a malformed record; gzip decompression
    errors propagate unchanged.
    """
    buffer = io.BytesIO(archive)
    stream = (
        gzip.GzipFile(fileobj=buffer) if archive.startswith(_GZIP_MAGIC) else buffer
    )
    for line in filter(bytes.strip, iter(stream.readline, b"")):
        fields = _parse_fields(stream)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError(f"no record starts at {line[:40]!r}")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"record {fields.get('warc-record-id')} is not as long as it says"
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the content block with its HTTP header, if any, removed."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(BLANK_LINE)[2] if is_http else block


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
