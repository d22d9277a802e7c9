"""Serialize and parse WARC 1.1 (ISO 28500) records of fetched pages, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

# The standard profile URI for a revisit whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_LEVEL = 4


class CorruptRecordError(ValueError):
    """Raised when a record is malformed or does not match its index entry."""


class Record(NamedTuple):
    """A parsed record: its WARC header fields, HTTP response headers and response body."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    body: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, following web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url or "about:blank", safe=string.punctuation)


def serialize_record(
    fields: Mapping[str, object], payload_bytes: int, body: bytes
) -> bytes:
    """Serialize an HTTP response as a compressed WARC record.

    A revisit has the payload's length but an empty ``body``. Fields whose value is None are omitted.
    """
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + body
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _format_header(_VERSION, {**fields, **content_fields}) + block + _BLANK_LINE,
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse one compressed record, or raise :class:`CorruptRecordError`."""
    try:
        version, fields, remainder = _parse_header(
            zlib.decompress(gzip_member, _GZIP_WBITS)
        )
        length = int(fields["Content-Length"])
        _, http_fields, body = _parse_header(remainder[:length])
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecordError(f"unreadable record: {error}") from error
    if not version.startswith("WARC/") or remainder[length:] != _BLANK_LINE:
        raise CorruptRecordError("the record is not framed as WARC")
    return Record(fields, http_fields, body)


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, remainder = data.partition(_BLANK_LINE)
    first_line, *lines = header.decode().split("\r\n")
    return first_line, dict(line.split(": ", 1) for line in lines), remainder
