"""Read and write WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlore.functions.binding import let

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 in uppercase base32, as written after ``sha1:`` in WARC."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        )
        digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
        return F.translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(F.sha1(payload), hex_to_base32)


def build_http_record(
    fields: Mapping[str, str | None], payload_bytes: int, body: bytes
) -> bytes:
    """Build a WARC record for an HTML response, gzipped individually to allow random access.

    Null fields are omitted. Spaces and control characters in field values are percent-encoded.
    """
    block = _HTTP_HEAD % payload_bytes + body
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {escape_field(value)}"
            for name, value in fields.items()
            if value is not None
        ),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    record = b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])
    return gzip.compress(record, compresslevel=3, mtime=0)


def escape_field(value: str) -> str:
    """Percent-encode spaces and control characters so they cannot delimit a line or column."""
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), value)


def open_decompressed(stream: io.BufferedReader) -> BinaryIO:
    """Wrap the stream in a gzip reader if it is gzipped; otherwise return it unchanged."""
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its undecoded payload."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("WARC version line is missing")
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t\r\n")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("WARC record is cut off")
        if fields.get("content-type", "").startswith("application/http"):
            block = b"".join(_BLANK_LINE.split(block, maxsplit=1)[1:])
        yield fields, block
