"""Encode and decode individual WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Mapping

# read(offset, length) returns up to `length` bytes starting at `offset`.
ReadFn = Callable[[int, int], bytes]

PLAIN_MAGIC = re.compile(rb"WARC/\d\.\d\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAX_MAGIC_BYTES = 10

_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(
    PLAIN_MAGIC.pattern + rb"(?:(?:[\w.-]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_HEADER_FIELD_PATTERN = re.compile(r"\r\n([\w.-]+):([^\r\n]*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_GZIP_WBITS = 31
_INITIAL_READ_BYTES = 4096
_MAX_READ_BYTES = 2**22


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def plain_extent(read: ReadFn, offset: int) -> tuple[int, int] | None:
    """Return (block start, record end) for the uncompressed record at `offset`, or None if invalid or truncated."""
    read_size = _INITIAL_READ_BYTES
    while header_match := _HEADER_PATTERN.match(buffer := read(offset, read_size)):
        if buffer.startswith(b"\r\n", header_match.end()) and (
            length_match := _CONTENT_LENGTH_PATTERN.search(header_match[0])
        ):
            start = offset + header_match.end() + 2
            end = start + int(length_match[1])
            return (
                (start, end + len(_BLANK_LINE))
                if read(end, len(_BLANK_LINE)) == _BLANK_LINE
                else None
            )
        if len(buffer) < read_size or b"\n" in buffer[header_match.end() :]:
            break
        read_size *= 4
    return None


def inflate(read: ReadFn, offset: int) -> tuple[bytes, int] | None:
    """Decompress the gzip member at `offset` and return (content, end offset), or None if invalid or truncated."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    read_size = _INITIAL_READ_BYTES
    while not decompressor.eof:
        if not (chunk := read(offset, read_size)):
            return None
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        offset = offset + len(chunk)
        read_size = min(4 * read_size, _MAX_READ_BYTES)
    return b"".join(parts), offset - len(decompressor.unused_data)


def decode_record(read: ReadFn, offset: int) -> tuple[dict, int] | None:
    """Parse the uncompressed record at `offset` and return (columns, end offset), or None if invalid or truncated."""
    if not (extent := plain_extent(read, offset)):
        return None
    start, end = extent
    header_text = _LINE_FOLD_PATTERN.sub(
        " ", read(offset, start - offset).decode(errors="replace")
    )
    headers = {
        name.lower(): value.strip(" \t")
        for name, value in _HEADER_FIELD_PATTERN.findall(header_text)
    }
    payload = read(start, end - start - len(_BLANK_LINE))
    http_headers = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    record = {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    if record["record_type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_headers + b"\r\n")
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        return (
            record
            | {
                "payload_bytes": length_match and int(length_match[1]),
                "payload_digest": digest or None,
            },
            end,
        )
    return (
        record
        | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        },
        end,
    )
