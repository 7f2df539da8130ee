"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_CRLF = b"\r\n"
_CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_GZIP_HEAD_BYTES = 10
# A gzip header with one extra field (RFC 1952), which other readers ignore. The subfield ID marks
# the member as a whole record or a segment, and its value is the member's remaining length.
_MARKED_GZIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x04\xff\x08\x00"
_WHOLE, _SEGMENT = b"Wr\x04\x00", b"Ws\x04\x00"
_MEMBER_MARKER_PATTERN = re.compile(
    b"%b(%b|%b)(....)" % (_MARKED_GZIP_HEADER, _WHOLE, _SEGMENT), re.DOTALL
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _CRLF * 2, block, _CRLF * 2])


def gzip_member(record: bytes, is_segment: bool) -> bytes:
    """Compress a record into a gzip member that can be skipped without decompressing it."""
    compressed = zlib.compress(record, level=1, wbits=_GZIP_WINDOW)[_GZIP_HEAD_BYTES:]
    marker = _SEGMENT if is_segment else _WHOLE
    return b"".join(
        [_MARKED_GZIP_HEADER, marker, len(compressed).to_bytes(4, "little"), compressed]
    )


def iter_record_streams(content: memoryview, skip_whole: bool) -> Iterator[BinaryIO]:
    """Yield a file's decompressed content as streams split on record boundaries.

    If `skip_whole` is set, gzip members marked as whole (unsegmented) records are skipped.
    """
    offset = 0
    while match := _MEMBER_MARKER_PATTERN.match(content, offset):
        end = match.end() + int.from_bytes(match[2], "little")
        if match[1] == _SEGMENT or not skip_whole:
            decompressor = zlib.decompressobj(_GZIP_WINDOW)
            record = decompressor.decompress(content[offset:end])
            if decompressor.unused_data or not decompressor.eof:
                raise ValueError("A member doesn't have its stated length.")
            yield io.BytesIO(record)
        offset = end
    remainder = io.BytesIO(content[offset:])
    is_gzip = bytes(content[:2]) == _GZIP_MAGIC
    yield io.BufferedReader(gzip.GzipFile(fileobj=remainder)) if is_gzip else remainder


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("A record doesn't begin with its version.")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", ""))
        if len(block := stream.read(length)) != length:
            raise ValueError("A record is cut off.")
        yield fields, block


def format_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Return an HTTP response's header and body, using chunked encoding above `chunk_bytes`."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return header + b"Content-Length: %d\r\n\r\n" % len(payload), payload
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return header + b"Transfer-Encoding: chunked\r\n\r\n", body


def extract_response_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with chunked encoding removed, or None if it is malformed."""
    header, _, body = message.partition(_CRLF * 2)
    if not _CHUNKED_ENCODING_HEADER.search(header):
        return body
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_LINE.match(body, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[size_line.end() : end])
        offset = end + 2
    return None
