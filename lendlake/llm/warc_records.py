"""Parse and serialize individual WARC records (ISO 28500), and decode the HTTP responses they contain."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Mapping
from contextlib import suppress
from itertools import product
from typing import NamedTuple

END_OF_RECORD = b"\r\n\r\n"

# These two patterns start with a literal character, which is much faster to search for than an optional one.
_END_OF_HEADERS = re.compile(rb"\n\r?\n")
_INDENT = re.compile(r"\n[ \t]")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_MAGIC = b"\x1f\x8b"
_BASE32_PAIRS = [
    "".join(pair) for pair in product("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", repeat=2)
]


class BodyTooLargeError(ValueError):
    """Raised when a decompressed body would exceed the size limit."""


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, headers in their original order including duplicates, and a body.

    ``fields`` maps each lowercased header name to its first value.
    """

    first_line: str
    headers: list[tuple[str, str]]
    fields: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        separator = _END_OF_HEADERS.search(data)
        header_bytes, body = (
            (data[: separator.start()], data[separator.end() :])
            if separator
            else (data, b"")
        )
        try:
            text = header_bytes.decode()
        except UnicodeDecodeError:
            text = header_bytes.decode("latin-1")
        if _INDENT.search(text):
            text = _FOLDED_LINE.sub(" ", text)
        first_line, *lines = text.split("\n")
        headers = []
        for line in lines:
            name, colon, value = line.partition(":")
            if colon:
                headers.append((name.strip(), value.strip()))
        return cls(
            first_line.strip(),
            headers,
            {name.lower(): value for name, value in reversed(headers)},
            body,
        )

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the first value of a header. The lookup is case-insensitive."""
        return self.fields.get(name.lower(), default)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raises ``ValueError`` unless it is complete and has an id."""
    record = Message.parse(data)
    length = int(record.get("Content-Length", "-1"))
    is_record = record.first_line.startswith("WARC/") and record.get("WARC-Record-ID")
    if not is_record or not 0 <= length <= len(record.body):
        raise ValueError("not a whole WARC record")
    return Message(
        record.first_line, record.headers, record.fields, record.body[:length]
    )


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding the block's digest and length."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_warc_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {' '.join(value.splitlines())}"
        for name, value in fields.items()
        if value
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + END_OF_RECORD


def format_warc_digest(data: bytes) -> str:
    """Return the conventional WARC digest of ``data``: SHA-1 in Base32, encoded here ten bits at a time."""
    bits = int.from_bytes(hashlib.sha1(data).digest(), "big")
    return "sha1:" + "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


def is_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return whether a hex or Base32 digest uses a supported algorithm and does not match ``data``."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, data).digest()
    return value != actual.hex() and value.rstrip("=") != b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_response_body(response: Message, max_bytes: int) -> str:
    """Dechunk and decompress an HTTP body, then decode it to text.

    Raises ``ValueError`` if dechunking or decompression fails, and ``BodyTooLargeError`` as soon as the
    decompressed size exceeds ``max_bytes``. The charset comes from the header, or else from the start of the
    body. A missing or unknown charset falls back to UTF-8, and invalid bytes are replaced with U+FFFD.
    """
    body = response.body
    if "chunked" in response.get("Transfer-Encoding", "").lower():
        body = _decode_chunked_body(body)
    if response.get("Content-Encoding", "").lower() not in ("", "identity"):
        body = _decompress_body(body, max_bytes)
    charset_match = _CHARSET.search(
        response.get("Content-Type", "").encode()
    ) or _CHARSET.search(body, 0, 1024)
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8-sig", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")


def _decompress_body(body: bytes, max_bytes: int) -> bytes:
    """Decompress gzip (including multi-member), zlib, or the raw deflate stream that some servers send instead."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        decompressed, remaining = bytearray(), body
        with suppress(zlib.error):
            while True:
                decompressor = zlib.decompressobj(wbits)
                decompressed += decompressor.decompress(
                    remaining, max_bytes + 1 - len(decompressed)
                )
                if len(decompressed) > max_bytes:
                    raise BodyTooLargeError(
                        f"the body inflates to more than {max_bytes} bytes"
                    )
                if not (remaining := decompressor.unused_data).startswith(_GZIP_MAGIC):
                    break
            if decompressor.eof:
                return bytes(decompressed)
    raise ValueError("the body is neither gzip nor deflate")


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    raise ValueError("the chunks of the body are broken")
