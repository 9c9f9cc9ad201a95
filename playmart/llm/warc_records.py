"""Parse and serialize WARC 1.1 records. Each record is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_READABLE_VERSIONS = ("WARC/1.0", _VERSION)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 4
_GZIP_WBITS = zlib.MAX_WBITS | 16
_SCAN_BYTES = 64 << 10
_CHUNKED_ENCODING_PATTERN = re.compile(rb"\ntransfer-encoding:[^\r\n]*chunked")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")

# WARC-Profile for revisit records whose payload is identical to an earlier capture's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class Record:
    """WARC header fields and a content block. The block length and digest are added on write and validated on read."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def unpack(cls, member: bytes) -> Record:
        return cls.parse(gzip.decompress(member))

    @classmethod
    def parse(cls, content: bytes) -> Record:
        header, _, rest = content.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        fields = {
            _normalize_field_name(name): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.get("Content-Length", len(rest)))
        if version not in _READABLE_VERSIONS or rest[length:] != _BLANK_LINE:
            raise ValueError("not exactly one complete WARC record")
        declared_digest = parse_digest(fields.get("WARC-Block-Digest", ""))
        if (
            declared_digest
            and declared_digest != hashlib.sha1(rest[:length]).hexdigest()
        ):
            raise ValueError(
                f"the block of {fields.get('WARC-Record-ID')} doesn't match its digest"
            )
        return cls(fields, rest[:length])

    def pack(self) -> bytes:
        digest = format_digest(hashlib.sha1(self.block).hexdigest())
        fields = self.fields | {
            "WARC-Block-Digest": digest,
            "Content-Length": len(self.block),
        }
        header = "\r\n".join(
            [
                _VERSION,
                *(
                    f"{name}: {value}"
                    for name, value in fields.items()
                    if value is not None
                ),
            ]
        )
        return gzip.compress(
            header.encode() + _BLANK_LINE + self.block + _BLANK_LINE,
            _COMPRESSION_LEVEL,
            mtime=0,
        )

    def http_body(self) -> bytes:
        """Return the raw HTTP body, including any transfer encoding."""
        return self.block.partition(_BLANK_LINE)[2]

    def payload(self) -> bytes:
        """Return the HTTP body with chunked transfer encoding removed. Content encoding, such as gzip, is preserved."""
        header, _, body = self.block.partition(_BLANK_LINE)
        return (
            _decode_chunked_body(body)
            if _CHUNKED_ENCODING_PATTERN.search(header.lower())
            else body
        )

    def payload_digest(self) -> str | None:
        """Return the declared payload SHA-1 as hex. If absent, compute it for a response or return None for a revisit."""
        declared_digest = parse_digest(self.fields.get("WARC-Payload-Digest", ""))
        if declared_digest or self.fields["WARC-Type"] == REVISIT:
            return declared_digest
        return hashlib.sha1(self.payload()).hexdigest()


def scan_records(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, length, record) for each gzip member in a file, holding one record in memory at a time."""
    offset, buffer = 0, file.read(_SCAN_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or file.read(_SCAN_BYTES)
        yield offset, length, Record.parse(b"".join(chunks))
        offset += length


def build_http_header(body_length: int) -> bytes:
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {body_length}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_digest(sha1_hex: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(field_value: str) -> str | None:
    """Normalize a SHA-1 digest to hex, since crawlers write either Base32 or hex. Return None for other algorithms."""
    algorithm, _, digest = field_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        digest if len(digest) == 40 else base64.b32decode(digest, casefold=True).hex()
    )


def escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection. Missing URLs become ``about:blank``."""
    return (
        re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


@lru_cache(maxsize=256)
def _normalize_field_name(field_name: str) -> str:
    """Convert a case-insensitive field name to its canonical capitalization."""
    return re.sub(
        r"\b(Warc|Uri|Id|Ip)\b", lambda match: match[0].upper(), field_name.title()
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning as much as is available if the capture is truncated.

    Some crawlers decode the body but keep the Transfer-Encoding header. Such bodies are returned unchanged.
    """
    chunks, offset = [], 0
    while offset < len(body):
        size_match = _CHUNK_SIZE_PATTERN.match(body, offset)
        if not size_match:
            return b"".join(chunks) if chunks else body
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            break
        if not b"\r\n".startswith(body[end : end + 2]):
            return body
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return b"".join(chunks)
