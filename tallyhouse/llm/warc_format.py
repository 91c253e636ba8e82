"""Serialise and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import hashlib
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Non-alphanumeric characters allowed in a URI without percent-encoding (RFC 3986).
_URI_SAFE_CHARACTERS = "-._~:/?#[]@!$&'()*+,;=%"


def record_id(*key_parts: object) -> str:
    """Build a deterministic record id (UUIDv5) from the record's identifying values."""
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for a WARC header. A null or empty URL becomes ``about:blank``."""
    return quote(url, safe=_URI_SAFE_CHARACTERS) if url else "about:blank"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def to_hex_digest(warc_digest: str) -> str:
    """Convert a WARC header digest to a hex string without the algorithm prefix."""
    return b32decode(warc_digest.removeprefix("sha1:")).hex()


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and response headers that precede a payload."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and gzip a record, adding its block digest and length. Null headers are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    # zlib leaves the timestamp out of the gzip header, so the output is deterministic.
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block), 6, wbits=31
    )


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in a decompressed stream, verifying its digest."""
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block
