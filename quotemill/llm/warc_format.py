"""Serialization and parsing of WARC 1.1 (ISO 28500) records."""

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
# Standard profile URI for a revisit whose payload matches an earlier response.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


def sha1_base32(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as written after ``sha1:`` in WARC headers."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    digest = f"sha1:{sha1_base32(block)}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]), level, mtime=0
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` per record of an uncompressed stream, lowercasing header names."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        header_lines = []
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t" and header_lines:
                header_lines[-1] += " " + line.strip()
            else:
                header_lines.append(line.strip())
        fields = (line.partition(":") for line in header_lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def split_http(headers: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a record block into its HTTP headers (None for non-HTTP records) and payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return None, block
    head, _, payload = block.partition(BLANK_LINE)
    return head, payload
