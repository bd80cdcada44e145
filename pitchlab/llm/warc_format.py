"""Chunked serialization and parsing of WARC 1.1 records."""

import base64
import hashlib
import string
from collections.abc import Iterator, Mapping
from itertools import count
from typing import Any, BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
# The WARC profile URI for revisit records with an identical payload digest.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The spec requires a target URI, so pages without a URL use this placeholder.
PLACEHOLDER_URL = "about:blank"
MAX_HEADER_BYTES = 16 << 20


def format_digest(digest: bytes) -> str:
    """Encode a digest as base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def _format_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def build_record_header(record: Mapping[str, Any], date: str) -> bytes:
    """Build the WARC and HTTP headers of a response or revisit record."""
    is_revisit = record["record_type"] == "revisit"
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record["url"] or PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{format_digest(record['sha1'])}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to_record"],
        "Page-ID": record["page_id"],
        "Refers-To-Page-ID": record["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    return _format_header("WARC/1.1", fields) + http_header


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read up to a blank line; return the fields by lowercase name and the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip():
            return fields, bytes_read
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            raw_name, _, value = text.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()


def _parse_int64(text: str | None) -> int | None:
    is_number = (
        text is not None and text.removeprefix("-").isdecimal() and len(text) <= 20
    )
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    warc_header, _ = _read_header(stream, MAX_HEADER_BYTES)
    size = _parse_int64(warc_header.get("content-length"))
    http_header = {}
    if size is None or size < 0:
        raise ValueError("a record has no readable Content-Length")
    if warc_header.get("content-type", "").startswith("application/http"):
        http_header, header_size = _read_header(stream, min(size, MAX_HEADER_BYTES))
        size -= header_size
    algorithm, _, stated_digest = warc_header.get("warc-payload-digest", "").partition(
        ":"
    )
    record = {
        "record_id": warc_header.get("warc-record-id"),
        "record_type": warc_header.get("warc-type"),
        "url": warc_header.get("warc-target-uri"),
        "page_id": _parse_int64(warc_header.get("page-id")),
        "refers_to": _parse_int64(warc_header.get("refers-to-page-id")),
        "refers_to_record": warc_header.get("warc-refers-to"),
        "stated_bytes": _parse_int64(http_header.get("content-length")),
        "stated_digest": stated_digest if algorithm.lower() == "sha1" else None,
    }
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(min(chunk_bytes, size - bytes_read))
        if bytes_read < size and not data:
            raise ValueError(f"the archive ends inside record {record['record_id']}")
        digest.update(data)
        bytes_read += len(data)
        yield record | {
            "chunk_no": chunk_no,
            "is_last": bytes_read == size,
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": format_digest(digest.digest()),
        }
        if bytes_read == size:
            return


def read_archive(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield payload chunks from an uncompressed WARC stream, at least one per record."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(stream, chunk_bytes)
        elif line.strip():
            raise ValueError(f"a record begins with {line[:40]!r}")
