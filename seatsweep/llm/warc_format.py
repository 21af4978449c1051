"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any
from urllib.parse import quote

# Defined by the WARC 1.1 standard.
VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

PAGE_ID_FIELD = "X-Page-ID"
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31


def sha1_base32(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_record_id(record_type: str, capture: Mapping[str, Any], digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response not yet written."""
    record_key = repr(
        (record_type, capture["page_id"], capture["url"], capture["date"], digest)
    )
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def build_warcinfo_record(warcinfo_id: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warcinfo_id,
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: seatsweep\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(capture: Mapping[str, Any], warcinfo_id: str) -> bytes:
    """Build a response or revisit record, recomputing its ids, lengths and block digest."""
    record_type = capture["record_type"]
    digest = capture["payload_digest"]
    original = capture["original"]
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": build_record_id(record_type, capture, digest),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Payload-Digest": digest
        and (digest if ":" in digest else f"sha1:{digest}"),
        "WARC-Profile": REVISIT_PROFILE if record_type == "revisit" else None,
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if capture["http_head"]
            else "application/octet-stream"
        ),
    }
    if original:
        headers["WARC-Refers-To"] = build_record_id("response", original, digest)
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = original["date"]
    return _serialize_record(
        headers, capture["http_head"] + (capture["payload"] or b"")
    )


def compress_record(record: bytes, level: int) -> bytes:
    """Gzip a record individually, as archive tools expect. The last byte is always zero."""
    member = zlib.compress(record, level, _GZIP_WBITS)
    # A gzip member ends with its uncompressed size in little-endian order. For records of 16 MiB
    # or more the last byte is nonzero, so append an empty member.
    return member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member


def read_captures(archive: bytes) -> Iterator[dict[str, Any]]:
    """Yield a file's response and revisit records, computing response digests from the payload."""
    for headers, block in read_records(archive):
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        http_header_size = 0
        if headers.get("content-type", "").startswith("application/http"):
            blank_line = _BLANK_LINE_PATTERN.search(block)
            http_header_size = blank_line.end() if blank_line else len(block)
        payload = block[http_header_size:] if record_type == "response" else None
        declared_digest = (
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        page_id = headers.get(PAGE_ID_FIELD.lower())
        url = headers.get("warc-target-uri")
        yield {
            "page_id": int(page_id) if page_id else None,
            "url": None if url == PLACEHOLDER_URL else url,
            "date": headers.get("warc-date"),
            "record_type": record_type,
            "http_head": block[:http_header_size],
            "payload": payload,
            "payload_bytes": None if payload is None else len(payload),
            "payload_digest": (
                declared_digest if payload is None else sha1_base32(payload)
            ),
        }


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lowercased) and block from a plain or gzipped file."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    for first_line in stream:
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {first_line[:40]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.strip(" \t")
        content_length = int(headers.get("content-length", -1))
        block = stream.read(content_length)
        if len(block) != content_length:
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} is cut short"
            )
        yield headers, block


def _encode_uri(url: str | None) -> str:
    return (
        PLACEHOLDER_URL
        if url is None
        else _INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
    )


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    lines = [
        VERSION_LINE,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])
