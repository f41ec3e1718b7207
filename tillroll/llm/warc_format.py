"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500), one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"

_RECORD_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def compute_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _record_id(page: dict, digest: str) -> str:
    """Derive a deterministic id, so a revisit can reference its response and task retries are idempotent."""
    capture_key = (
        f"{page['page_id']} {_encode_uri(page['url'])} {page['date']} {digest}"
    )
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, capture_key)}>"


def record(page: dict) -> bytes:
    """Serialize a page as a response with its ``payload``, or as a revisit of its ``original`` if it has one."""
    digest = base64.b32encode(page["sha1"]).decode()
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = (
        http_headers.encode()
        + _RECORD_TERMINATOR
        + (b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{compute_digest(block)}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Truncated"] = "length"
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR,
        compresslevel=4,
        mtime=0,
    )


def _read_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    record_type = fields.get("warc-type")
    page_id = fields.get(PAGE_ID_HEADER.lower())
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = (
        None
        if record_type == "revisit"
        else block.partition(_RECORD_TERMINATOR)[2] if is_http else block
    )
    declared_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return {
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "page_id": None if page_id is None else int(page_id),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            declared_digest if payload is None else compute_digest(payload)
        ),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def records(archive: bytes) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive. On a parse error, yield one ``damaged`` record and stop."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            fields = _read_header_fields(stream)
            block = stream.read(length := int(fields["content-length"]))
            if (
                not line.startswith(b"WARC/")
                or len(block) != length
                or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
            ):
                raise ValueError("not a whole record")
            yield _parse_record(fields, block)
    except (ValueError, KeyError, EOFError, OSError, zlib.error):
        yield {"record_type": "damaged"}
