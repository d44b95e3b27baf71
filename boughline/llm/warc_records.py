"""Serialize and parse individual WARC 1.1 (ISO 28500) ``response`` and ``revisit`` records."""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Boughline-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_SUCCESS = "HTTP/1.1 200 OK"
# Some servers terminate HTTP header lines with a bare LF instead of CRLF.
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n|\r?\n\Z|\Z")


def format_record(
    capture: Mapping[str, Any], content_type: str, place: str = ""
) -> bytes:
    """Serialize a capture as a response with its ``payload``, or as a revisit if it references an ``original``.

    The capture's ``http_head`` is written unchanged; if it is missing, a 200 OK head is generated.
    An original's record id is derived from its ``identity`` alone, so other tasks can reference it.
    Other record ids also depend on ``place``, the output position, which distinguishes duplicate rows.
    """
    original = capture["original"]
    payload = capture["payload"] or b""
    content_length = original["payload_bytes"] if original else len(payload)
    digest = b32encode(original["sha1"]).decode() if original else _digest(payload)
    default_headers = {"Content-Type": content_type, "Content-Length": content_length}
    block = (
        capture["http_head"] + _BLANK_LINE
        if capture["http_head"]
        else _format_headers(_SUCCESS, default_headers)
    ) + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(capture["identity"], place),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _quote_url(capture["url"]),
        PAGE_ID_HEADER: capture["identity"]["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["identity"], ""),
            "WARC-Refers-To-Target-URI": _quote_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield an archive's responses and revisits, skipping other types. Raises ``ValueError`` on corrupt input."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        fields = _read_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        record_id = fields.get("warc-record-id")
        record_type = fields.get("warc-type")
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {record_id} is cut off.")
        if record_type not in (RESPONSE, REVISIT):
            continue
        declared_digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
        separator = _END_OF_HEAD.search(block)
        payload = block[separator.end() :] if record_type == RESPONSE else None
        digest = declared_digest if payload is None else _digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError(
                f"The payload of record {record_id} does not have its declared digest."
            )
        page_id = fields.get(PAGE_ID_HEADER.lower())
        yield {
            "record_id": record_id,
            "record_type": record_type,
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "payload_digest": digest,
            "original_id": fields.get("warc-refers-to"),
            "payload_bytes": None if payload is None else len(payload),
            "http_head": block[: separator.start()] or None,
            "payload": payload,
        }


def _parse_sha1_digest(field: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest to base32. Return None for any other digest."""
    algorithm, _, value = field.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1") or len(value) not in (32, 40):
        return None
    return value if len(value) == 32 else b32encode(bytes.fromhex(value)).decode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(identity: Mapping[str, int | None], place: str) -> str:
    name = f"{identity['page_id']}/{identity['content_key']}/{place}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _quote_url(url: str) -> str:
    return quote(url, safe=punctuation)


def _digest(content: bytes) -> str:
    return b32encode(hashlib.sha1(content, usedforsecurity=False).digest()).decode()
