"""Serialize and parse WARC 1.1 response and revisit records."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# WARC requires a target URI, so this placeholder is written when the URL is missing.
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """A page to archive. If ``original_id`` is set, it is a revisit of that page with no payload."""

    page_id: int | None
    url: str | None
    digest: str
    payload: bytes | None
    original_id: int | None = None
    original_url: str | None = None


class Record(NamedTuple):
    """A parsed record. A revisit has no payload and references the record that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    captured_at: str | None
    refers_to_record: str | None
    payload: bytes | None


RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "refers_to_record string, payload binary"
)


def format_warc_date(timestamp: datetime) -> str:
    """Format a timestamp as a WARC date (ISO 8601, UTC)."""
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def serialize(capture: Capture, date: str) -> bytes:
    """Serialize a capture as a complete WARC record.

    The record id is derived from the page id and payload digest, so it is stable across retries.
    """
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _record_id(capture.page_id, capture.digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
    }
    if capture.original_id is None:
        block = _HTTP_HEADER_TEMPLATE % len(capture.payload) + capture.payload
        fields["Content-Type"] = "application/http; msgtype=response"
    else:
        block = b""
        fields |= {
            "WARC-Type": REVISIT,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(capture.original_id, capture.digest),
            "WARC-Refers-To-Target-URI": _target_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
        }
    fields["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse(stream: BinaryIO) -> Iterator[Record]:
    """Parse an uncompressed stream. Raises ``ValueError`` on a malformed or truncated record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        fields = _read_fields(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut off")
        record_type = fields["warc-type"]
        url = fields.get("warc-target-uri")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(_BLANK_LINE)[2]
        yield Record(
            fields["warc-record-id"],
            record_type,
            int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
            None if url == _PLACEHOLDER_URL else url,
            fields.get("warc-date"),
            fields.get("warc-refers-to"),
            None if record_type == REVISIT else block,
        )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
    )
