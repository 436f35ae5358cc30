"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed record. A revisit has no payload, but reports the original's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_info_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: spyhop\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, payload_digest: str, date: str, original: Page | None
) -> bytes:
    """Build a response record or, if ``original`` is given, a revisit of that page's response."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(*page, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_header = http_header % len(payload) + _BLANK_LINE
    if not original:
        return _serialize_record(headers, http_header + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original, payload_digest, date),
        "WARC-Refers-To-Target-URI": _format_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers, http_header)


def parse_record(member: bytes | memoryview) -> Record:
    """Parse a record from :func:`build_page_record`. Raises ``ValueError`` if it is corrupt."""
    try:
        warc_header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
            _BLANK_LINE
        )
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member: {error}") from error
    headers = _fields(warc_header)
    if (
        not warc_header.startswith(b"WARC/")
        or body[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    is_revisit = headers["warc-type"] == REVISIT
    expected_digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if not is_revisit and digest(payload) != expected_digest:
        raise ValueError("the payload does not have its stated digest")
    url = headers["warc-target-uri"]
    return Record(
        page_id=_number(headers.get("page-id")),
        url=None if url == _PLACEHOLDER_URL else url,
        record_type=headers["warc-type"],
        refers_to=_number(headers.get("refers-to-page-id")),
        payload_bytes=(
            int(_fields(http_header)["content-length"]) if is_revisit else len(payload)
        ),
        payload_digest=expected_digest,
        payload=None if is_revisit else payload,
    )


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(
        [_VERSION, *lines, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(warc_header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in lines}


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _number(field: str | None) -> int | None:
    return None if field is None else int(field)
