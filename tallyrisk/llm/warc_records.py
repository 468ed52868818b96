"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP, _LEVEL = 31, 3
_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    """A page to archive. For a revisit, `refers_to` and `refers_to_url` identify the original page."""

    page_id: int | None
    url: str | None
    payload: bytes
    payload_digest: str
    refers_to: int | None
    refers_to_url: str | None


class Record(NamedTuple):
    """A parsed WARC record. `payload` is None for a revisit."""

    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


def format_warcinfo(file_name: str, date: str) -> bytes:
    """Serialise the warcinfo record that starts an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tallyrisk\r\nformat: WARC File Format 1.1\r\n"
    )


def format_page(page: Page, date: str) -> bytes:
    """Serialise a page as a response or revisit record."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": RESPONSE if page.refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(page.page_id, page.url, page.payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if page.refers_to is None:
        return _build_gzip_member(headers, http_header + page.payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(
            page.refers_to, page.refers_to_url, page.payload_digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(page.refers_to_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page.refers_to,
    }
    return _build_gzip_member(headers | revisit_headers, http_header)


def parse_record(member: bytes | memoryview) -> Record:
    """Parse one response or revisit record. Raises an error if the record is corrupt."""
    raw_header, _, body = zlib.decompress(member, _GZIP).partition(_BLANK_LINE)
    version, *lines = raw_header.decode().split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    record_type = headers["warc-type"]
    original_id = headers.get("refers-to-page-id")
    return Record(
        record_type=record_type,
        refers_to=None if original_id is None else int(original_id),
        payload_digest=headers["warc-payload-digest"].partition(":")[2],
        payload=(
            None if record_type == REVISIT else body[:length].partition(_BLANK_LINE)[2]
        ),
    )


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(raw_header + _BLANK_LINE + block + _BLANK_LINE, _LEVEL, _GZIP)


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to prevent header injection."""
    return quote(url or "about:blank", safe=string.punctuation)
