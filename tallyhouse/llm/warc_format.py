"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import re
import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31


class CorruptArchiveError(OSError):
    """Raised when an archive is truncated or its contents do not match their digests."""


class Capture(NamedTuple):
    """The identity of an archived page. ``repeat`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return f"<{uuid5(NAMESPACE_URL, ascii(tuple(self))).urn}>"

    @property
    def target_uri(self) -> str:
        return _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), self.url or _NO_URL
        )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, file_name + date).urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture, date: str
) -> bytes:
    """Build a response record if ``page`` equals ``original``, else a revisit with no payload."""
    headers = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target_uri,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page.page_id,
    }
    http_headers = b"HTTP/1.1 200 OK\r\n" + _serialize_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    if page == original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, omitting the timestamp so the output is deterministic."""
    return zlib.compress(record, level, _GZIP_WBITS)


def parse_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the page records from a decompressed stream, verifying every digest."""
    while version := stream.readline():
        if version != _VERSION:
            raise CorruptArchiveError(f"expected a record, found {version[:40]!r}")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(4) != _BLANK_LINE or _format_digest(block) != headers.get(
            "WARC-Block-Digest"
        ):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is damaged"
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _format_digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"the payload of {headers['WARC-Record-ID']} is damaged"
        )
    content_length = _parse_headers(iter(http_headers.split(b"\r\n")[1:]))[
        "Content-Length"
    ]

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("Page-ID"),
        "url": (
            None
            if headers["WARC-Target-URI"] == _NO_URL
            else headers["WARC-Target-URI"]
        ),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": len(payload) if is_response else int(content_length),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def _serialize_record(headers: dict, block: bytes) -> bytes:
    block_headers = {
        "WARC-Block-Digest": _format_digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        (_VERSION, _serialize_headers(headers | block_headers), block, _BLANK_LINE)
    )


def _serialize_headers(headers: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return "".join(lines).encode() + b"\r\n"


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().partition(": ")[::2] for line in lines)


def _format_digest(data: bytes) -> str:
    return f"sha256:{sha256(data).hexdigest()}"
