"""Serialization and parsing of individual WARC records (ISO 28500:2017)."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Keep chunks small, because zlib copies any bytes that follow the end of a gzip member into unused_data.
CHUNK_BYTES = 1 << 14

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.M)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render_record(
    capture: dict, url: str, payload: bytes, original: dict | None
) -> bytes:
    """Serialize a response record, or a revisit record with only the HTTP headers if ``original`` is given.

    ``original`` is the capture that stores the same payload. A capture has a ``page_id``, a ``date`` and a 16-byte
    ``record_id``.
    """
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_urn(capture),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": quote(
            url, safe=string.punctuation.replace("<", "").replace(">", "")
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _format_record_urn(original),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return _BLANK_LINE.join([header.encode(), block, b""])


def parse_archive(content: memoryview) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive, each with its byte ``offset`` and ``length`` in the file."""
    if bytes(content[:2]) != GZIP_MAGIC:
        yield from _parse_records(bytes(content))
        return
    end = 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(GZIP_WBITS)
        decompressed_chunks = []
        while not decompressor.eof:
            if end == len(content):
                raise ValueError(f"The gzip member at byte {start} is cut off.")
            chunk = content[end : end + CHUNK_BYTES]
            decompressed_chunks.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        for record in _parse_records(b"".join(decompressed_chunks)):
            yield record | {"offset": start, "length": end - start}


def _format_record_urn(capture: dict) -> str:
    return f"<{uuid.UUID(bytes=capture['record_id'], version=5).urn}>"


def _format_warc_date(capture: dict) -> str:
    """Return the capture date, omitting a zero fraction because older readers only support whole seconds."""
    return capture["date"].replace(".000000", "")


def _parse_records(data: bytes) -> Iterator[dict]:
    """Parse records delimited by their Content-Length, so a payload may safely contain WARC-like content."""
    start = 0
    while start < len(data):
        body_start = data.find(_BLANK_LINE, start) + len(_BLANK_LINE)
        fields = _fields(data[start:body_start])
        content_length = _parse_int(fields.get("content-length"))
        has_valid_header = (
            data.startswith(b"WARC/", start)
            and content_length is not None
            and content_length >= 0
        )
        if not (
            has_valid_header
            and data.startswith(_BLANK_LINE, body_start + content_length)
        ):
            raise ValueError(
                "A record lacks its head, or does not end where its length says."
            )
        end = body_start + content_length + len(_BLANK_LINE)
        yield {
            "offset": start,
            "length": end - start,
            **_extract_record_fields(
                fields, data[body_start : body_start + content_length]
            ),
        }
        start = end


def _extract_record_fields(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_fields(http_header).get("content-length"))
        digest = declared_digest or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri", "").strip("<>") or None,
        "date": fields.get("warc-date"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "intact": (
            digest == declared_digest
            if algorithm == "SHA1" and payload is not None
            else None
        ),
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding indented continuation lines."""
    return {
        name.lower(): " ".join(value.split())
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace")
        )
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
