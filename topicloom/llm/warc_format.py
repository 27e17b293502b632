"""Serialize and parse Web ARChive (WARC) 1.1 records (ISO 28500)."""

import base64
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple

RESPONSE, REVISIT = "response", "revisit"
# Extension fields, as allowed by the spec: the ids of a record's page and the page it revisits.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FALLBACK_URL = "about:blank"
# Percent-encode whitespace and control characters, which would break a header line.
_URL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block

    def summary(self) -> dict[str, Any]:
        """Return ``page_id, url, date, record_type, refers_to``, with None for missing fields."""
        page_id, refers_to = map(
            self.fields.get, (PAGE_ID.lower(), REFERS_TO_PAGE_ID.lower())
        )
        url = self.fields.get("warc-target-uri")
        return {
            "page_id": page_id and int(page_id),
            "url": None if url == _FALLBACK_URL else url,
            "date": self.fields.get("warc-date"),
            "record_type": self.fields.get("warc-type"),
            "refers_to": refers_to and int(refers_to),
        }


def serialize_page_record(page: Mapping[str, Any]) -> bytes:
    """Serialize a record from ``page_id, url, date, payload`` and the hex SHA-1 payload ``digest``.

    If ``original`` holds another page's id, URL and date, the result is a revisit record that
    refers to that page and omits the payload.
    """
    original = page["original"]
    payload = page["payload"]
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += f"Content-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ValueError on malformed or truncated ones."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, not {line[:40]!r}")
        fields = {}
        while field := stream.readline().strip():
            name, _, value = field.partition(b":")
            fields[name.decode().lower()] = value.strip().decode(errors="replace")
        block = stream.read(int(fields.get("content-length", 0)))
        if str(len(block)) != fields.get("content-length"):
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)


def gzip_member(content: bytes, level: int) -> bytes:
    """Compress ``content`` as a standalone gzip member to allow random access within a file."""
    return zlib.compress(content, level, _GZIP_WBITS)


def gunzip_member(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_WBITS)


def _target_uri(page: Mapping[str, Any]) -> str:
    return (page["url"] or _FALLBACK_URL).translate(_URL_ESCAPES)


def _record_id(page: Mapping[str, Any], digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {page['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
