"""Serialize and parse WARC 1.1 records, with one gzip member per record for random access."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Capture:
    """Metadata that identifies a page's WARC record."""

    record_id: str
    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded as printable ASCII to prevent header injection."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def build_warcinfo_record(record_id: str, file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: panelcast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit of ``original`` with the HTTP header but no payload."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    if original is None:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def read_pages(archive: BinaryIO) -> Iterator[dict]:
    """Yield a file's response and revisit records, raising on a truncated or corrupt record."""
    for offset, record in _iter_gzip_members(archive):
        fields, body = _split_header(record)
        block = body[: int(fields["content-length"])]
        if _digest(block) != fields["warc-block-digest"]:
            raise ValueError(f"the record at byte {offset} does not match its digest")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_fields, payload = _split_header(block)
        is_response = fields["warc-type"] == "response"
        digest = fields["warc-payload-digest"]
        if is_response and _digest(payload) != digest:
            raise ValueError(f"the payload at byte {offset} does not match its digest")
        yield {
            "page_id": _number(fields.get("warc-page-id")),
            "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": _number(fields.get("warc-refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_bytes": (
                len(payload) if is_response else int(http_fields["content-length"])
            ),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "payload": payload if is_response else None,
            "offset": offset,
        }


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    block_fields = {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    return zlib.compress(
        _encode_header(_VERSION, fields | block_fields) + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each gzip member."""
    position, buffer = 0, b""
    while buffer := buffer or archive.read(_READ_BYTES):
        start = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(_READ_BYTES)):
                raise ValueError(f"the record at byte {start} is cut off")
            chunks.append(decompressor.decompress(buffer))
            position += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield start, b"".join(chunks)


def _encode_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
