"""The bytes of single WARC 1.1 records (ISO 28500), as the tasks of ``warc`` write and read them."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_INFO = b"software: jobwharf\r\nformat: WARC File Format 1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_sha1_digest(label: str | None) -> bytes | None:
    """The SHA-1 in a digest field, in base 32 or hexadecimal; None for any other algorithm."""
    algorithm, _, value = (label or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(value)
        if len(value) == 40
        else base64.b32decode(value, casefold=True)
    )


def _record_id(*identity: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, identity))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _capture_id(capture: Mapping, repeat: int = 0) -> str:
    return _record_id(
        _target_uri(capture["url"]),
        capture["date"],
        capture["page_id"],
        capture["digest"],
        repeat,
    )


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A record as a gzip member of its own, with no time or name in the gzip header. Null fields are left out."""
    fields = {
        **fields,
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join((head.encode(), _BLANK_LINE, block, _BLANK_LINE)), wbits=_GZIP_WBITS
    )


def encode_warcinfo_record(file_name: str, first_capture: Mapping) -> bytes:
    """The record that opens a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, _capture_id(first_capture)),
        "WARC-Date": first_capture["date"],
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(fields, _ARCHIVE_INFO)


def encode_capture_record(
    capture: Mapping, payload: bytes, original: Mapping | None, repeat: int
) -> bytes:
    """A response, or a revisit of ``original``. Both captures have ``url``, ``date``, ``page_id`` and ``digest``.

    ``repeat`` counts the identical captures before this one, which gives each its own record id.
    """
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _capture_id(capture, repeat),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": _format_sha1_digest(bytes.fromhex(capture["digest"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    if not original:
        return _encode_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    referral = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _capture_id(original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return _encode_record(fields | referral, _HTTP_HEADER_TEMPLATE % len(payload))


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an uncompressed stream, one at a time. A cut or altered record raises ``ValueError``."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = _parse_optional_int(fields.get("content-length"))
        block = stream.read(length or 0)
        stated = _parse_sha1_digest(fields.get("warc-block-digest"))
        if len(block) != length or (stated and stated != hashlib.sha1(block).digest()):
            raise ValueError(
                f"record {fields.get('warc-record-id')} is cut short or does not match its digest"
            )
        yield _describe(fields, block)


def _describe(fields: Mapping[str, str], block: bytes) -> dict:
    """A revisit states the size and digest of its payload. For any other record they are measured."""
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_optional_int(fields.get("payload-length"))
        digest = _parse_sha1_digest(fields.get("warc-payload-digest"))
    else:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        size = len(payload)
        digest = hashlib.sha1(payload).digest()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_optional_int(fields.get("page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest and digest.hex(),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
