"""Serialize and parse WARC 1.1 (ISO 28500) HTTP response and revisit records."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps column names to WARC header fields. WARC-Capture-ID is an extension field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "capture_id": "WARC-Capture-ID",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_captured_at": "WARC-Refers-To-Date",
}
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")


def encode_record(record: Mapping, level: int) -> bytes:
    """Serialize a record as one gzip member. Spaces and control characters in header values are percent-encoded."""
    block = record["http_head"] + (record["payload"] or b"")
    fields = {
        field: record[column]
        for column, field in _HEADER_FIELDS.items()
        if record[column] is not None
    }
    fields["WARC-Payload-Digest"] = f"sha256:{record['payload_digest']}"
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (
        f"{field}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for field, value in fields.items()
    )
    return zlib.compress(
        f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n",
        level,
        wbits=31,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and name:
            fields[name] = (fields[name] + line).strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def decode_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, skipping other record types.

    A response's digest is computed from its payload. Raises ValueError if the stream is truncated or corrupt.
    """
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _read_fields(stream)
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no record header at {version[:40]!r}")
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELDS.items()
        }
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"record {record['record_id']} is cut off")
        if record["record_type"] not in (RESPONSE, REVISIT):
            continue
        head_end = (
            _BLANK_LINE.search(block).end()
            if fields.get("content-type", "").startswith("application/http")
            else 0
        )
        algorithm, _, expected = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        digest = expected if algorithm == "sha256" and len(expected) == 64 else None
        payload = None
        if record["record_type"] == RESPONSE:
            payload = block[head_end:]
            if digest not in (None, actual := hashlib.sha256(payload).hexdigest()):
                raise ValueError(
                    f"the payload of record {record['record_id']} does not match its digest"
                )
            digest = actual
        capture_id = int(record["capture_id"]) if record["capture_id"] else None
        yield record | dict(
            capture_id=capture_id,
            http_head=block[:head_end],
            payload=payload,
            payload_digest=digest,
        )
