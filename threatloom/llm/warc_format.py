"""Read and write WARC 1.1 records (ISO 28500) on byte streams, one chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps the chunk table's record metadata columns to WARC header field names.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "page_id": "Page-ID",
}

_MAX_HEADER_BYTES = 16 << 20
_ESCAPES = {code_point: quote(chr(code_point)) for code_point in (*range(0x21), 0x7F)}
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class WarcError(ValueError):
    """Raised when an archive or chunk table contains malformed or incomplete records."""


class RecordWriter:
    """Write chunks to a stream as one gzip member per record. Chunks must arrive in order."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream, self._level = stream, level
        self._expected = None

    @property
    def between_records(self) -> bool:
        return self._expected is None

    def write(self, chunk: Mapping) -> None:
        record_id = chunk["record_id"]
        chunk_no = chunk["chunk_no"]
        if (record_id, chunk_no) != (self._expected or (record_id, 0)):
            raise WarcError(f"chunk {chunk_no} of {record_id} is out of order")
        if chunk_no == 0:
            self._member = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
            self._missing = chunk["payload_bytes"]
            self._stream.write(self._member.compress(_build_headers(chunk)))
        self._stream.write(self._member.compress(chunk["data"]))
        self._missing -= len(chunk["data"])
        self._expected = (record_id, chunk_no + 1)
        if chunk["is_last"]:
            if self._missing:
                raise WarcError(
                    f"the chunks of {record_id} do not add up to its length"
                )
            self._stream.write(
                self._member.compress(b"\r\n\r\n") + self._member.flush()
            )
            self._expected = None


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of every record in an uncompressed stream, at least one per record."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {line[:40]!r}")
        fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("a record has no length")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining -= _read_header_fields(stream, min(remaining, _MAX_HEADER_BYTES))[
                1
            ]

        record = {
            column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
        }
        record |= {
            "payload_bytes": remaining,
            "page_id": record["page_id"] and int(record["page_id"]),
        }
        hasher = hashlib.sha1()
        for chunk_no in range(max(-(-remaining // chunk_bytes), 1)):
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise WarcError(f"{record['record_id']} is cut off")
            remaining -= len(data)
            hasher.update(data)
            digest = _format_digest(hasher.digest())
            yield record | {
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
                "digest": digest,
            }


def _format_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def _build_headers(chunk: Mapping) -> bytes:
    """Serialize the WARC and HTTP headers that precede a payload."""
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        name: str(chunk[column]).translate(_ESCAPES)
        for column, name in HEADER_FIELDS.items()
        if chunk[column] is not None
    }
    if chunk["record_type"] == REVISIT:
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(http_header) + chunk["payload_bytes"]
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header_lines}\r\n{http_header}".encode()


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next empty line; return them by lowercase name, and bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        if line[0] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            raw_name, _, value = line.partition(b":")
            name = raw_name.strip().decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return fields, bytes_read
