"""Stream WARC 1.1 records (ISO 28500) to and from a file, one payload chunk at a time."""

import hashlib
import sys
import zlib
from collections.abc import Iterator
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

Chunk = dict[str, Any]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:x-unknown"
_PAGE_ID_FIELD = "Page-ID"
_DIGEST_PREFIX = "sha256:"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 16 << 20


class RecordWriter:
    """Writes each record as a separate gzip member, so readers can seek to any record."""

    def __init__(self, file: BinaryIO, date: str, compression_level: int):
        self._file = file
        self._date = date
        self._level = compression_level
        self._member = None
        self._digest, self._n_bytes = hashlib.sha256(), 0
        self._expected: tuple[str, int] | None = None
        self.n_records = 0

    def write(self, chunk: Chunk) -> None:
        """Write the next chunk. A record's chunks must be contiguous and in order."""
        chunk_key = (chunk["record_id"], chunk["chunk_number"])
        if chunk_key != (self._expected or (chunk["record_id"], 0)):
            raise ValueError(f"chunk {chunk_key} is out of order")
        if self._expected is None:
            self._member = zlib.compressobj(self._level, wbits=_GZIP_WBITS)
            self._file.write(self._member.compress(self._head(chunk)))
            self._digest, self._n_bytes = hashlib.sha256(), 0
        self._check(chunk)
        self._file.write(self._member.compress(chunk["data"]))
        self._expected = (chunk["record_id"], chunk["chunk_number"] + 1)
        if chunk["is_last"]:
            self._file.write(
                self._member.compress(_END_OF_RECORD) + self._member.flush()
            )
            self._expected = None
            self.n_records += 1

    def finish(self) -> None:
        """Raise ``ValueError`` if the last record is incomplete."""
        if self._expected:
            raise ValueError(f"chunk {self._expected} is missing")

    def _check(self, chunk: Chunk) -> None:
        """Validate the running digest and, on the last chunk, the header's length and digest."""
        self._digest.update(chunk["data"])
        self._n_bytes += len(chunk["data"])
        expected_digests = {chunk.get("running_digest")}
        if chunk["is_last"] and chunk["record_type"] == RESPONSE:
            expected_digests.add(chunk["payload_digest"])
        has_length_mismatch = (
            chunk["is_last"] and self._n_bytes != chunk["payload_bytes"]
        )
        if has_length_mismatch or expected_digests - {None, self._digest.hexdigest()}:
            raise ValueError(f"the chunks of record {chunk['record_id']} are damaged")

    def _head(self, chunk: Chunk) -> bytes:
        is_revisit = chunk["record_type"] == REVISIT
        # A line break here would end the header early, and the rest would be read as payload.
        media_type = chunk["media_type"] and " ".join(chunk["media_type"].split())
        http_header = _encode_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": media_type,
                "Content-Length": None if is_revisit else chunk["payload_bytes"],
            },
        )
        url = chunk["url"]
        digest = chunk["payload_digest"]
        fields = {
            "WARC-Type": chunk["record_type"],
            "WARC-Record-ID": chunk["record_id"],
            "WARC-Date": self._date,
            "WARC-Target-URI": quote(url, safe=punctuation) if url else _UNKNOWN_URL,
            "WARC-Payload-Digest": digest and _DIGEST_PREFIX + digest,
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": chunk["refers_to"],
            _PAGE_ID_FIELD: chunk["page_id"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http_header) + chunk["payload_bytes"],
        }
        return _encode_header("WARC/1.1", fields) + http_header


def stream_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed WARC stream.

    An empty payload yields one empty chunk. The payload of an HTTP record excludes the HTTP header.
    ``running_digest`` is the SHA-256 of the payload up to and including the current chunk.
    """
    while line := file.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with the WARC version")
        yield from read_payload_chunks(file, _read_record_head(file), chunk_bytes)


def read_payload_chunks(
    file: BinaryIO, record: Chunk, chunk_bytes: int
) -> Iterator[Chunk]:
    """Yield the next ``payload_bytes`` of a stream as chunks that include ``record``'s fields."""
    digest = hashlib.sha256()
    n_bytes = record["payload_bytes"]
    for chunk_number, offset in enumerate(range(0, max(n_bytes, 1), chunk_bytes)):
        bytes_to_read = min(chunk_bytes, n_bytes - offset)
        if len(data := file.read(bytes_to_read)) < bytes_to_read:
            raise ValueError(f"record {record['record_id']} is cut off")
        digest.update(data)
        yield record | {
            "chunk_number": chunk_number,
            "is_last": offset + bytes_to_read == n_bytes,
            "data": data,
            "running_digest": digest.hexdigest(),
        }


def _encode_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_record_head(file: BinaryIO) -> Chunk:
    fields, _ = _read_fields(file)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    block_bytes = int(fields["content-length"])
    payload_fields, http_header_bytes = fields, 0
    if fields.get("content-type", "").startswith("application/http"):
        payload_fields, http_header_bytes = _read_fields(file, block_bytes)
    page_id = fields.get(_PAGE_ID_FIELD.lower())
    url = fields.get("warc-target-uri")
    _, _, digest = fields.get("warc-payload-digest", "").partition(_DIGEST_PREFIX)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": None if url == _UNKNOWN_URL else url,
        "media_type": payload_fields.get("content-type"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": block_bytes - http_header_bytes,
        "payload_digest": digest or None,
    }


def _read_fields(
    file: BinaryIO, block_bytes: int = sys.maxsize
) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line or the end of the block.

    Returns the fields keyed by lowercase name, and the number of bytes read.
    """
    fields, bytes_read = {}, 0
    while line := file.readline(min(block_bytes, _MAX_HEADER_BYTES + 1) - bytes_read):
        bytes_read += len(line)
        if bytes_read > _MAX_HEADER_BYTES:
            raise ValueError(f"a header is longer than {_MAX_HEADER_BYTES} bytes")
        if not line.strip():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read
