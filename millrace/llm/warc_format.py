"""Streaming WARC 1.1 reader and writer. Both hold at most one chunk of a record in memory."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from gzip import BadGzipFile
from typing import BinaryIO
from urllib.parse import quote

WARC_VERSION = b"WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps chunk columns to WARC header fields. `WARC-Page-ID` is an extension field, which the spec allows.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "declared_digest": "WARC-Payload-Digest",
    "page_id": "WARC-Page-ID",
}

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 16 << 10
_VISIBLE_ASCII = bytes(range(0x21, 0x7F)).decode()


def write_records(chunks: Iterable[dict], sink: BinaryIO, level: int) -> int:
    """Write each record as a separate gzip member and return the record count. Chunks must arrive in order."""
    record_count, expected_chunk_no = 0, 0
    for chunk in chunks:
        if chunk["chunk_no"] != expected_chunk_no:
            raise ValueError(
                f"Record {chunk['record_id']} has chunk {chunk['chunk_no']} in place of {expected_chunk_no}."
            )
        if expected_chunk_no == 0:
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            sink.write(compressor.compress(_format_headers(chunk)))
        sink.write(compressor.compress(chunk["data"]))
        expected_chunk_no += 1
        if chunk["is_last"]:
            sink.write(compressor.compress(_RECORD_END) + compressor.flush())
            record_count = record_count + 1
            expected_chunk_no = 0
    if expected_chunk_no:
        raise ValueError("The last record is incomplete.")
    return record_count


def _format_headers(chunk: dict) -> bytes:
    """Serialize the WARC and HTTP headers. WARC values are percent-encoded to prevent CRLF header injection."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {chunk['content_type']}\r\nContent-Length: {chunk['payload_bytes']}"
    is_revisit = chunk["record_type"] == "revisit"
    fields = {
        name: quote(chunk[column], _VISIBLE_ASCII)
        for column, name in HEADER_FIELDS.items()
        if chunk[column]
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(http_header.encode() + _RECORD_END) + (
        0 if is_revisit else chunk["payload_bytes"]
    )
    warc_header = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return (
        WARC_VERSION
        + warc_header.encode()
        + _RECORD_END
        + http_header.encode()
        + _RECORD_END
    )


class GzipMemberReader(io.RawIOBase):
    """Decompress a multi-member gzip stream. Corrupt data raises an error; later reads resume at the next member."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stored = stream
        self._waiting = b""
        self._member = None

    def readable(self) -> bool:
        """Return True; the stream is always readable."""
        return True

    def readinto(self, buffer: memoryview) -> int:
        """Decompress bytes from a single member into `buffer` and return the number of bytes written."""
        while self._member or self._find_member():
            member = self._member
            compressed = self._waiting or self._stored.read(_READ_BYTES)
            self._member, self._waiting = None, compressed[1:]
            decompressed = member.decompress(compressed, len(buffer))
            if not (compressed or decompressed or member.eof):
                raise EOFError("the archive is cut off")
            self._member, self._waiting = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0

    def _find_member(self) -> bool:
        skipped_nonzero = False
        while (start := self._waiting.find(GZIP_MAGIC)) < 0 and (
            block := self._stored.read(_READ_BYTES)
        ):
            skipped_nonzero |= any(self._waiting[: -len(GZIP_MAGIC)])
            self._waiting = self._waiting[-len(GZIP_MAGIC) :] + block
        start = len(self._waiting) if start < 0 else start
        skipped, self._waiting = self._waiting[:start], self._waiting[start:]
        if skipped_nonzero or any(skipped):
            raise ValueError("no gzip member starts here")
        self._member = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if self._waiting else None
        )
        return bool(self._member)


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the payloads of a decompressed archive in chunks. An empty payload yields one empty chunk.

    A corrupt section yields one row with `problem` set and no data, and reading resumes at the next record.
    """
    record_no, is_resyncing = 0, False
    while True:
        try:
            if not (line := source.readline(_MAX_HEADER_BYTES)):
                return
            if line.startswith(b"WARC/"):
                is_resyncing = False
                yield from _read_record(source, record_no, chunk_bytes)
                record_no += 1
            elif not line.isspace():
                raise ValueError("no record starts here")
        except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
            if not is_resyncing:
                yield {"record_no": record_no, "is_last": True, "problem": str(error)}
                record_no, is_resyncing = record_no + 1, True


def _read_record(source: BinaryIO, record_no: int, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _read_header_fields(source, _MAX_HEADER_BYTES)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("the record has no length")
    remaining = int(fields["content-length"])
    content_type = fields.get("content-type", "")
    if content_type.startswith("application/http"):
        http_fields, header_bytes = _read_header_fields(
            source, min(remaining, _MAX_HEADER_BYTES)
        )
        remaining = remaining - header_bytes
        content_type = http_fields.get("content-type")
    record = {
        column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()
    }
    record |= {
        "record_no": record_no,
        "content_type": content_type,
        "payload_bytes": remaining,
    }

    algorithm, _, declared_digest = (
        (record["declared_digest"] or "").lower().partition(":")
    )
    should_verify = (
        algorithm in ("md5", "sha1", "sha256") and record["record_type"] != "revisit"
    )
    hashers = {
        name: hashlib.new(name)
        for name in ("sha256", algorithm if should_verify else "sha256")
    }
    for chunk_no in range(max(1, -(-remaining // chunk_bytes))):
        data = source.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise EOFError("the record is cut off")
        remaining -= len(data)
        for hasher in hashers.values():
            hasher.update(data)
        is_mismatch = (
            should_verify
            and not remaining
            and not _digest_matches(declared_digest, hashers[algorithm].digest())
        )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "data": data,
            "running_digest": hashers["sha256"].hexdigest(),
            "problem": "the payload differs from its digest" if is_mismatch else None,
        }


def _read_header_fields(source: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or `max_bytes`. Return the fields by lowercase name and the bytes read."""
    fields, bytes_read = {}, 0
    while line := source.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if bytes_read >= _MAX_HEADER_BYTES:
            raise ValueError("the header is too long")
        if line.isspace():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read


def _digest_matches(declared: str, digest: bytes) -> bool:
    return declared == digest.hex() or declared.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
