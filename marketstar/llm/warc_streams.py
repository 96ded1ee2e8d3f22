"""Streaming WARC record I/O within a task, holding at most one payload chunk at a time."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

END_OF_RECORD = b"\r\n\r\n"

_MAX_HEADER_BYTES = 64 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BYTES_PER_BATCH = 4 << 20


class Chunk(NamedTuple):
    """A row of the chunk table."""

    record_id: str | None
    chunk_no: int
    warc_head: str
    http_head: bytes
    data: bytes
    is_last: bool = True
    bytes_so_far: int = 0
    sha1_so_far: str | None = None
    fault: str | None = None


class DamagedRecordError(ValueError):
    """Raised when a record is truncated or inconsistent with its header."""


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style URI, in which special characters are not escaped."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@")
    )


def get_header_field(header: str, name: str) -> str | None:
    match = re.search(rf"\n{name}:[ \t]*([^\r\n]*)", header, re.IGNORECASE)
    return match and match[1].rstrip()


def write_record(
    out: BinaryIO, first_chunk: Chunk, remaining_chunks: Iterable[Chunk]
) -> None:
    """Write one record as a gzip member, validating its declared length and digest."""
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    digest = hashlib.sha1(first_chunk.data)
    out.write(
        compressor.compress(
            first_chunk.warc_head.encode() + first_chunk.http_head + first_chunk.data
        )
    )
    size = len(first_chunk.http_head) + len(first_chunk.data)
    for chunk_no, chunk in enumerate(remaining_chunks, 1):
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            raise DamagedRecordError(
                f"Chunk {chunk.chunk_no} of {chunk.record_id} is out of turn"
            )
        digest.update(chunk.data)
        size += len(chunk.data)
        out.write(compressor.compress(chunk.data))
    if str(size) != get_header_field(first_chunk.warc_head, "Content-Length"):
        raise DamagedRecordError(
            f"The chunks of {first_chunk.record_id} don't have its declared length"
        )
    if _has_digest_mismatch(first_chunk.warc_head, digest.digest()):
        raise DamagedRecordError(
            f"The chunks of {first_chunk.record_id} don't have its declared digest"
        )
    out.write(compressor.compress(END_OF_RECORD) + compressor.flush())


@contextmanager
def opened(location: str) -> Iterator[BinaryIO]:
    """Open an archive for reading, decompressing it if it is gzipped."""
    file_system, path = resolve_file_system(location)
    with file_system.open_input_stream(path, compression=None) as file:
        yield _open_decompressed(file)


def read_byte_ranges(
    location: str, byte_ranges: Iterable[tuple[int, int]]
) -> Iterator[BinaryIO]:
    """Yield streams over an archive's (offset, length) ranges, merging adjacent ranges."""
    file_system, path = resolve_file_system(location)
    with file_system.open_input_file(path) as file:
        start = end = 0
        for offset, length in byte_ranges:
            if offset != end:
                yield _open_decompressed(file.get_stream(start, end - start))
                start = offset
            end = offset + length
            if end > file.size():
                raise DamagedRecordError(f"{location} ends before byte {end}")
        yield _open_decompressed(file.get_stream(start, end - start))


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield every record's chunks. On unreadable data, stop after a final chunk with `fault` set."""
    chunk = None
    try:
        while header := _read_warc_header(stream):
            chunk = Chunk(
                get_header_field(header, "WARC-Record-ID"),
                -1,
                header,
                b"",
                b"",
                is_last=False,
            )
            for chunk in _read_record_chunks(
                stream, chunk.record_id, header, chunk_bytes
            ):
                yield chunk
    except (DamagedRecordError, EOFError, gzip.BadGzipFile, zlib.error):
        if chunk is None or chunk.is_last:
            yield Chunk(None, 0, "", b"", b"", fault="unreadable")
        else:
            yield chunk._replace(
                chunk_no=chunk.chunk_no + 1, data=b"", is_last=True, fault="cut"
            )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of bounded byte size."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 for value in row
        )
        if size >= _BYTES_PER_BATCH:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema)


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    raw = io.BufferedReader(file, 1 << 20)
    return gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw


def _read_warc_header(stream: BinaryIO) -> str:
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return ""
    if not line.startswith(b"WARC/"):
        raise DamagedRecordError("No record starts here")
    return (line + _read_to_empty_line(stream, _MAX_HEADER_BYTES)).decode(
        errors="replace"
    )


def _read_to_empty_line(stream: BinaryIO, max_bytes: int) -> bytes:
    lines = bytearray()
    while line := stream.readline(max_bytes - len(lines)):
        lines += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(lines)


def _read_record_chunks(
    stream: BinaryIO, record_id: str | None, header: str, chunk_bytes: int
) -> Iterator[Chunk]:
    length = get_header_field(header, "Content-Length") or ""
    if not length.isdecimal():
        raise DamagedRecordError("The record has no length")
    is_http = (
        (get_header_field(header, "Content-Type") or "")
        .lower()
        .startswith("application/http")
    )
    http_header = (
        _read_to_empty_line(stream, min(int(length), _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    payload_size = int(length) - len(http_header)
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise DamagedRecordError("The payload breaks off")
        digest.update(data)
        is_last = end == payload_size
        fault = (
            "wrong_digest"
            if is_last and _has_digest_mismatch(header, digest.digest())
            else None
        )
        yield Chunk(
            record_id,
            chunk_no,
            header,
            http_header,
            data,
            is_last,
            end,
            digest.hexdigest(),
            fault,
        )


def _has_digest_mismatch(header: str, sha1: bytes) -> bool:
    """Check for a SHA-1 mismatch, skipping revisit records, whose digest is of an omitted payload."""
    algorithm, _, declared = (
        (get_header_field(header, "WARC-Payload-Digest") or "").upper().partition(":")
    )
    if algorithm != "SHA1" or get_header_field(header, "WARC-Type") == "revisit":
        return False
    return declared not in (base64.b32encode(sha1).decode(), sha1.hex().upper())
