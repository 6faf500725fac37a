"""Encode and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 16
MAX_HEADER_BYTES = 1 << 24

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. ``headers`` keys are lowercase, and ``problem`` holds the error for a corrupt record."""

    offset: int
    headers: dict[str, str]
    http_headers: bytes | None = None
    payload: bytes | None = None
    problem: str | None = None


class _MalformedRecordError(Exception):
    pass


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block length and digest and omitting headers set to None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _RECORD_END,
        wbits=_GZIP_WBITS,
    )


def read_records(file: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Record]:
    """Stream records in a single pass, holding one record and one compressed chunk in memory at a time.

    A byte range that cannot be decompressed yields one record with ``problem`` set, and reading resumes at the next
    gzip member. The file only needs to be seekable in that case.
    """
    pending, is_resyncing = b"", False
    while pending := pending or file.read(chunk_bytes):
        offset = file.tell() - len(pending)
        member = _GzipMemberReader(file, pending, chunk_bytes)
        try:
            record = _parse_record(offset, io.BufferedReader(member))
        except (zlib.error, EOFError):
            if not is_resyncing:
                yield Record(offset, {}, problem="broken gzip member")
            pending, is_resyncing = (
                _seek_next_member(file, offset + 1, chunk_bytes),
                True,
            )
        else:
            yield record
            pending, is_resyncing = member.inflater.unused_data, False


class _GzipMemberReader(io.RawIOBase):
    """A readable stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, pending: bytes, chunk_bytes: int):
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self._file = file
        self._pending = pending
        self._chunk_bytes = chunk_bytes

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.inflater.eof:
            compressed = self._pending or self._file.read(self._chunk_bytes)
            decompressed = self.inflater.decompress(compressed, len(buffer))
            self._pending = self.inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self.inflater.eof:
                raise EOFError
        return 0


def _seek_next_member(file: BinaryIO, offset: int, chunk_bytes: int) -> bytes:
    file.seek(offset)
    buffer = b""
    while chunk := file.read(chunk_bytes):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[start:]
    return b""


def _parse_record(offset: int, stream: io.BufferedReader) -> Record:
    headers: dict[str, str] = {}
    try:
        headers = _read_headers(stream)
        block = _read_block(stream, headers.get("content-length", ""))
    except _MalformedRecordError as error:
        while stream.read(CHUNK_BYTES):
            pass
        return Record(offset, headers, problem=str(error))

    http_headers, payload = None, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, payload = [*_BLANK_LINE.split(block, maxsplit=1), b""][:2]
    error = None
    if not _verify_digest(headers.get("warc-block-digest"), block):
        error = "wrong block digest"
    elif headers.get("warc-type") != "revisit" and not _verify_digest(
        headers.get("warc-payload-digest"), payload
    ):
        error = "wrong payload digest"
    return Record(offset, headers, http_headers, payload, error)


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    if not stream.readline(CHUNK_BYTES).startswith(b"WARC/"):
        raise _MalformedRecordError("not a WARC record")
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (raw_line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if line.startswith((" ", "\t")) and name:
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            headers[name := raw_name.strip().lower()] = value.strip(" \t\r\n")
        else:
            raise _MalformedRecordError("broken header")
    return headers


def _read_block(stream: io.BufferedReader, content_length: str) -> bytes:
    """Read the record block in chunks, so an incorrect Content-Length cannot trigger an oversized allocation."""
    if not re.fullmatch("[0-9]{1,18}", content_length):
        raise _MalformedRecordError("no content length")
    chunks, remaining_bytes = [], int(content_length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if stream.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise _MalformedRecordError(
            "the member does not end where its content length says"
        )
    return b"".join(chunks)


def _verify_digest(digest_header: str | None, content: bytes) -> bool:
    """Verify a base32 or hex digest. Digests are optional, so a missing one passes; an unknown algorithm fails."""
    if digest_header is None:
        return True
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected_digest.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
