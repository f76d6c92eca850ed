"""Serialization and streaming parsing of WARC 1.1 records, stored one per gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


@dataclass(frozen=True)
class Record:
    """A parsed record and its byte `offset` in the compressed file. Field names are lowercase."""

    offset: int
    fields: Mapping[str, str] = field(default_factory=dict)
    http_fields: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a single gzip member, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records sequentially, keeping only one in memory at a time.

    A corrupt record is yielded with `fault` set, and reading resumes at the next gzip member. If
    decompression fails, the reader scans for that member; this is the only case that seeks.
    """
    reader = _GzipMemberReader(stream)
    while (offset := reader.open_next()) is not None:
        try:
            try:
                record = _read_record(reader, offset)
            except CorruptRecordError as error:
                record = Record(offset, fault=str(error))
                reader.skip_rest()
        except (zlib.error, EOFError) as error:
            record = Record(offset, fault=f"broken compression: {error}")
            reader.skip_to_record(offset + 1)
        yield record


class _GzipMemberReader:
    """Lazily decompresses the consecutive gzip members of a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._n_fetched = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the stream."""
        self._pending = self._inflater.unused_data or self._fetch()
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._n_fetched - len(self._pending) if self._pending else None

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes, or fewer if the current member ends first."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self._pending or self._fetch()
            chunks.append(self._inflater.decompress(compressed, min(size, 2**30)))
            if not compressed and not chunks[-1]:
                raise EOFError("the file ends inside a gzip member")
            self._pending = self._inflater.unconsumed_tail
            size -= len(chunks[-1])
        return b"".join(chunks)

    def skip_rest(self) -> None:
        """Skip to the end of the current member."""
        while self.read(_READ_BYTES):
            pass

    def skip_to_record(self, offset: int) -> None:
        """Seek to the first member at or after `offset` that starts with ``WARC/``, or to EOF."""
        while True:
            self._move_to(offset)
            lookahead = self._fetch()
            if len(lookahead) < len(_GZIP_MAGIC):
                return
            with suppress(zlib.error):
                if zlib.decompressobj(_GZIP_WBITS).decompress(lookahead, 5) == b"WARC/":
                    return self._move_to(offset)
            magic_pos = lookahead.find(_GZIP_MAGIC, 1)
            offset += (
                magic_pos if magic_pos > 0 else len(lookahead) - len(_GZIP_MAGIC) + 1
            )

    def _move_to(self, offset: int) -> None:
        self._stream.seek(offset)
        self._n_fetched, self._inflater = offset, zlib.decompressobj(_GZIP_WBITS)

    def _fetch(self) -> bytes:
        compressed = self._stream.read(_READ_BYTES)
        self._n_fetched += len(compressed)
        return compressed


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = reader.read(max(len(buffer), _READ_BYTES))
        if not chunk:
            raise CorruptRecordError("the header doesn't end")
        buffer += chunk
    header, _, body = buffer.partition(_BLANK_LINE)
    fields = _fields(header)
    length = parse_int64(fields.get("content-length"))
    if not header.startswith(b"WARC/1.") or length is None or length < 0:
        raise CorruptRecordError("the version line or Content-Length is missing")

    # Request one extra byte to detect trailing data in the member after the record.
    body += reader.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("the member doesn't end where Content-Length says")
    payload, http_fields = body[:length], {}
    _verify_digest(fields, "warc-block-digest", payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        http_fields = _fields(http_header)
    if fields.get("warc-type") == "revisit":
        return Record(offset, fields, http_fields)
    _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, http_fields, payload)


def parse_int64(value: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer; return None if invalid or out of range."""
    try:
        number = int(value or "")
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    entries = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in entries}


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name not in fields:
        return
    algorithm, _, expected = fields[name].lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"{name} names an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    base32 = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (base32, digest.hex()):
        raise CorruptRecordError(f"{name} doesn't match")
