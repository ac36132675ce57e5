"""Encode and parse WARC 1.1 records, one gzip member each, with length and digest validation."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
# Decompress in small chunks, because zlib copies any input past the end of a member.
_INFLATE_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


@dataclass
class Record:
    """A parsed gzip member: byte offset, header fields by lowercase name, payload and any error."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    fault: str | None = None


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, adding length and block digest and omitting null fields."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    all_fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable archive in order, holding one in memory at a time.

    A member with a decompression or framing error yields one record with ``fault`` set, and reading
    resumes at the next member that has a WARC header.
    """
    source = _BufferedReader(stream)
    offset = 0
    is_resyncing = False
    while source.read(offset):
        record = Record(offset)
        try:
            block, offset = _inflate(source, record)
        except (ValueError, zlib.error) as error:
            record.fault, offset = str(error), source.find(_GZIP_MAGIC, offset + 1)
            if record.fields or not is_resyncing:
                yield record
            is_resyncing = True
            continue
        is_http = (
            record.fields.get("content-type", "").lower().startswith("application/http")
        )
        record.payload = block.partition(_BLANK_LINE)[2] if is_http else block
        record.fault, is_resyncing = _check_digest(record, block), False
        yield record


class _BufferedReader:
    """A random-access file reader backed by a single buffer."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._start = 0
        self._buffer = b""

    def read(self, offset: int) -> bytes:
        """Return a small chunk starting at ``offset``, or empty bytes at EOF."""
        if not 0 <= offset - self._start <= len(self._buffer) - len(_GZIP_MAGIC):
            self._stream.seek(offset)
            self._start, self._buffer = offset, self._stream.read(_READ_BYTES)
        return self._buffer[
            offset - self._start : offset - self._start + _INFLATE_CHUNK_BYTES
        ]

    def find(self, marker: bytes, offset: int) -> int:
        """Return the offset of the next ``marker``, or the EOF offset if there is none."""
        while len(chunk := self.read(offset)) >= len(marker):
            if marker in chunk:
                return offset + chunk.index(marker)
            offset += len(chunk) - len(marker) + 1
        return offset + len(chunk)


def _inflate(source: _BufferedReader, record: Record) -> tuple[bytes, int]:
    """Decompress a member, set ``record.fields`` and return its block and the next offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    decompressed = bytearray()
    offset = record.offset
    start, end = 0, _MAX_HEADER_BYTES
    while not decompressor.eof and len(decompressed) <= end + len(_BLANK_LINE):
        if not (chunk := source.read(offset)):
            raise ValueError("the archive ends inside a record")
        decompressed += decompressor.decompress(chunk)
        offset += len(chunk) - len(decompressor.unused_data)
        if not start and (header_end := decompressed.find(_BLANK_LINE)) >= 0:
            record.fields = _parse_header(
                decompressed[:header_end].decode(errors="replace")
            )
            start = header_end + len(_BLANK_LINE)
            end = start + int(record.fields["content-length"])
    if not start:
        raise ValueError("no WARC header")
    if not decompressor.eof or decompressed[end:] != _BLANK_LINE:
        raise ValueError("Content-Length does not end the record")
    return bytes(decompressed[start:end]), offset


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC header")
    return fields


def _check_digest(record: Record, block: bytes) -> str | None:
    content_by_field = {"warc-block-digest": block}
    # A revisit's payload is stored in another record, so its digest cannot be verified here.
    if record.fields.get("warc-type") != "revisit":
        content_by_field["warc-payload-digest"] = record.payload
    for name, content in content_by_field.items():
        if name not in record.fields:
            continue
        label, _, expected = record.fields[name].upper().rstrip("=").partition(":")
        algorithm = label.lower().replace("-", "")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return f"{name} uses an unknown algorithm"
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex().upper() and expected.encode() != b32encode(
            digest
        ).rstrip(b"="):
            return f"{name} does not match"
    return None
