"""Serialize and parse WARC records (ISO 28500), reading content blocks lazily."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 3

# A gzip header with a single extra field, "sl", holding the member's compressed and uncompressed
# sizes. It lets a reader skip a record without decompressing it.
MEMBER_HEADER = "<4s6x6sII"
MEMBER_HEADER_BYTES = struct.calcsize(MEMBER_HEADER)
GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
SKIP_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"

HEADER_STEP_BYTES = 512
CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")


class WarcRecord(NamedTuple):
    """A record's headers and a lazy block reader, valid until the next record is requested."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and escaping control characters."""
    lines = [
        CONTROL_CHARACTERS.sub(
            lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}"
        )
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([raw_headers, BLANK_LINE, block, BLANK_LINE])
    body = zlib.compress(record, COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    skip_lengths = MEMBER_HEADER_BYTES + len(body), len(record)
    return (
        struct.pack(MEMBER_HEADER, GZIP_WITH_EXTRA, SKIP_LENGTHS_FIELD, *skip_lengths)
        + body
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a plain or gzipped file, raising on truncated or malformed input."""
    size, position = file.seek(0, io.SEEK_END), 0
    while position < size:
        file.seek(position)
        gzip_header = file.read(MEMBER_HEADER_BYTES).ljust(MEMBER_HEADER_BYTES)
        magic, extra_field, compressed_size, _ = struct.unpack(
            MEMBER_HEADER, gzip_header
        )
        if (magic, extra_field) != (GZIP_WITH_EXTRA, SKIP_LENGTHS_FIELD):
            file.seek(position)
            is_gzipped = magic[:2] == GZIP_WITH_EXTRA[:2]
            stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
            yield from _read_sequential_records(stream)
            return
        position += compressed_size
        if compressed_size <= MEMBER_HEADER_BYTES or position > size:
            raise ValueError("The archive ends inside a record")
        yield _read_gzip_member(file, gzip_header, position)


def _read_gzip_member(file: BinaryIO, gzip_header: bytes, end: int) -> WarcRecord:
    """Decompress just enough of a gzip member to parse the record's headers."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(gzip_header)
    while BLANK_LINE not in buffer and file.tell() < end:
        buffer += decompressor.decompress(
            file.read(min(HEADER_STEP_BYTES, end - file.tell()))
        )
    raw_headers, _, block_prefix = buffer.partition(BLANK_LINE)
    headers, length = _parse_headers(raw_headers.split(b"\r\n"))

    def read_block() -> bytes:
        return _require_length(
            (block_prefix + decompressor.decompress(file.read(end - file.tell())))[
                :length
            ],
            length,
        )

    return WarcRecord(headers, read_block)


def _read_sequential_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline():
        lines = []
        while line.strip():
            lines.append(line)
            line = stream.readline()
        if lines:
            headers, length = _parse_headers(lines)
            end = stream.tell() + length
            yield WarcRecord(
                headers,
                lambda length=length: _require_length(stream.read(length), length),
            )
            stream.seek(end)
            _require_length(stream.read(1), 1)


def _parse_headers(lines: list[bytes]) -> tuple[dict[str, str], int]:
    """Return the headers and block length, unfolding lines and comma-joining repeated fields."""
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(
            f"Expected the start of a WARC record, found {lines[0][:40]!r}"
        )
    headers: dict[str, str] = {}
    name, length = "", -1
    for line in (line.decode(errors="replace") for line in lines[1:]):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = (part.strip() for part in line.partition(":"))
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
        if name.lower() == "content-length":
            length = int(value)
    if length < 0:
        raise ValueError("A WARC record has no valid Content-Length")
    return headers, length


def _require_length(data: bytes, length: int) -> bytes:
    if len(data) < length:
        raise ValueError("The archive ends inside a record")
    return data
