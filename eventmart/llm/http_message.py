"""Parse the HTTP message in an archive record and decode its body to text."""

import codecs
import re
import zlib
from functools import cached_property

# A body that exceeds this size when decompressed is treated as a decompression bomb.
MAX_CONTENT_BYTES = 256 * 2**20

# HTML must declare its charset within this many bytes.
DECLARATION_BYTES = 1024

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# zlib wbits values to try for each encoding. Servers send "deflate" with or without a zlib header.
WBITS_BY_ENCODING = {
    "gzip": (16 + zlib.MAX_WBITS,),
    "x-gzip": (16 + zlib.MAX_WBITS,),
    "deflate": (zlib.MAX_WBITS, -zlib.MAX_WBITS),
}

HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
CHARSET_PATTERN = re.compile(
    r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII
)


class Message:
    """An archive record's content block, decoded lazily.

    A non-HTTP block has no headers or status, and the entire block is the payload.
    """

    def __init__(self, block: bytes, content_type: str | None) -> None:
        self.http_headers: str | None = None
        self.payload = block
        if (content_type or "").lower().startswith("application/http"):
            raw_headers, *body = HEADER_END_PATTERN.split(block, maxsplit=1)
            self.http_headers = raw_headers.decode("latin-1")
            self.payload = b"".join(body)

    @property
    def http_status(self) -> int | None:
        match = re.match(r"HTTP/\S+ +([0-9]{3})\b", self.http_headers or "")
        return int(match[1]) if match else None

    @cached_property
    def content(self) -> bytes | None:
        """The decoded payload, or None for an unknown encoding, corrupt data or oversized output."""
        encodings = (
            f"{self._header('content-encoding')},{self._header('transfer-encoding')}"
        )
        body: bytes | None = self.payload
        for encoding in reversed(re.findall(r"[^\s,]+", encodings.lower())):
            if body and encoding != "identity":
                body = (
                    _decode_chunked(body)
                    if encoding == "chunked"
                    else _decompress(body, encoding)
                )
        return body

    @property
    def text(self) -> str | None:
        """The content decoded with the charset from its BOM, header or markup (default UTF-8)."""
        if (content := self.content) is None:
            return None
        bom_charsets = [
            charset
            for bom, charset in BYTE_ORDER_MARKS.items()
            if content.startswith(bom)
        ]
        prefix = content[:DECLARATION_BYTES].decode("latin-1")
        for charset in bom_charsets + CHARSET_PATTERN.findall(
            f"{self._header('content-type')} {prefix}"
        ):
            try:
                # Some codecs can produce lone surrogates, which UTF-8 cannot encode.
                return (
                    content.decode(charset, "replace").encode(errors="replace").decode()
                )
            except (LookupError, UnicodeError):
                continue
        return content.decode(errors="replace")

    def _header(self, name: str) -> str:
        return ",".join(re.findall(rf"(?im)^{name}:(.*)", self.http_headers or ""))


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, position = [], 0
    while size_match := CHUNK_SIZE_PATTERN.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : position])
    return None


def _decompress(body: bytes, encoding: str) -> bytes | None:
    for wbits in WBITS_BY_ENCODING.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            content = decompressor.decompress(body, MAX_CONTENT_BYTES)
        except zlib.error:
            continue
        if decompressor.eof:
            return content
    return None
