"""Test HTTP body decoding. All messages are synthetic, and some are deliberately malformed."""

import gzip
import zlib

import pytest

from eventmart.llm import http_message
from eventmart.llm.http_message import Message

PAGE = "<p>Grüße\r\n\r\n0\r\n</p>" * 20


def make_response(headers, body):
    return Message(
        f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body, "application/http"
    )


def encode_chunked(body, chunk_size=17):
    chunks = [
        body[offset : offset + chunk_size] for offset in range(0, len(body), chunk_size)
    ]
    return b"".join(
        b"%x;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


ENCODED_BODIES = {
    "Content-Encoding: identity": PAGE.encode(),
    "transfer-encoding: Chunked": encode_chunked(PAGE.encode()),
    "Transfer-Encoding: chunked\r\nContent-Encoding: gzip": encode_chunked(
        gzip.compress(PAGE.encode())
    ),
    "Content-Encoding: deflate, gzip": gzip.compress(zlib.compress(PAGE.encode())),
    "Content-Encoding: deflate": zlib.compress(PAGE.encode(), wbits=-zlib.MAX_WBITS),
    'Content-Type: text/html; charset="ISO-8859-1"': PAGE.encode("latin-1"),
    "Content-Type: text/html; charset=utf-8": PAGE.encode("utf-16"),
    "Content-Type: text/html; charset=unheard-of": PAGE.encode(),
    "Content-Type: text/html; charset=idna": PAGE.encode(),
}

MALFORMED_BODIES = {
    "Transfer-Encoding: chunked": encode_chunked(PAGE.encode())[:-20],
    "Transfer-Encoding: gzip, chunked": b"f" * 40 + b"\r\nabc",
    "Content-Encoding: gzip": gzip.compress(PAGE.encode())[:-9],
    "Content-Encoding: x-gzip": PAGE.encode(),
    "Content-Encoding: br": b"abc",
}


@pytest.mark.parametrize("headers", ENCODED_BODIES)
def test_decodes_body_encodings_and_charsets(headers):
    message = make_response(headers, ENCODED_BODIES[headers])
    assert (message.http_status, message.payload, message.text) == (
        200,
        ENCODED_BODIES[headers],
        PAGE,
    )


@pytest.mark.parametrize("headers", MALFORMED_BODIES)
def test_undecodable_body_has_null_content_and_preserves_payload(headers):
    message = make_response(headers, MALFORMED_BODIES[headers])
    assert (message.payload, message.content, message.text) == (
        MALFORMED_BODIES[headers],
        None,
        None,
    )


def test_falls_back_to_meta_charset_when_header_has_none():
    page = "<meta charset=koi8-r>привет"
    assert make_response("Content-Type: text/html", page.encode("koi8-r")).text == page


def test_rejects_decompression_bomb(monkeypatch):
    monkeypatch.setattr(http_message, "MAX_CONTENT_BYTES", 1_000)
    assert (
        make_response("Content-Encoding: gzip", gzip.compress(bytes(2_000))).content
        is None
    )


def test_handles_lf_line_endings_empty_body_and_non_http_blocks():
    assert Message(b"HTTP/1.0 404 Gone\nA: b\n\nc", "application/http").text == "c"
    assert make_response("Content-Encoding: gzip", b"").text == ""
    non_http = Message(b"a\r\n\r\n\xff", None)
    assert (non_http.http_status, non_http.text) == (
        None,
        "a\r\n\r\n\N{REPLACEMENT CHARACTER}",
    )
