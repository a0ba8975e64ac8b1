"""Pages and responses as crawlers meet them. All pages are made up."""

from __future__ import annotations

import gzip
import json
import time
import zlib

import pytest

from cinemetric.llm import warc

PAGE = "<html lang=de><head><title>A</title></head><body><p>one</p><a href=/x>two</a>"


def response(head: str, body: bytes, number: int = 1) -> bytes:
    http = f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body
    return warc.write_record({"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{number}>",
                              "WARC-Target-URI": "http://e.org/"}, http)


def text_of(record: bytes) -> str | None:
    made = warc.derive(record)[1]
    return made and warc.parse_record(made)[1].decode()


def chunked(body: bytes, size: int = 7) -> bytes:
    parts = [body[i:i + size] for i in range(0, len(body), size)] + [b""]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts)


@pytest.mark.parametrize("head, body", [
    ("Content-Type: text/html", PAGE.encode()),
    ("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(PAGE.encode())),
    ("Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(PAGE.encode())),
    ("Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(PAGE.encode(), wbits=-15)),
    ("Transfer-Encoding: chunked", chunked(PAGE.encode())),
    ("Transfer-Encoding: chunked\r\ncontent-encoding: GZIP", chunked(gzip.compress(PAGE.encode()))),
])
def test_bodies_are_decoded(head, body):
    assert text_of(response(head, body)) == "one\ntwo"


@pytest.mark.parametrize("head, body", [
    ("Content-Type: image/png", b"\x89PNG\r\n"), ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02"),
    ("Content-Type: text/html\r\nContent-Encoding: gzip", b"not gzip"),
])
def test_what_is_no_text_has_metadata_only(head, body):
    metadata, conversion = warc.derive(response(head, body))
    about = json.loads(warc.parse_record(metadata)[1])
    assert conversion is None and about["payload-digest"] == warc.digest(body) and about["title"] is None


def test_plain_text_stays_as_it_is():
    assert text_of(response("Content-Type: text/plain", b"a < b\n  <p>")) == "a < b\n  <p>"


@pytest.mark.parametrize("html, expected", [
    (PAGE, ("A", "de", ["/x"], "one\ntwo")),
    ("a<!-- b <p> -->c<script>x<a href=y></script>d", (None, None, [], "a c d")),
    ("a<script>b", (None, None, [], "a")), ("a<!-- b", (None, None, [], "a")), ("a<b", (None, None, [], "a")),
    ("<head>a<p>b &lt;i&gt;", (None, None, [], "a\nb <i>")), ("1 < 2 &amp; 3", (None, None, [], "1 < 2 & 3")),
    ("<A class='x' HREF = \"u?a&amp;b\">v</A>", (None, None, ["u?a&b"], "v")), ("", (None, None, [], "")),
])
def test_pages(html, expected):
    assert tuple(warc.read_page(html)) == expected


@pytest.mark.parametrize("piece", ["<a ", "<a href=", "<script>", "<!--", "<head>", "<title>", "<noscript>", "<", "</", "<p>", "&", " \n"])
def test_broken_pages_of_ten_megabytes_take_seconds(piece):
    start = time.monotonic()
    warc.read_page(piece * (10_000_000 // len(piece)))
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("packed", [False, True])
def test_records_are_read_from_files(spark, tmp_dir, packed):
    records = [response("Content-Type: text/html", PAGE.encode() + bytes(range(256)) * k + b"\r\n", k) for k in range(5)]
    with open(f"{tmp_dir}/crawl.warc" + ".gz" * packed, "wb") as out:
        for r in records:
            out.write(gzip.compress(r) if packed else r)
    found = warc.read_records(spark, tmp_dir)
    assert {warc.parse_record(bytes(r.record))[1] for r in found.collect()} == {warc.parse_record(r)[1] for r in records}
    assert warc.derivatives(found).filter("conversion is not null").count() == 5
