"""Metadata and plain-text records derived from WARC responses.

Each HTTP response becomes two records: ``metadata`` with the page's title,
language and outgoing links, and ``conversion`` with its text. Both name the
response in WARC-Refers-To and keep its target and date, so they can be stored
apart from it. The response's header fields and payload digest are copied.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zlib
from base64 import b32encode
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A comment's start, a tag, or another declaration. What is cut off at the end of a page reaches up to there.
_MARKUP = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9]*+)[^>]*+(?:>|\Z)|[!?/][^>]*+(?:>|\Z))")
_HREF = re.compile(r"""[\s"'/]href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_LANG = re.compile(r"""[\s"'/]lang\s*+=\s*+["']?([\w-]+)""", re.I)
#: Elements whose content a reader doesn't see.
_HIDDEN = {name: re.compile(f"</{name}\\s*>", re.I) for name in ("script", "style", "noscript", "template", "head", "title")}
_BLOCKS = set("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section nav header footer pre blockquote".split())
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)

KIND = "metadata binary, conversion binary"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields, names in lower case, and the block of a WARC record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    length = fields.get("content-length", "")
    return fields, block[:int(length)] if length.isdigit() else block


def write_record(fields: dict[str, str], block: bytes) -> bytes:
    """A whole WARC/1.1 record; length and block digest are added."""
    fields = {**fields, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


class Page(NamedTuple):
    """What a page says: its title and language, where its links lead, and its visible text."""

    title: str | None
    language: str | None
    links: list[str]
    text: str


def _plain(text: str) -> str:
    """Text without entities, a line for each block, white space collapsed."""
    lines = (" ".join(line.split()) for line in unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def read_page(html: str) -> Page:
    """Read a page in one pass from start to end, however broken its markup is."""
    title, language, links, text = None, None, [], []
    never_closed: set[str] = set()
    at, end = 0, len(html)
    while found := _MARKUP.search(html, at, end):
        text.append(html[at:found.start()])
        at, name = found.end(), (found[3] or "").lower()
        if found[1]:
            close = html.find("-->", at)
            at = close + 3 if close >= 0 else end
            text.append(" ")
        elif name in _BLOCKS:
            text.append("\n")
        elif found[2]:
            continue
        elif name in _HIDDEN and name not in never_closed:
            close = _HIDDEN[name].search(html, at)
            if close:
                inside = html[at:close.start()]
                if name == "head" and title is None:
                    title = read_page(inside).title
                elif name == "title" and title is None:
                    title = " ".join(unescape(inside).split())
                at = close.end()
                text.append(" ")
            else:
                never_closed.add(name)
                if name in ("script", "style"):
                    at = end
        elif name == "a" and (href := _HREF.search(found[0])):
            links.append(unescape(next(g for g in href.groups() if g is not None)).strip())
        elif name == "html" and language is None and (lang := _LANG.search(found[0])):
            language = lang[1].lower()
    return Page(title, language, links, _plain("".join(text) + html[at:]))


def _unchunked(body: bytes) -> bytes:
    """A body sent in chunks, each after a line with its length in hexadecimal."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
    return b"".join(parts)


def _unpacked(body: bytes, encoding: str) -> bytes | None:
    """A body without its compression, as far as it is whole; None for an unknown one."""
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return None
    for window in (47, -15):  # with a gzip or zlib header, or without one
        try:
            return zlib.decompressobj(window).decompress(body)
        except zlib.error:
            continue
    return None


def http_payload(block: bytes) -> tuple[dict[str, str], bytes, bytes, bytes | None]:
    """(fields, head, body as sent, decoded body) of an HTTP response; None if it can't be decoded."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("latin-1").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    whole = _unchunked(body) if "chunked" in fields.get("transfer-encoding", "").lower() else body
    return fields, head, body, _unpacked(whole, fields.get("content-encoding", "").lower())


def derive(record: bytes | None) -> tuple[bytes | None, bytes | None]:
    """The metadata and conversion records of a response; nulls for any other record.

    There is no conversion of what isn't text, such as images, or can't be decoded.
    """
    fields, block = parse_record(record or b"")
    if fields.get("warc-type") != "response" or not fields.get("warc-record-id"):
        return None, None
    sent, http, payload, data = http_payload(block)
    kind = sent.get("content-type", "").split(";")[0].strip().lower()
    page = None
    if data is not None and (not kind or kind.startswith("text/") or kind == "application/xhtml+xml"):
        charset = _CHARSET.search(http) or _CHARSET.search(data[:1024])
        try:
            text = data.decode(charset[1].decode() if charset else "utf-8", "replace")
        except LookupError:
            text = data.decode("utf-8", "replace")
        page = read_page(text) if kind in ("", "text/html", "application/xhtml+xml") else Page(None, None, [], text)
    source, target = fields["warc-record-id"], fields.get("warc-target-uri", "")

    def linked(kind: str, content_type: str) -> dict[str, str]:
        # The id follows from the response's, so a repeated run gives the same records.
        return {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source)}>",
                "WARC-Refers-To": source, "WARC-Target-URI": target, "WARC-Date": fields.get("warc-date", ""),
                "Content-Type": content_type}

    links = []
    for href in page.links if page else []:
        try:
            links.append(urljoin(target, href))
        except ValueError:  # not a URL
            links.append(href)
    about = {"title": page and page.title, "language": page and page.language,
             "payload-digest": fields.get("warc-payload-digest") or digest(payload),
             "http-headers": http.decode("utf-8", "replace").split("\r\n"), "links": links}
    metadata = write_record(linked("metadata", "application/json"),
                            json.dumps(about, ensure_ascii=False).encode("utf-8", "replace"))
    return metadata, page and write_record(linked("conversion", "text/plain; charset=utf-8"),
                                           page.text.encode("utf-8", "replace"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the records of WARC files, plain or compressed, one per row.

    Spark reads the files as a stream and splits large plain ones. Records are told apart
    by the line that starts each of them.
    """
    start = "WARC/1."
    pieces = spark.read.text(path, lineSep="\r\n" + start).select(F.col("value").cast("binary").alias("piece"))
    first = F.substring("piece", 1, len(start)) == F.lit(start).cast("binary")
    return pieces.select(F.when(first, F.col("piece")).otherwise(
        F.concat(F.lit(start).cast("binary"), "piece")).alias("record"))


def derivatives(records: DataFrame, column: str = "record") -> DataFrame:
    """``records`` (a WARC record per row) with ``metadata`` and ``conversion`` records.

    Both are null where the row holds no response. Other columns are kept.
    """
    def run(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([derive(r) for r in rows], columns=["metadata", "conversion"])

    made = F.pandas_udf(run, KIND)(F.coalesce(F.col(column), F.lit(b"")))
    return records.drop("metadata", "conversion").withColumn("_made", made).select("*", "_made.*").drop("_made")
