"""Metadata and plain-text records derived from archived web responses (WARC/1.0).

Every response yields a ``metadata`` record (title, links, HTTP headers) and a
``conversion`` record (the page's text).  Both name the response in
``WARC-Refers-To`` and keep its target, date and payload digest; the metadata
record also names its text record, so that the three are linked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address", "WARC-Warcinfo-ID")
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|nav|footer|header|title|blockquote|pre)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-z/!?][^>]*>", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
RESULT = ("record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
          "content_type string, payload_digest string, block_digest string, block string, record binary")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": str(len(block))}.items())
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields after the first line; repeated fields are joined, and folded lines continue a field."""
    fields: dict[str, str] = {}
    name = None
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        if line[:1] in " \t" and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def header(fields: dict[str, str], name: str, otherwise: str = "") -> str:
    """A field's value; names are the same in upper and lower case."""
    return next((v for k, v in fields.items() if k.lower() == name.lower()), otherwise)


def unchunked(body: bytes) -> bytes:
    """The data of a chunked body, without the chunks' sizes; a body that isn't chunked stays as it is."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return b"".join(parts) if parts else body
        length = int(size, 16)
        if not length:
            break
        parts.append(body[end + 2:end + 2 + length])
        at = end + 4 + length
    return b"".join(parts)


def unpacked(body: bytes, encoding: str) -> bytes:
    """Undo gzip and deflate, also of a body that was cut off; others and damaged bodies stay as they are."""
    for name in reversed([x.strip().lower() for x in encoding.split(",")]):
        # Servers send deflate with and without the zlib header.
        for bits in {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}.get(name, ()):
            try:
                body = zlib.decompressobj(bits).decompress(body)
                break
            except zlib.error:
                continue
    return body


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file's content."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        headers = parse_headers(data[at:end])
        size = int(header(headers, "Content-Length", "0"))
        yield headers, data[end + 4:end + 4 + size]
        at = data.find(b"WARC/", end + 4 + size)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """``headers, block`` of the response records in WARC files, plain or gzipped; each file is one task's work."""
    def parse(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                for headers, block in parse_records(content):
                    if header(headers, "WARC-Type") == "response":
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([list(headers.items())], pa.map_(pa.string(), pa.string())), pa.array([block], pa.binary())],
                            ["headers", "block"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, "headers map<string,string>, block binary")


def page_text(page: str) -> str:
    """Visible text, one line per block of the page."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub("", page))))
    return "\n".join(x for x in (" ".join(line.split()) for line in text.split("\n")) if x)


def http_parts(block: bytes) -> tuple[str, dict[str, str], str]:
    """Status line, headers and decoded body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = parse_headers(head)
    if "chunked" in header(headers, "Transfer-Encoding").lower():
        body = unchunked(body)
    body = unpacked(body, header(headers, "Content-Encoding"))
    kind = header(headers, "Content-Type")
    charset = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    return head.split(b"\r\n")[0].decode("utf-8", "replace"), headers, text


def derived_records(headers: dict[str, str], block: bytes) -> Iterator[tuple]:
    """The metadata and the conversion record of one response, as rows of ``RESULT``."""
    source = header(headers, "WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest(block))}>"
    status, fields, page = http_parts(block)
    kept = {k: header(headers, k) for k in KEPT_HEADERS if header(headers, k)}
    kept.setdefault("WARC-Payload-Digest", digest(block.partition(b"\r\n\r\n")[2]))
    target = kept.get("WARC-Target-URI", "")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>" for kind in ("metadata", "conversion")}
    title = TITLE.search(page)
    lines = [f"http-status: {status}", *(f"http-{k.lower()}: {v}" for k, v in fields.items()),
             f"title: {' '.join(html.unescape(title[1]).split()) if title else ''}", f"text-record: {ids['conversion']}"]
    for link in LINK.finditer(HIDDEN.sub("", page)):
        href = html.unescape(next((x for x in link.groups() if x), "")).strip()
        try:
            lines.append(f"outlink: {' '.join(urljoin(target, href).split())}")
        except ValueError:
            lines.append(f"outlink: {' '.join(href.split())}")
    for kind, mime, text in (("metadata", "application/warc-fields", "\r\n".join(lines) + "\r\n"),
                             ("conversion", "text/plain; charset=UTF-8", page_text(page))):
        data = text.encode("utf-8", "replace")
        own = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": source, **kept,
               "WARC-Block-Digest": digest(data), "Content-Type": mime}
        yield (ids[kind], kind, source, target or None, kept.get("WARC-Date"), mime, kept["WARC-Payload-Digest"],
               own["WARC-Block-Digest"], data.decode(), build_record(own, data))


def derive_records(responses: DataFrame) -> DataFrame:
    """Two linked records for each response given as ``headers`` (a map) and ``block`` (the HTTP message).

    ``record`` holds the complete WARC record, ready to be appended to a file.
    Missing headers are left out, a missing record id or payload digest is
    derived from the content, and a null or empty block is an empty page.
    """
    names, types = zip(*(x.split() for x in RESULT.split(", ")))

    def derive(batches):
        for batch in batches:
            rows = [r for headers, block in zip(batch.column("headers").to_pylist(), batch.column("block").to_pylist())
                    for r in derived_records({k: v for k, v in headers or () if v is not None}, block or b"")]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if t == "binary" else pa.string())
                                              for c, t in zip(columns, types)], names)

    return responses.select("headers", F.col("block").cast("binary").alias("block")).mapInArrow(derive, RESULT)
