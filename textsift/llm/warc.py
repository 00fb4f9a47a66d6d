"""Derivative records of web captures: metadata and plain text for each WARC response.

A response record holds an HTTP answer as it came over the network. Two records
are made of it, as the WARC 1.1 standard defines them: ``metadata`` with what the
answer's headers and page say about it, and ``conversion`` with the page's text.
Both name the response that they refer to, and keep its address, date and digests.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG_REST = r"""(?>[^>"']+|"[^"]*"|'[^']*'|["'])*>?"""
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
LINE_TAG = re.compile(r"</?(?:p|div|br|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|article|section|main|aside|header|footer|nav|form|blockquote|pre|hr)\b" + TAG_REST, re.I)
TAG = re.compile(r"</?[a-z!?]" + TAG_REST, re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)
LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
GZIP_START = b"\x1f\x8b"
STEP_BYTES = 256
IN_HEADERS = {"warc-type", "warc-record-id", "warc-target-uri", "warc-date"}  # of the source, said by the new records' own headers
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)


def digest(data: bytes) -> str:
    """The digest as WARC files usually give it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def inflated(data: bytes, window: int) -> tuple[bytes, bool]:
    """What can be read of compressed ``data``, and whether that is all of it; ``window`` is zlib's ``wbits``."""
    found = []
    while data:
        reader, at = zlib.decompressobj(window), 0
        try:
            # in small steps, as a step with damage in it gives nothing
            while at < len(data) and not reader.eof:
                found.append(reader.decompress(data[at : at + STEP_BYTES]))
                at += STEP_BYTES
        except zlib.error:
            return b"".join(found), False
        if not reader.eof:
            return b"".join(found) + reader.flush(), False
        data = reader.unused_data + data[at:]
        if not data.startswith(GZIP_START):
            break  # padding; a gzip body may also go on with another member
    return b"".join(found), True


def uncompressed(body: bytes, encodings: str) -> tuple[bytes, str | None]:
    """``body`` without its content encodings, and what is wrong with it, if anything.

    A cut or damaged body is read as far as it goes. One in an unknown encoding counts as
    empty, and one that is not compressed although its header says so is taken as it is.
    """
    problem = None
    for name in reversed([part.strip() for part in encodings.split(",")]):
        if name in ("", "identity") or not body:
            continue
        if name in ("gzip", "x-gzip"):
            if not body.startswith(GZIP_START):
                problem = f"not {name}"
                continue
            body, whole = inflated(body, 31)
        elif name == "deflate":
            # some servers leave out the zlib header
            found, whole = max((inflated(body, window) for window in (15, -15)), key=lambda x: (x[1], len(x[0])))
            if not found and not whole:
                problem = f"not {name}"
                continue
            body = found
        else:
            return b"", f"unknown encoding {name}"
        if not whole:
            problem = f"damaged {name}"
    return body, problem


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes, str | None]:
    """Status line, headers and body of an HTTP answer, the body without chunking and compression, and what is wrong with it."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        chunks, rest = [], body
        while (size := re.match(rb"\s*([0-9a-fA-F]+)[^\n]*\n", rest)) and int(size[1], 16):
            chunks.append(rest[size.end() : size.end() + int(size[1], 16)])
            rest = rest[size.end() + int(size[1], 16) :]
        body = b"".join(chunks) or body
    return status, headers, *uncompressed(body, named.get("content-encoding", ""))


def decoded(body: bytes, content_type: str) -> str:
    """The body's characters, by the charset that the header or else the page names, or UTF-8."""
    named = CHARSET.search(content_type.encode()) or CHARSET.search(body[:2048])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page: a line per block, without tags, scripts, styles, comments and the title."""
    text = html.unescape(TAG.sub("", LINE_TAG.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def derive(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata and the conversion record of one response, as headers and block."""
    source = {name.lower(): value for name, value in headers.items() if value is not None}
    status, http, body, problem = http_parts(block)
    content_type = next((value for name, value in http if name.lower() == "content-type"), "")
    marked = "html" in content_type.lower() or not content_type and b"<" in body
    page = decoded(body, content_type) if marked or content_type.lower().startswith("text/") or not content_type else ""
    own_id = source.get("warc-record-id", "")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{own_id}#{kind}')}>" for kind in ("metadata", "conversion")}
    fields = [("conversion-record", ids["conversion"]), ("http-status", status)]
    fields += [(f"http-header-{name.lower()}", value) for name, value in http]
    fields += [(f"source-{name.removeprefix('warc-')}", value) for name, value in source.items() if name not in IN_HEADERS]
    fields += [("body-problem", problem)] if problem else []
    if marked:
        found = [("title", TITLE.search(page)), ("language", LANGUAGE.search(page))]
        fields += [(name, " ".join(html.unescape(match[1]).split())) for name, match in found if match]
        fields += [("outlink", html.unescape(link)) for link in dict.fromkeys(LINK.findall(page))]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")),
        "conversion": ("text/plain; charset=utf-8", (plain_text(page) if marked else page).encode("utf-8", "replace")),
    }
    kept = {name: source[name.lower()] for name in ("WARC-Target-URI", "WARC-Date") if name.lower() in source}
    payload = source.get("warc-payload-digest") or digest(block.partition(b"\r\n\r\n")[2])
    return [
        (
            {"WARC-Type": kind, "WARC-Record-ID": ids[kind]}
            | ({"WARC-Refers-To": own_id} if own_id else {})
            | kept
            | {"WARC-Source-Payload-Digest": payload, "WARC-Block-Digest": digest(data), "Content-Type": form, "Content-Length": str(len(data))},
            data,
        )
        for kind, (form, data) in blocks.items()
    ]


def derivative_records(responses: DataFrame, id_column: str) -> DataFrame:
    """``id, headers, block`` of the metadata and the conversion record of every response in ``responses``.

    ``responses`` has an id of any type, ``headers`` (a map of WARC headers) and
    ``block`` (the HTTP answer's bytes). Records of other types are passed over. Null
    headers or blocks count as empty: a record without an id refers to nothing, and
    an empty answer gives an empty text. Cut or damaged bodies are read as far as they
    go and those in an unknown encoding give an empty text; the metadata says so. The same response always gives the same
    records, ids included, so repeated rows give equal records.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [(id_, *record) for id_, headers, block in batch.itertuples(index=False) for record in derive(dict(headers), block)]
            yield pd.DataFrame(made, columns=["id", "headers", "block"])

    headers = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    kind = F.coalesce(F.lower(F.element_at(F.transform_keys(headers, lambda k, _: F.lower(k)), "warc-type")), F.lit("response"))
    chosen = responses.where(kind == "response").select(
        F.col(id_column).alias("id"), headers.alias("headers"), F.coalesce("block", F.lit(b"")).alias("block")
    )
    return chosen.mapInPandas(rows, f"id {responses.schema[id_column].dataType.simpleString()}, headers map<string,string>, block binary")


def warc_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"
