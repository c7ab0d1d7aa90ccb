"""Derived WARC records: for each archived web response a metadata record and its text as a conversion record.

Both refer to the response by its record id and carry its address and date. The metadata record keeps the response's HTTP
status and headers and its digest, and adds the page's title and links. Record ids follow from the response's id, so a
repeated run gives the same records.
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

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

#: Comments and elements whose contents no reader sees (1), tags that end a line (2) and all others.
TAG = re.compile(
    r"<(?:(!--|(?:script|style|noscript|template|head)\b)|(/?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|article|section|header|footer"
    r"|nav|aside|main|pre|blockquote|title|form)\b)|[a-z/!?])", re.IGNORECASE
)
UNSEEN_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "noscript", "template", "head")} | {"!--": re.compile("-->")}
TITLE, TITLE_END = re.compile(r"<title\b", re.IGNORECASE), re.compile(r"</title\s*>", re.IGNORECASE)
LINK, TARGET = re.compile(r"<a\s", re.IGNORECASE), re.compile(r"href\s*=\s*", re.IGNORECASE)
VALUE = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>]+)""")
CHARACTER = re.compile(r"&#0*(\d+;?)")
CHARSET = re.compile(r"charset\s*=\s*\"?([\w-]+)", re.IGNORECASE)
COMPRESSED = re.compile(r"^content-encoding:\s*(?:x-)?(?:gzip|deflate)\s*$", re.IGNORECASE)
PLAIN = re.compile(r"^content-type:\s*text/plain\b", re.IGNORECASE)

FIELDS = ["record_id", "type", "refers_to", "target_uri", "date", "content_type", "block_digest"]


def digest(data: bytes) -> str:
    """A digest as WARC headers give it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _unescape(text: str) -> str:
    """Character references replaced; those beyond all characters become U+FFFD, however many digits they have."""
    return html.unescape(CHARACTER.sub(lambda m: f"&#{m[1]}" if len(m[1]) < 9 else "\ufffd", text))


def _seen(page: str) -> str:
    """The text between tags, without comments and elements that nobody sees, and with a line break for tags that end a line.

    An end that was once not found is not looked for again, so the time grows with the page's length, however many tags
    it leaves open.
    """
    parts, at, never_ends = [], 0, set()
    while tag := TAG.search(page, at):
        start, end, kind = tag.start(), None, tag.lastindex
        if kind == 1 and (name := tag[1].lower()) not in never_ends and not (end := UNSEEN_END[name].search(page, tag.end())):
            never_ends.add(name)
        after = end.end() if end else page.find(">", start) + 1
        if not after:
            break
        parts += page[at:start], " " if end else "\n" if kind == 2 else ""
        at = after
    return _unescape("".join([*parts, page[at:]]))


def _lines(text: str) -> str:
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block of text."""
    return _lines(_seen(page))


def _one_line(text: str) -> str:
    """A title or an address without the tags in it."""
    parts, at = [], 0
    while (start := text.find("<", at)) >= 0 and (end := text.find(">", start)) >= 0:
        parts.append(text[at:start] if TAG.match(text, start) else text[at : end + 1])
        at = end + 1
    return " ".join(_unescape("".join([*parts, text[at:]])).split())


def _title(page: str) -> str | None:
    """The contents of the first title element."""
    if (tag := TITLE.search(page)) and (start := page.find(">", tag.end()) + 1) and (end := TITLE_END.search(page, start)):
        return _one_line(page[start : end.start()])
    return None


def _links(page: str) -> Iterator[str]:
    """The targets of all links, in order."""
    end = 0
    for tag in LINK.finditer(page):
        if tag.start() < end:  # inside the tag before
            continue
        if not (end := page.find(">", tag.end()) + 1):
            return
        if (name := TARGET.search(page, tag.end(), end)) and (target := VALUE.match(page, name.end())):
            yield _one_line(next(filter(None, target.groups()), ""))


def _unpack(payload: bytes) -> bytes:
    """Contents of gzip members or a zlib stream; what can't be unpacked is left out, and other data stays as it is."""
    parts, rest = [], payload
    while rest:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else payload


def derive(record_id: str | None, http_header: str | None, payload: bytes | None) -> tuple[bytes, bytes]:
    """The blocks of the metadata and the conversion record of one response.

    A body that its header calls compressed is unpacked first, and one of plain text is taken as it is.
    """
    status, *headers = (http_header or "").strip().splitlines() or [""]
    payload = payload or b""
    body = _unpack(payload) if any(map(COMPRESSED.match, headers)) else payload
    charset = CHARSET.search(http_header or "")
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a name that is no charset
        page = body.decode("utf-8", "replace")
    plain = any(map(PLAIN.match, headers))
    title = None if plain else _title(page)
    lines = [f"source-record-id: {record_id or ''}", f"source-payload-digest: {digest(payload)}", f"http-status-line: {status}"]
    lines += [f"http-header: {h.strip()}" for h in headers if h.strip()]
    lines += [] if title is None else [f"title: {title}"]
    lines += [] if plain else [f"outlink: {link}" for link in _links(page)]
    text = _lines(page) if plain else page_text(page)
    return ("\r\n".join(lines) + "\r\n").encode("utf-8", "replace"), text.encode("utf-8", "replace")


def _derived_id(record_id: str | None, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id or ''} {kind}')}>"


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two records for each response, with their headers as columns, the block as bytes, and the columns ``keep``.

    responses: record_id, target_uri, date and http_header as text, payload as bytes. A null payload counts as an empty
    one, null ids, addresses and dates stay null, and repeated responses give repeated records.
    """
    source = ["record_id", "target_uri", "date", "http_header", "payload"]
    chosen = responses.select(*(responses[c].cast("binary" if c == "payload" else "string") for c in source), *(responses[k] for k in keep))
    kept = [StructField(k, responses.schema[k].dataType) for k in keep]
    schema = StructType([*kept, *(StructField(f, StringType()) for f in FIELDS), StructField("block", BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, addresses, dates, headers = (batch.column(i).to_pylist() for i in range(4))
            blocks = [derive(i, h, p.as_py()) for i, h, p in zip(ids, headers, batch.column(4))]
            for k, (kind, content) in enumerate((("metadata", "application/warc-fields"), ("conversion", "text/plain; charset=utf-8"))):
                own = [b[k] for b in blocks]
                columns = [
                    [_derived_id(i, kind) for i in ids], [kind] * len(ids), ids, addresses, dates, [content] * len(ids), list(map(digest, own)),
                ]
                arrays = [*batch.columns[5:], *(pa.array(c, pa.string()) for c in columns), pa.array(own, pa.binary())]
                yield pa.record_batch(arrays, names=[*keep, *FIELDS, "block"])

    return chosen.mapInArrow(convert, schema)


def record_bytes(record: dict) -> bytes:
    """One derived record as a gzip member; such members in a row make up a WARC file."""
    headers = {
        "WARC-Type": record["type"], "WARC-Record-ID": record["record_id"], "WARC-Date": record["date"], "WARC-Refers-To": record["refers_to"],
        "WARC-Target-URI": record["target_uri"], "WARC-Block-Digest": record["block_digest"], "Content-Type": record["content_type"],
        "Content-Length": len(record["block"]),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + record["block"] + b"\r\n\r\n", mtime=0)
