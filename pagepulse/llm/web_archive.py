"""Metadata and plain-text records made from the response records of a web archive.

A derived record names its source in WARC-Refers-To. Its own id is computed from the
source's, so a task that runs again makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = "array<struct<record_type:string,record_id:string,refers_to:string,target_uri:string,payload_digest:string,block_digest:string,content:string,record:binary>>"
#: Headers of the source that a derived record repeats.
KEPT_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")
#: What a reader does not see, with the end of each kind. The title is told apart.
UNSEEN = re.compile(r"<!--|<(script|style|template|noscript|title)\b", re.I)
ENDS = {"": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "title")}
BLOCKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>", re.I)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
TARGET = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)


class Fields(list):
    """The fields of a header block in order, as pairs of name and value; names may repeat."""

    def first(self, name: str, default: str = "") -> str:
        return next((value for own, value in self if own == name), default)


def headers(block: bytes) -> tuple[str, Fields, bytes] | None:
    """First line, fields and the rest of a header block; None if its end is missing."""
    head, end, rest = block.partition(b"\r\n\r\n")
    if not end:
        return None
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, Fields((name.strip().title(), value.strip()) for name, _, value in (x.partition(":") for x in lines)), rest


def unpacked(data: bytes, bits: int) -> bytes:
    """What can be read of compressed data, up to its first damaged or missing part."""
    out, reader = [], zlib.decompressobj(bits)
    try:
        for at in range(0, len(data), 4096):
            part = data[at:at + 4096]
            while part:
                out.append(reader.decompress(part))
                part = reader.unused_data
                if part:
                    reader = zlib.decompressobj(bits)
    except zlib.error:
        pass
    return b"".join(out)


def body(fields: Fields, data: bytes) -> str:
    """The text of an HTTP message, after undoing chunks and compression as far as they are intact."""
    if "chunked" in fields.first("Transfer-Encoding").lower():
        parts, at = [], 0
        while (m := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(data, at)) and (size := int(m[1], 16)):
            parts.append(data[m.end():m.end() + size])
            at = m.end() + size + 2
        data = b"".join(parts)
    coding = fields.first("Content-Encoding").lower()
    if coding in ("gzip", "x-gzip"):
        data = unpacked(data, 31)
    elif coding == "deflate":
        # Some servers leave out the two bytes in front.
        data = unpacked(data, 15) or unpacked(data, -15)
    charset = re.search(r"charset=[\"']?([\w-]+)", fields.first("Content-Type"), re.I)
    try:
        return data.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return data.decode("utf-8", "replace")


def seen(page: str) -> str:
    """A page without comments, scripts and the like. One that is never closed stays."""
    parts, open_ended, at, look = [], set(), 0, 0
    while m := UNSEEN.search(page, look):
        name = (m[1] or "").lower()
        end = None if name in open_ended else ENDS[name].search(page, m.end())
        if end:
            parts.append(page[at:m.start()])
            at = look = end.end()
        else:
            open_ended.add(name)
            look = m.end()
    return " ".join([*parts, page[at:]])


def replaced(tags: re.Pattern, by: str, text: str) -> str:
    """Behind the last bracket no tag can end, so none is looked for there."""
    last = text.rfind(">") + 1
    return tags.sub(by, text[:last]) + text[last:]


def plain_text(page: str) -> str:
    """What a reader sees of a page, a line for each block."""
    text = html.unescape(replaced(TAG, "", replaced(BLOCKS, "\n", re.sub(r"\s+", " ", seen(page)))))
    return "\n".join(line for x in text.split("\n") if (line := " ".join(x.split())))


def title(page: str) -> str:
    start = TITLE.search(page)
    end = start and ENDS["title"].search(page, start.end())
    return " ".join(html.unescape(page[start.end():end.start()]).split()) if end else ""


def outlinks(page: str) -> list[str]:
    """The different targets of a page's links, in order."""
    found = (TARGET.search(m[0]) for m in ANCHOR.finditer(page, 0, page.rfind(">") + 1))
    return list(dict.fromkeys(html.unescape(m[1]) for m in found if m))


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derive(record: bytes | None) -> list[dict]:
    """The metadata record and the plain-text conversion of a response record."""
    outer = headers(record or b"")
    if not outer or outer[1].first("Warc-Type").lower() != "response" or not outer[1].first("Warc-Record-Id"):
        return []
    fields = outer[1]
    size = fields.first("Content-Length")
    block = outer[2][:int(size)] if size.isdigit() else outer[2].removesuffix(b"\r\n\r\n")
    status, sent, payload = headers(block) or ("", Fields(), block)
    page, source = body(sent, payload), fields.first("Warc-Record-Id")
    payload_digest = fields.first("Warc-Payload-Digest") or digest(payload)
    facts = [("title", title(page)), ("http-status", status), ("source-payload-digest", payload_digest),
             ("source-block-digest", fields.first("Warc-Block-Digest")), *((f"http-{n.lower()}", v) for n, v in sent), *(("outlink", x) for x in outlinks(page))]
    made = (("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in facts if v)),
            ("conversion", "text/plain; charset=utf-8", plain_text(page)))
    out = []
    for kind, media, content in made:
        data, own = content.encode("utf-8", "replace"), f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        lines = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source), *((n, fields.first(n.title())) for n in KEPT_HEADERS),
                 ("WARC-Block-Digest", digest(data)), ("Content-Type", media), ("Content-Length", str(len(data)))]
        head = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in lines if v) + "\r\n"
        out.append({"record_type": kind, "record_id": own, "refers_to": source, "target_uri": fields.first("Warc-Target-Uri", None), "payload_digest": payload_digest,
                    "block_digest": digest(data), "content": content, "record": head.encode() + data + b"\r\n\r\n"})
    return out


def derived_records(archive: DataFrame, record: str = "record") -> DataFrame:
    """Two rows for each response record of ``archive``: its metadata and its plain text.

    ``record`` holds whole records as bytes; in the result it holds the derived ones, ready
    to be joined into an archive file. Repeated headers of the source all stay in the metadata,
    and of a damaged body the part before the damage counts. Null records, those without the end
    of their header and other kinds of records give no rows; repeated records give repeated
    rows. Whole pages are read, whatever their length. Other columns are kept, except those that the new columns replace.
    """
    arrow = pa.list_(pa.struct([(n, pa.binary() if n == "record" else pa.string()) for n in
                                ("record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "content", "record")]))

    @F.arrow_udf(DERIVED)
    def made(records: pa.Array) -> pa.Array:
        return pa.array([derive(r.as_py()) for r in records], arrow)

    names = [f.name for f in arrow.value_type]
    others = [c for c in archive.columns if c.lower() not in names]
    return archive.select(*(f"`{c}`" for c in others), made(F.col(record)).alias("__made")).select(*(f"`{c}`" for c in others), F.inline("__made"))
