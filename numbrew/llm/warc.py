"""Web archives (WARC 1.1): writing pages to them, and a reader that splits them.

Every record is a gzip member of its own.  ``read_records`` cuts archives into
byte ranges.  A task looks for the gzip magic from the start of its range,
takes a place for a record when the bytes there decode to a WARC header, and
from then on goes from member to member.  It owns the records that start in
its range and reads the last one to its end, even beyond the range.

Defined results: a null page is one with an empty payload.  A repeated page id
gives a record each.  Extra columns of the pages are ignored.  Without pages
there are no archives, and reading none gives no records.

Archives are written and read through Arrow's file systems, so the folder can
be a shared disk or an object store.  A task writes a file of its own, and only
the files that finished tasks have reported belong to the result; what a lost
task left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from numbrew.llm.tables import stored

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task scans, and bytes read at a time.
RANGE_BYTES = 64 << 20
CHUNK = 1 << 20
DATE = "1970-01-01T00:00:00Z"


def _open(uri: str):
    """The Arrow file system of a Hadoop-style address, and the path in it."""
    from pyarrow import fs

    scheme, colon, rest = uri.partition(":")
    if not colon:
        return fs.LocalFileSystem(), uri
    rest = "//" + rest if scheme == "file" and not rest.startswith("//") else rest
    return fs.FileSystem.from_uri(f"{ {'s3a': 's3', 's3n': 's3'}.get(scheme, scheme) }:{rest}")


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A gzip member with the response to a page, or a revisit without its payload."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {''.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; returns their ``path`` and ``bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is written in full and the others refer to it.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    prints = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.unhex(F.sha1("html")).alias("sha1"))
    first = prints.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = prints.join(first, "sha1").where("page_id <> refers_to").select("page_id", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, size = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for rows in batches:
            for page_id, url, html, to in zip(rows.page_id, rows.url, rows.html, rows.refers_to.astype("Int64"), strict=True):
                if out is None:
                    fs, inner = _open(path)
                    fs.create_dir(inner.rpartition("/")[0], recursive=True)
                    out = fs.open_output_stream(inner, compression=None)
                size += out.write(record(page_id, url, html.encode(), None if to is pd.NA else int(to)))
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    # Stored, so that Spark knows their number and need not move the pages if they are few.
    marked = pages.join(stored(revisits.distinct(), "revisits"), "page_id", "left")
    return stored(marked.mapInPandas(write, "path string, bytes long"), "archives")


class _Window:
    """Bytes of a file from a place on, read as they are needed."""

    def __init__(self, file, at: int):
        self.file, self.at, self.held = file, at, b""

    def more(self) -> bool:
        self.file.seek(self.at + len(self.held))
        new = self.file.read(CHUNK)
        self.held += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]


def _member(window: _Window) -> tuple[bytes, int] | None:
    """The content and compressed size of the WARC record at the window's start, None if there is none."""
    unpack, content, used = zlib.decompressobj(wbits=31), [], 0
    try:
        while not unpack.eof:
            if used == len(window.held) and not window.more():
                return None
            piece = unpack.decompress(window.held[used:])
            used = len(window.held) - len(unpack.unused_data)
            content.append(piece)
            start = b"".join(content[:8])[:5]
            if not b"WARC/".startswith(start):
                return None
    except zlib.error:
        return None
    return b"".join(content), used


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Contents of the records that start in bytes ``start`` to ``end`` (exclusive) of an open archive."""
    window = _Window(file, start)
    while window.at < end:
        found = window.held.find(MAGIC)
        if found < 0:
            window.skip(max(0, len(window.held) - 2))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.at >= end:
            return
        member = _member(window)
        window.skip(member[1] if member else 1)
        if member:
            yield member[0]


def _fields(lines: list[str]) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names; what is no field is left out."""
    split = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in split if colon}


def parse_record(content: bytes) -> dict:
    """Header fields (lower-case names) of a record, its HTTP ``headers`` if it has any, and its ``payload``."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head.decode("utf-8", "replace").split("\r\n")[1:])
    length = fields.get("content-length", "")
    payload = rest[: int(length)] if length.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        headers = _fields(http.decode("latin-1").split("\r\n")[1:])
    return fields | {"headers": headers, "payload": payload}


def _described(content: bytes) -> tuple:
    """A row of ``read_records``."""
    x = parse_record(content)
    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    if x.get("warc-type") != "revisit":
        digest = base64.b32encode(hashlib.sha1(x["payload"]).digest()).decode()
        return *map(x.get, names), digest, len(x["payload"]), x["payload"]
    length = x["headers"].get("content-length", "")
    digest = x.get("warc-payload-digest")
    return *map(x.get, names), digest and digest.removeprefix("sha1:"), int(length) if length.isdecimal() else None, None


def read_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of ``archives`` (``path``, ``bytes``), each read by the task whose byte range it starts in.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to`` (a record
    id), ``payload_digest``, ``payload_bytes`` and ``payload``.  Any type of
    record is read, and fields that it lacks are null.  Size and digest are those
    of the payload; a revisit has none, and they are what its header says.
    """
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = archives.select("path", starts.alias("start"))
    tasks = max(1, ranges.count())
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names, dtype=object).astype({"payload_bytes": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ranges in batches:
            for path, start in zip(ranges.path, ranges.start, strict=True):
                fs, inner = _open(path)
                rows: list[tuple] = []
                size = 0
                with fs.open_input_file(inner) as file:
                    for content in records_in_range(file, int(start), int(start) + range_bytes):
                        rows.append(_described(content))
                        size += len(content)
                        if size > 32 * CHUNK:
                            yield table(rows)
                            rows, size = [], 0
                yield table(rows)

    schema = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    return ranges.repartition(min(tasks, 10_000)).mapInPandas(read, schema)
