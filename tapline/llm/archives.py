"""Web page archives packaged as ZIP files, written and read by range.

A package holds a WARC archive with one gzip member per record and an index with
each record's place in it.  Both lie in the ZIP file uncompressed, so the reader
takes the package's directory (the ZIP64 one where the plain one overflows),
finds where the archive starts, and reads ranges of records straight from the
package.  Tasks write packages side by side; a page repeated elsewhere becomes a
``revisit`` record without its content.  Packages lie on shared storage.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import saved, small_batches
from tapline.sources.storage import fresh_folder

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/pages.jsonl"
LEAST_REVISITED = 100  # bytes; repeats of shorter pages are written in full
RANGE_BYTES = 8 * 2**20  # about what one reading task takes at a time
MOST_TASKS = 20_000  # that ranges are spread over; beyond, a task reads several, one after the other
TAIL = 22 + 65_535  # the end record and the longest comment after it
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


class Member(NamedTuple):
    name: str
    stored: bool
    size: int
    header: int


def directory(file, size: int) -> list[Member]:
    """The members that a ZIP file's central directory lists, ZIP64 values included."""
    tail_at = max(0, size - TAIL)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        at, = struct.unpack("<8xQ4x", file.read_at(20, tail_at + end - 20))
        length, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    entries, at, found = file.read_at(length, start), 0, []
    while at < length:
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + n_name].decode()
        extra, at = at + 46 + n_name, at + 46 + n_name + n_extra + n_comment
        while extra < at - n_comment:
            kind, n = struct.unpack_from("<HH", entries, extra)
            if kind == 1:  # holds those of the three values that overflow, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", entries, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + n
        found.append(Member(name, method == 0, packed, header))
    return found


def content_start(file, member: Member) -> int:
    """Where a stored member's bytes begin; compressed ones cannot be read by range."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed inside its package")
    n_name, n_extra = struct.unpack("<26xHH", file.read_at(30, member.header))
    return member.header + 30 + n_name + n_extra


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the page's response header and drops its content."""
    payload = page["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if page["refers_to"] is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha256:{page['payload_digest']}"]
    if page["url"] is not None:
        lines.append("WARC-Target-URI: " + quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"))
    if page["refers_to"] is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record, payload included; a revisit's is None."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))

    def page(name: str) -> int | None:
        text = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text not in ("", "None") else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": length, "payload": None if revisit else payload}


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, payload, payload_digest, refers_to`` as packages; returns ``(path, records)``.

    Each task writes one package under a name of its own.  A task that runs again
    writes another, and only the files in the returned list count.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        where, root = fs.FileSystem.from_uri(folder)
        where.create_dir(root, recursive=True)
        name, places, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with where.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for batch in chain([first], batches):
                    for page in batch.to_pylist():
                        packed = gzip.compress(record(page, date), 4, mtime=0)
                        archive.write(packed)
                        places.append((at, len(packed), page["url"]))
                        at += len(packed)
            with package.open(INDEX, "w", force_zip64=True) as index:
                for start, length, url in places:
                    index.write(json.dumps({"offset": start, "length": length, "url": url}).encode() + b"\n")
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([len(places)], pa.int64())], ["path", "records"])

    return saved(pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
                 .mapInArrow(write, "path string, records long"), "packages")


def ranges(path: str) -> Iterator[tuple[int, int]]:
    """Stretches of whole records in a package, as positions in its file."""
    where, name = fs.FileSystem.from_uri(path)
    with where.open_input_file(name) as file:
        members = {m.name: m for m in directory(file, file.size())}
        begin = content_start(file, members[ARCHIVE])
        index = members[INDEX]
        start = end = 0
        for line in file.read_at(index.size, content_start(file, index)).splitlines():
            place = json.loads(line)
            if place["offset"] - start >= RANGE_BYTES:
                yield begin + start, begin + end
                start = place["offset"]
            end = place["offset"] + place["length"]
        if end > start:
            yield begin + start, begin + end


def records(path: str, start: int, end: int) -> Iterator[dict]:
    """The records in a stretch of a package."""
    where, name = fs.FileSystem.from_uri(path)
    with where.open_input_file(name) as file:
        data = file.read_at(end - start, start)
    while data:
        member = zlib.decompressobj(wbits=31)
        yield parsed(member.decompress(data))
        data = member.unused_data


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages whose ``path`` is given, see ``RECORD``."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = [{"path": path, "start": a, "end": b} for a, b in ranges(path)]
                if found:
                    yield pa.RecordBatch.from_pylist(found)

    spans = saved(packages.select("path").mapInArrow(locate, "path string, start long, end long"), "ranges")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                some = []
                for found in records(**span):
                    some.append(found)
                    if len(some) == 256:
                        yield pa.RecordBatch.from_pylist(some, schema)
                        some = []
                yield pa.RecordBatch.from_pylist(some, schema)

    # A range is a row of a few bytes and a task's worth of reading, so the number of tasks is set here.
    return spans.repartition(min(max(1, spans.count()), MOST_TASKS)).mapInArrow(read, RECORD)


def archived(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
             folder: str | None = None) -> DataFrame:
    """Archive ``pages`` under ``folder`` (by default a new one in the store) and return the list of packages.

    The payload is the page's UTF-8; NULL counts as empty.  Of pages with equal
    content of ``LEAST_REVISITED`` bytes or more the smallest id is written in
    full, and the others revisit it.  Pages without an id are always written in
    full, and so are rows that repeat the smallest id.
    """
    small_batches(pages)
    text = F.coalesce(F.col(f"`{html_col}`"), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        text.cast("binary").alias("payload"), F.sha2(text, 256).alias("payload_digest"))
    repeated = saved(rows.where(F.octet_length("payload") >= LEAST_REVISITED).groupBy("payload_digest")
                     .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-pages")
    known = rows.join(repeated, "payload_digest", "left")
    return write_packages(known.withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first"))),
                          folder or fresh_folder(pages.sparkSession, "archives"))
