import hashlib
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from tapline.llm import archives


class Ranges:
    """An open file that counts what is read of it."""

    def __init__(self, data):
        self.data, self.read = data, 0

    def read_at(self, n, at):
        self.read += n
        return self.data[at : at + n]


def test_pages_come_back_whole(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 3000)
    long, same = "é<p>\r\n\r\n" * 9000, "x" * 100
    rows = [(5, "http://a/?q=1 2", same), (3, "http://b\r\nX: y", same), (9, None, same), (1, "u", None), (2, "u", ""), (4, "u", "y" * 99),
            (6, "u", "y" * 99), (7, "u", long), (8, "u", long), (None, "u", same)] + [(i, f"http://c/{i}", f"{i} " * 99) for i in range(10, 90)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, payload string").repartition(4)
    packages = archives.archived(df)
    got = archives.read_packages(packages).collect()
    assert sum(r.records for r in packages.collect()) == len(got) == len(rows)
    first = {same: 3, long: 7}
    texts = {r[0]: r[2] or "" for r in rows}
    for r in got:
        data = texts[r.page_id].encode()
        refers = first.get(texts[r.page_id]) if r.page_id is not None else None
        refers = None if refers == r.page_id else refers
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers) if refers else ("response", None))
        assert r.payload is None if refers else bytes(r.payload) == data
    urls = {r.page_id: r.url for r in got}
    assert urls[5] == "http://a/?q=1%202" and urls[9] is None and "\n" not in urls[3]


def test_packages_are_zip_files_with_stored_members(spark):
    df = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    path = archives.archived(df).first().path
    data = spark.read.format("binaryFile").load(path).first().content
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        assert package.testzip() is None
        assert {(i.filename, i.compress_type) for i in package.infolist()} == {(archives.ARCHIVE, 0), (archives.INDEX, 0)}
    assert archives.read_packages(archives.archived(df.limit(0))).count() == 0


def test_directory_is_found_without_reading_members(monkeypatch):
    out = io.BytesIO()
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1000)  # everything beyond needs the ZIP64 fields
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("big", bytes(3_000_000))
        package.writestr("packed", b"text " * 500, zipfile.ZIP_DEFLATED)
        package.writestr("late", b"found")
        package.comment = b"PK a comment"
    file = Ranges(out.getvalue())
    members = {m.name: m for m in archives.directory(file, len(file.data))}
    assert members["big"].size == 3_000_000 and members["late"].header > 3_000_000
    assert file.read_at(5, archives.content_start(file, members["late"])) == b"found"
    assert file.read < 100_000
    with pytest.raises(ValueError, match="compressed"):
        archives.content_start(file, members["packed"])
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.directory(Ranges(b"no"), 2)
