"""Archives are written, read back and compared with the pages."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from rangeforge.llm import web_archive
from rangeforge.llm.web_archive import ArchiveReader


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: shared, long, empty, missing and ones that look like archive records."""
    long = "".join(f"<p>é€{i}</p>" for i in range(900))
    found = {i: f"<html>{i}</html>" for i in range(30)}
    found |= {30: None, 31: "", 32: long, 33: long, 34: long, 35: "short", 36: "short", 37: "x" * 70_000}
    found |= {38: "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 40, 39: "\n\r\n\r\n", 40: "\r\n" * 900}
    return found


def test_pages_come_back(spark, pages, tmp_path):
    # The extra columns share their names with columns that the operator makes itself.
    rows = [(i, f"http://a.example/{i} x" if i % 5 else None, html, "s", 3) for i, html in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string, chunk int").repartition(3)
    path = str(tmp_path / "archives")
    web_archive.write_archives(web_archive.archive_records(table, web_archive.shared_payloads(table), chunk_bytes=1001), path)
    chunks = web_archive.read_chunks(spark, path).collect()
    by_record: dict[str, list] = {}
    for c in chunks:
        by_record.setdefault(c["record_id"], []).append(c)
    assert len(by_record) == len(pages)
    for i, html in pages.items():
        own = sorted(by_record[f"<urn:page:{i}>"], key=lambda c: c["chunk"])
        payload = (html or "").encode()
        last = own[-1]
        assert [c["last"] for c in own] == [False] * (len(own) - 1) + [True]
        assert (last["bytes_so_far"], last["sha1_so_far"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        if i in (32, 33):
            assert (last["type"], last["refers_to"], bytes(last["data"])) == ("revisit", "<urn:page:34>", b"")
            continue
        assert (last["type"], last["refers_to"]) == ("response", None)
        assert b"".join(bytes(c["data"]) for c in own) == payload
        assert max(len(c["data"]) for c in own) <= 1001
        size = 0
        for c in own:
            size += len(c["data"])
            assert c["sha1_so_far"] == hashlib.sha1(payload[:size]).hexdigest()


def test_pages_with_one_id_and_no_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    table = spark.createDataFrame([(1, "u", "y" * 2000), (1, "u", "y" * 2000), (None, None, "y" * 2000), (1, "u", "z")], schema)
    for name, rows, expected in (("a", table, 4), ("b", table.limit(0), 0)):
        path = str(tmp_path / name)
        web_archive.write_archives(web_archive.archive_records(rows, web_archive.shared_payloads(rows)), path)
        found = web_archive.read_chunks(spark, path).collect()
        assert [c["type"] for c in found] == ["response"] * expected


def test_plain_archives_of_other_writers(spark, tmp_path):
    """Invented records: other types, no HTTP head, several gzip members in one file."""
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 9\r\n\r\na: b\r\n\r\n\n\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Length: 4\r\n\r\n\xff\x00\n\n\r\n\r\n",
    ]
    os.mkdir(tmp_path / "in")
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = web_archive.read_chunks(spark, str(tmp_path / "in")).collect()
    assert [(c["record_id"], c["type"], bytes(c["data"])) for c in found] == [("<urn:uuid:1>", "warcinfo", b"a: b\r\n\r\n\n"), ("<urn:uuid:2>", "resource", b"\xff\x00\n\n")]


def test_broken_archives_are_errors():
    reader = ArchiveReader()
    list(reader.feed(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 50\r\n\r\ncut"))
    with pytest.raises(ValueError, match="ends within"):
        reader.close()
    with pytest.raises(ValueError, match="not the start"):
        list(ArchiveReader().feed(b"HTTP/1.1 200 OK\r\n\r\n"))
