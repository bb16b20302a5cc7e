"""Archives are read back as they were written. Pages are made up for the tests."""

import base64
import gzip
import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from giftrank.llm import warc


def page_rows():
    pages = [(n, f"http://example.com/{n}", f"<p>page {n}\r\n\r\n{'ä' * n}") for n in range(40)]
    pages += [(100 + n, "http://example.com/\r\nWARC-Type: x y", "<p>copy") for n in range(30)]
    return pages + [(200, None, None), (201, "", ""), (202, "http://example.com/é", "x" * 300_000)]


def test_round_trip(spark):
    folder = f"{tempfile.mkdtemp(prefix='warc-test-')}/new"
    pages = spark.createDataFrame(page_rows(), "page_id long, url string, html string").withColumn("offset", F.lit("clash"))
    index = warc.write_archives(pages.repartition(3), folder, archive_bytes=3000)
    found = {r.id: r for r in warc.read_pages(index, folder).collect()}
    assert len(found) == len(page_rows())
    for page, url, html in page_rows():
        body = (html or "").encode()
        last = max(p for p, _, h in page_rows() if (h or "") == (html or ""))
        row = found[page]
        assert (row.url, row.payload_bytes) == (url, len(body))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if page == last else ("revisit", last))
        assert bytes(row.payload) == (body if page == last else b"")
    some = warc.read_pages(warc.read_index(spark, folder).where("id % 7 = 3"), folder, payload=False).collect()
    assert {r.id for r in some} == {p for p, *_ in page_rows() if p % 7 == 3} and all(r.payload is None for r in some)


def test_archives_are_plain_warc_files(spark):
    folder = f"{tempfile.mkdtemp(prefix='warc-test-')}/new"
    pages = spark.createDataFrame([(5, "http://a.example/", "<p>hi")], "page_id long, url string, html string")
    warc.write_archives(pages, folder)
    text = gzip.decompress(next(Path(folder, "archives").iterdir()).read_bytes())
    head, http, body = text.split(b"\r\n\r\n")[:3]
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"\r\nWARC-Target-URI: http://a.example/" in head
    assert body == b"<p>hi" and f"Content-Length: {len(http) + 4 + len(body)}".encode() in head
    assert text.endswith(b"<p>hi\r\n\r\n")


def test_missing_ids_small_payloads_and_no_pages(spark):
    rows = [(None, None, "same"), (1, None, "same"), (2, None, "same"), (None, None, "lone"), (None, None, "lone"), (3, None, ""), (4, None, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = lambda pages, **more: sorted(
        ((r.id or 0, r.record_type, r.refers_to or 0) for r in warc.read_pages(warc.write_archives(pages, folder, **more), folder).collect())
    ) if (folder := f"{tempfile.mkdtemp(prefix='warc-test-')}/new") else None
    assert read(pages, least_bytes=1) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 2), (1, "revisit", 2), (2, "response", 0), (3, "response", 0), (4, "response", 0)
    ]
    assert read(pages.limit(0)) == []


def test_near_records_are_read_together():
    places = [(0, 10), (10, 10), (25, 5), (100, 10), (110, 200), (310, 1)]
    assert list(warc.spans(places, most=100, gap=5)) == [places[:3], places[3:4], places[4:5], places[5:]]
