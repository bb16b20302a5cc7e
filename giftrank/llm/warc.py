"""Pages in WARC archives, found again by an index.

Tasks write records one after another, each compressed by itself, and return an
index row for each: archive, offset, length, URL and digest. The index is
written when all tasks have succeeded. It names the archives that count, so a
repeated task leaves files behind that nobody reads. To read, the rows wanted
are sorted by place, near ones are fetched in one read, and records are cut
out of it.

Of pages with equal payloads, one is archived in full (``response``) and the
others refer to it (``revisit``).

Archives lie in any store that ``pyarrow.fs`` can open on every executor.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from giftrank.llm.batches import as_bytes, text_runs
from giftrank.session import ship_package

ARCHIVE_BYTES = 1 << 30  # an archive is closed beyond this size
READ_BYTES = 8 << 20  # most that is fetched in one read, unless one record is longer
GAP_BYTES = 64 << 10  # between records wanted, read along rather than skipped
SHARE_BYTES = 64 << 20  # of an archive that one task reads in order

RECORD = "urn:x-page:"
INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("id", pa.int64()),
                   ("url", pa.string()), ("digest", pa.string())])
PAGE = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def bare_digest(payload: bytes) -> str:
    """The SHA-1 in base32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit holds the page's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD}{'' if page is None else page}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{bare_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def read_record(record: bytes) -> tuple[int | None, str, int | None, str, int, bytes]:
    """Id, type, id referred to, digest and size of the payload, and what the
    record holds of it. Fails if a payload doesn't fit its digest."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and bare_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = int(http.decode().rsplit("Content-Length: ", 1)[1])
    page, refers_to = (fields.get(name, "")[1 + len(RECORD) : -1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return int(page) if page else None, fields["WARC-Type"], int(refers_to) if refers_to else None, digest, size, payload


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages(id, url, html)`` with ``refers_to``: the largest id among those
    with an equal payload, or null for that page itself, for a payload without
    copies and for one below ``least_bytes``. Counted per digest first, so that
    no task gets all copies."""
    keyed = pages.withColumn("key", F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)))
    copied = keyed.where("key is not null").groupBy("key").agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(copied, "key", "left").select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, fetched: dt.datetime | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive every page under ``folder``, a new one, and return the index.

    A null payload counts as empty. Without a URL the record has none. Pages
    without an id refer to a copy with one, or else are archived in full; rows
    that repeat the largest id of equal payloads all are. No pages give an
    empty index."""
    spark = pages.sparkSession
    ship_package(spark)
    date = (fetched or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(root, recursive=True)
        out = None
        try:
            for batch in text_runs(batches, column=2):
                found = []
                for page, url, payload, refers_to in zip(batch["id"].to_pylist(), batch["url"].to_pylist(), as_bytes(batch["html"]), batch["refers_to"].to_pylist()):
                    if out is None:
                        name, offset = f"{uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    record = make_record(page, url, payload, refers_to, date)
                    out.write(record)
                    found.append((name, offset, len(record), page, url, bare_digest(payload)))
                    offset += len(record)
                    if offset >= archive_bytes:
                        out.close()
                        out = None
                yield _batch(found, INDEX)
        finally:
            if out is not None:
                out.close()

    with_first_copies(rows, least_bytes).mapInArrow(write, from_arrow_schema(INDEX)).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX)).parquet(f"{folder}/index")


def spans(places: list[tuple[int, int]], most: int = READ_BYTES, gap: int = GAP_BYTES) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) pairs in groups that are read together."""
    group: list[tuple[int, int]] = []
    for offset, length in places:
        if group and (offset - sum(group[-1]) > gap or offset + length - group[0][0] > most):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_pages(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that ``index``, all of it or chosen rows, points to: see ``PAGE``.

    Digest and size are those of the full payload, also for a revisit, whose
    own ``payload`` is empty. ``payload=False`` checks payloads but leaves the
    column null."""
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        name, file = None, None
        for batch in batches:
            archives, offsets, lengths, urls = (batch[c].to_pylist() for c in ("archive", "offset", "length", "url"))
            at = 0
            while at < len(archives):
                end = at
                while end < len(archives) and archives[end] == archives[at]:
                    end += 1
                if archives[at] != name:
                    name, file = archives[at], store.open_input_file(f"{root}/{archives[at]}")
                for group in spans(list(zip(offsets[at:end], lengths[at:end]))):
                    start = group[0][0]
                    chunk = memoryview(file.read_at(sum(group[-1]) - start, start))
                    found = []
                    for offset, length in group:
                        page, *rest, body = read_record(chunk[offset - start : offset - start + length])
                        found.append((page, urls[at], *rest, body if payload else None))
                        at += 1
                    yield _batch(found, PAGE)

    share = F.floor(F.col("offset") / SHARE_BYTES)
    ordered = index.repartition("archive", share).sortWithinPartitions("archive", "offset")
    return ordered.select("archive", "offset", "length", "url").mapInArrow(read, from_arrow_schema(PAGE))
