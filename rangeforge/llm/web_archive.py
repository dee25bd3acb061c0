"""Write web pages as WARC archives and read archives back as rows of chunks.

A payload is never held whole by a Python worker: it travels as numbered chunks, each a
segment record of its own in the archive (``WARC-Segment-Number``), and every chunk read
back carries the size and SHA-1 digest of the payload up to its end. Payloads that repeat
are stored once; the other records revisit them.

Archives are gzip files written and read by Spark, so they can lie in any store it reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangeforge.llm.common import stored
from rangeforge.session import ship_package

#: Payload bytes of one record; longer payloads are cut into segments.
CHUNK_BYTES = 1 << 20
#: Shorter payloads are stored every time, as a reference would hardly be smaller.
LEAST_SHARED = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = "record_id string, type string, refers_to string, chunk int, last boolean, bytes_so_far long, sha1_so_far string, data binary"


def shared_payloads(pages: DataFrame, least: int = LEAST_SHARED, id_col: str = "page_id", text_col: str = "html") -> DataFrame:
    """Pages whose payload another page with a larger id holds too: ``record``, ``sha1`` and ``refers_to``.

    Payloads count as equal when their size and SHA-1 digest agree. Copies of the page
    with the largest id keep their payload.
    """
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    known = stored(pages.select(F.col(id_col).cast("long").alias("record"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("sha1")).where(F.col("size") >= least), "payloads")
    keepers = known.groupBy("sha1", "size").agg(F.max("record").alias("refers_to"), F.min("record").alias("least")).where("least < refers_to")
    return stored(known.join(keepers.drop("least"), ["sha1", "size"]).where("record < refers_to").select("record", "sha1", "refers_to").distinct(), "revisits")


def archive_records(pages: DataFrame, revisits: DataFrame, chunk_bytes: int = CHUNK_BYTES, id_col: str = "page_id", text_col: str = "html", url_col: str = "url") -> DataFrame:
    """The text of every WARC record without its last line break, segments of a payload in order.

    Each row gives a record, also rows that share an id. A null payload counts as empty, and a null url is left out.
    """
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    named = pages.select(F.col(id_col).cast("long").alias("record"), F.regexp_replace(url_col, r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    marked = named.join(revisits.withColumnsRenamed({"record": "of", "sha1": "same"}), (F.col("record") == F.col("of")) & (F.col("sha1") == F.col("same")), "left")
    size = F.octet_length("payload")
    last = F.when(F.col("refers_to").isNotNull() | (size == 0), 0).otherwise(F.floor((size - 1) / chunk_bytes)).cast("int")
    stored_part = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(stored_part, i * chunk_bytes + 1, F.lit(chunk_bytes)))
    rows = marked.select("record", "url", "sha1", "refers_to", size.alias("size"), last.alias("last"), F.posexplode(chunks).alias("chunk", "data"))
    return rows.select(_record().alias("value"))


def _record() -> Column:
    """One record from (record, url, sha1, refers_to, size, last, chunk, data)."""
    first, revisit, cut = F.col("chunk") == 0, F.col("refers_to").isNotNull(), F.col("last") > 0

    def name(column: str, part: Column | None = None) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), part if part is not None else F.lit(""), F.lit(">"))

    def header(key: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))).otherwise("")
    headers = [
        header("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        header("WARC-Record-ID", F.when(first, name("record")).otherwise(name("record", F.concat(F.lit(":"), F.col("chunk").cast("string"))))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1")), first),
        header("WARC-Profile", F.lit(_PROFILE), revisit),
        header("WARC-Refers-To", name("refers_to"), revisit),
        header("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"), cut),
        header("WARC-Segment-Origin-ID", name("record"), ~first),
        header("WARC-Segment-Total-Length", F.col("size").cast("string"), cut & (F.col("chunk") == F.col("last"))),
        header("Content-Type", F.lit("application/http; msgtype=response"), first),
        header("Content-Length", (F.octet_length(http) + F.octet_length("data")).cast("string")),
    ]
    return F.concat(F.lit("WARC/1.1\r\n"), *headers, F.lit("\r\n"), http, F.col("data").cast("string"), F.lit("\r\n"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzip WARC files into the new folder ``path``, one file per task.

    Compression takes most of the time, so its fastest level is used.
    """
    records.write.option("lineSep", "\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The records of all archives under ``path``, as rows of payload chunks.

    ``record_id``, ``type`` and ``refers_to`` name the record; segments belong to the record
    that they continue and follow it in the same file. ``bytes_so_far`` and ``sha1_so_far``
    cover the payload up to the end of the chunk, so those of the ``last`` chunk are the
    payload's own; for revisits they are those that the record states. Without ``with_data``
    the payload bytes stay behind. Archives must be whole, and compressed ones are read by
    one task each.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader(chunk_bytes)
        for batch in batches:
            yield from _as_batches(reader.feed(b"\n".join(batch.column(0).to_pylist()) + b"\n"), with_data)
        reader.close()

    return lines.mapInArrow(chunks, _CHUNK)


def _as_batches(rows: Iterator[tuple], with_data: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a few chunks' size."""
    held, size = [], 0
    for row in rows:
        held.append(row if with_data else (*row[:-1], None))
        size += len(row[-1])
        if size >= 4 * CHUNK_BYTES:
            yield _batch(held)
            held, size = [], 0
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary())
    names = [c.split()[0] for c in _CHUNK.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


class ArchiveReader:
    """Turns a stream of WARC bytes into payload chunks, holding one chunk at a time."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES) -> None:
        self._chunk_bytes = chunk_bytes
        self._waiting = bytearray()
        self._left: int | None = None
        self._headers: dict[str, str] = {}
        self._record: tuple[str, str, str | None] = ("", "", None)
        self._chunk = self._size = 0
        self._digest = hashlib.sha1()

    def feed(self, data: bytes) -> Iterator[tuple]:
        """Take the next bytes and return the chunks that they complete."""
        waiting = self._waiting
        waiting += data
        while True:
            if self._left is None:
                while waiting[:2] == b"\r\n":
                    del waiting[:2]
                end = waiting.find(b"\r\n\r\n")
                if end < 0:
                    return
                self._open(bytes(waiting[:end]))
                del waiting[: end + 4]
            size = min(self._left, self._chunk_bytes)
            if len(waiting) < size:
                return
            part = bytes(waiting[:size])
            del waiting[:size]
            self._left -= size
            yield self._next(part)
            if not self._left:
                self._left = None

    def close(self) -> None:
        """Fail if the stream ended within a record."""
        if self._left is not None or self._waiting.strip():
            raise ValueError("the archive ends within a record")

    def _open(self, head: bytes) -> None:
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:80]!r}")
        self._headers = headers = _fields(lines)
        self._left = int(headers["content-length"])
        if headers["warc-type"] == "continuation":
            if headers.get("warc-segment-origin-id") != self._record[0]:
                raise ValueError("a segment does not follow the record that it continues")
            return
        self._record = (headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"))
        self._chunk = self._size = 0
        self._digest = hashlib.sha1()

    def _next(self, data: bytes) -> tuple:
        headers = self._headers
        last = not self._left and ("warc-segment-number" not in headers or "warc-segment-total-length" in headers)
        http: dict[str, str] = {}
        if self._chunk == 0 and headers.get("content-type", "").startswith("application/http"):
            head, _, data = data.partition(b"\r\n\r\n")
            http = _fields(head.decode("latin-1").split("\r\n")[1:])
        self._digest.update(data)
        self._size += len(data)
        size, digest = self._size, self._digest.hexdigest()
        if self._record[1] == "revisit":
            size = int(http.get("content-length", size))
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        self._chunk += 1
        return (*self._record, self._chunk - 1, last, size, digest, data)


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {key.strip().lower(): value.strip() for key, value in pairs}
