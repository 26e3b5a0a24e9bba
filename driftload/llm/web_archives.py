"""WARC archives of web pages, written by Spark's text writer and read as a chunk table.

A page becomes a `response` record, or a `revisit` record if another page holds the same
payload. Payloads over a segment's length continue in `continuation` records, so no
record outgrows a bounded buffer. Files are compressed as a whole and read from start to
end by one task each; the reader keeps one chunk and a running SHA-1, never a whole record.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.frames import new_folder, saved, small_or_shuffled

SEGMENT_CHARS = 1 << 20
CHUNK_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = "page_id long, chunk_no int, record_type string, refers_to long, payload_bytes long, payload_digest string, last boolean, data binary"


def _base32(sha1_hex: Column) -> Column:
    """Base-32 digits (RFC 4648) of a SHA-1 in hexadecimal; 10 of its digits make 8."""
    parts = [F.lpad(F.conv(F.substring(sha1_hex, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines: Column | None) -> Column:
    """Header lines with their line ends; null ones are left out."""
    return F.concat(*(F.coalesce(F.concat(x, F.lit("\r\n")), F.lit("")) for x in lines), F.lit("\r\n"))


def _named(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def write_archives(pages: DataFrame, folder: str, segment_chars: int = SEGMENT_CHARS) -> None:
    """Write one WARC record per page to gzipped files in `folder`.

    Of pages with equal payloads the one with the largest page_id is the response and
    the others revisit it. Null html is an empty payload. Rows that repeat page_id and
    payload have the same role; a row without page_id is a response of its own.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    digests = saved(pages.select("page_id", "sha1"), "digests")
    largest = saved(digests.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")), "largest")
    revisits = saved(
        digests.join(small_or_shuffled(saved(largest.where("n > 1").drop("n"), "shared")), "sha1")
        .where("page_id < refers_to")
        .distinct(),
        "revisits",
    )
    pages = pages.join(small_or_shuffled(revisits), ["page_id", "sha1"], "left")

    revisit = F.col("refers_to").isNotNull()
    segments = F.when(revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("payload") / segment_chars))).cast("int")
    parts = pages.withColumn("segments", segments).withColumn("segment", F.explode(F.expr("sequence(1, segments)")))
    first, many = F.col("segment") == 1, F.col("segments") > 1
    http = _lines(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _named("Content-Length", F.octet_length("payload")),
    )
    body = F.when(revisit, "").when(~many, F.col("payload"))
    body = body.otherwise(F.substring(F.col("payload"), (F.col("segment") - 1) * segment_chars + 1, F.lit(segment_chars)))
    parts = parts.withColumn("block", F.concat(F.when(first, http).otherwise(""), body))
    uri = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    head = _lines(
        F.lit("WARC/1.1"),
        _named("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        F.when(first, _named("WARC-Record-ID", uri("page_id"))).otherwise(
            F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("segment"), F.lit(">"))
        ),
        _named("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(first, _named("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))),
        F.when(first, _named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("sha1"))))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(revisit, _named("WARC-Refers-To", uri("refers_to"))),
        F.when(many, _named("WARC-Segment-Number", F.col("segment"))),
        F.when(~first, _named("WARC-Segment-Origin-ID", uri("page_id"))),
        F.when(~first & (F.col("segment") == F.col("segments")), _named("WARC-Segment-Total-Length", F.octet_length("payload") + F.octet_length(http))),
        F.when(first, F.lit("Content-Type: application/http; msgtype=response")),
        _named("Content-Length", F.octet_length("block")),
    )
    records = parts.select(F.concat(head, "block").alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


class _Reader:
    """Reads WARC records line by line and returns their payloads as chunks."""

    def __init__(self, with_data: bool, chunk_bytes: int) -> None:
        self.with_data, self.chunk_bytes = with_data, chunk_bytes
        self.head: dict[str, str] = {}
        self.left = self.gap = 0
        self.in_http = False

    def lines(self, lines: list[bytes]) -> Iterator[tuple]:
        for line in lines:
            if self.gap:  # the two line ends after a block
                self.gap -= len(line) + 1
            elif not self.left:
                yield from self.header(line.rstrip(b"\r"))
            else:
                line += b"\n"
                self.gap = max(0, 4 - (len(line) - self.left)) if len(line) >= self.left else 0
                part = line[: self.left]
                self.left -= len(part)
                yield from self.block(part)

    def header(self, line: bytes) -> Iterator[tuple]:
        if line:
            name, _, value = line.decode().partition(": ")
            self.head[name] = value
            return
        head, self.head = self.head, {}
        self.left = int(head["Content-Length"])
        self.total = int(head.get("WARC-Segment-Total-Length", 0))
        self.open = "WARC-Segment-Number" in head and not self.total
        if head["WARC-Type"] != "continuation":
            number = lambda name: int(x) if (x := head.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
            self.page, self.refers_to, self.kind = number("WARC-Record-ID"), number("WARC-Refers-To"), head["WARC-Type"]
            self.declared = head["WARC-Payload-Digest"].removeprefix("sha1:")
            self.in_http, self.size, self.chunk, self.sha1 = True, 0, 0, hashlib.sha1()
            self.held: list[bytes] = []
            self.holds = 0
        if not self.left:
            self.gap = 4
            yield from self.block(b"")

    def block(self, part: bytes) -> Iterator[tuple]:
        if self.in_http:
            name, _, value = part.decode().rstrip().partition(": ")
            if name == "Content-Length":
                self.length = int(value)
            self.in_http = bool(name)
            part = b""
        while self.holds + len(part) > self.chunk_bytes:
            cut = self.chunk_bytes - self.holds
            self.hold(part[:cut])
            part = part[cut:]
            yield self.row(last=False)
        self.hold(part)
        if not self.left and not self.open:
            yield self.row(last=True)

    def hold(self, part: bytes) -> None:
        self.sha1.update(part)
        self.size += len(part)
        self.holds += len(part)
        if self.with_data:
            self.held.append(part)

    def row(self, last: bool) -> tuple:
        data, self.held, self.holds = b"".join(self.held), [], 0
        self.chunk += 1
        revisit = self.kind == "revisit"
        digest = self.declared if revisit else b32encode(self.sha1.digest()).decode()
        size = self.length if revisit else self.size
        return self.page, self.chunk - 1, self.kind, self.refers_to, size, digest, last, data if self.with_data else None


def read_archives(spark: SparkSession, folder: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Payloads as rows of bounded chunks: page_id, chunk_no, record_type, refers_to, ..., data.

    payload_bytes and payload_digest (SHA-1, base 32) cover the payload up to and with
    the chunk, so the row marked `last` has those of the whole payload. A revisit has one
    row with the length and digest that it declares. Without `with_data`, data is null.
    """
    names = [x.split()[0] for x in _CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, held = _Reader(with_data, chunk_bytes), [], 0
        for batch in batches:
            for row in reader.lines(batch.column(0).cast(pa.binary()).to_pylist()):
                rows.append(row)
                held += 200 + len(row[-1] or b"")
                if held > 4 * CHUNK_BYTES:
                    yield to_batch(rows)
                    rows, held = [], 0
        if rows:
            yield to_batch(rows)

    return spark.read.option("lineSep", "\n").text(folder).mapInArrow(run, _CHUNKS)


def archive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Archive a corpus folder's pages, and describe each page's record as read back."""
    target = new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    records = read_archives(spark, target, with_data=False).where("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
