"""Web archives (WARC) of pages: written with repeats as revisits, indexed, and read by byte ranges.

An archive file is a plain sequence of records, so Spark's own writer makes
it, with its protection against half-written files.  The index holds each
record's place, URL and digest.  Selected records are then sorted by place,
and neighbouring ranges are read together.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are always stored in full.
SHARED_BYTES = 100
#: Ranges with a smaller gap are read at once, up to READ_BYTES.
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 23

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "


def write_archives(pages: DataFrame, path: str, fetched: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per page to uncompressed WARC files in the new folder ``path``.

    Of equal payloads of at least ``SHARED_BYTES`` bytes, the page with the
    smallest id is stored in full and the others refer to it.  A null page is
    empty.  Rows with the same id and payload are all stored in full.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
                        F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]+", "").alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (rows.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = rows.join(shared, "digest", "left")
    again = F.coalesce(F.col("key") != F.col("first"), F.lit(False))
    size = F.octet_length("html")
    http = F.concat(F.lit(_HTTP), size.cast("string"), F.lit(_END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.lit(fetched)),
        F.when(again, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
                               line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def _open(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return store.open_input_file(name)


def _headers(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in lines)}


_INDEX = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("record_id", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.string())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            rows = []
            with _open(path) as raw:
                file = io.BufferedReader(raw, 1 << 20)
                at = 0
                while first := file.readline():
                    if not first.startswith(b"WARC/"):
                        raise ValueError(f"no record at byte {at} of {path}")
                    lines, size = [], len(first)
                    while (line := file.readline()).strip():
                        lines.append(line)
                        size += len(line)
                    head = _headers(lines)
                    length = size + len(line) + int(head["content-length"])
                    rows.append({"path": path, "offset": at, "length": length, "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
                                 "digest": head.get("warc-payload-digest"), "record_id": head["warc-record-id"], "refers_to": head.get("warc-refers-to")})
                    at += length + len(_END)
                    file.seek(at)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=_INDEX)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: path, offset, length, url, digest, record_id, record_type and refers_to."""
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(_scan, "path string, offset long, length long, url string, digest string, record_id string, record_type string, refers_to string")


def byte_ranges(places: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Joins sorted (offset, length) places into ranges to read: start, end, and how many places each covers."""
    start = end = n = 0
    for offset, length in places:
        if n and (offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield start, end, n
            n = 0
        if not n:
            start, end = offset, offset
        end, n = max(end, offset + length), n + 1
    if n:
        yield start, end, n


_PAYLOADS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("digest", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, at = batch.to_pylist(), 0
        while at < len(rows):
            path = rows[at]["path"]
            own = [r for r in rows[at:] if r["path"] == path]
            at += len(own)
            with _open(path) as file:
                done = 0
                for start, end, n in byte_ranges([(r["offset"], r["length"]) for r in own]):
                    data, out = file.read_at(end - start, start), []
                    for r in own[done:done + n]:
                        record = data[r["offset"] - start:r["offset"] - start + r["length"]]
                        _, http, payload = record.split(_END.encode(), 2)
                        size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
                        out.append({k: r[k] for k in ("record_id", "record_type", "refers_to", "url", "digest")}
                                   | {"payload_bytes": size, "payload": payload if r["record_type"] == "response" else None})
                    done += n
                    yield pa.RecordBatch.from_pylist(out, schema=_PAYLOADS)


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, with their payload (null for a revisit, whose size and digest are those of the full payload)."""
    ordered = index.repartitionByRange("path", "offset").sortWithinPartitions("path", "offset")
    return ordered.mapInArrow(_fetch, "record_id string, record_type string, refers_to string, url string, digest string, payload_bytes long, payload binary")


def stored_pages(index: DataFrame) -> DataFrame:
    """Per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to and url; stored payloads are measured again."""
    number = lambda c: F.nullif(F.regexp_extract(c, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    full = F.col("payload").isNotNull()
    return read_records(index).select(
        number("record_id").alias("page_id"), F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.regexp_replace("digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"), "url")
