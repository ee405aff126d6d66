"""Write web pages to WARC archives and read them back.

Payloads travel in chunked transfer framing. Long records are written in segments: a first record and its
continuations, which name the first record as their origin. Reading groups continuations by origin, orders them
by segment number, checks the stated total length and removes the chunk framing. A payload that several pages
share is stored once; the others are revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .text import table

SEGMENT_BYTES = 64 * 1024  # longest block of one record
CHUNK_BYTES = 16 * 1024
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000  # bounds what a reading task holds
CAPTURED = "2025-01-01T00:00:00Z"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = ("record_id string, type string, page_id string, refers_to string, payload_digest string, "
           "segment int, total_length long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame a payload for chunked transfer."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken or incomplete."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        try:
            size = int(framed[at:end].split(b";")[0], 16) if end > at else -1
        except ValueError:
            return None
        if size < 0:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(framed[end + 2:end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) < size or framed[at - 2:at] != b"\r\n":
            return None


def _record(headers: dict, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def records_of(page_id: str | None, url: str | None, digest: str, payload: bytes | None, refers_to: tuple | None,
               segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The WARC records of one page; a page that refers to another has one record and no payload."""
    record_id = f"<urn:page:{page_id}:{digest}>"
    uri = None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    head = {"WARC-Type": "response", "WARC-Record-ID": record_id, "WARC-Date": CAPTURED, "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record(head | {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to[0]}:{digest}>",
                              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")
        return
    block = _HTTP + chunked(payload or b"")
    if len(block) <= segment_bytes:
        yield _record(head, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        own = head if number == 1 else {"WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}:{number}>",
                                        "WARC-Date": CAPTURED, "WARC-Segment-Origin-ID": record_id}
        total = len(block) if number == len(starts) else None
        yield _record(own | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total},
                      block[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) as compressed archives under ``path``.

    Among pages with equal payloads of at least ``MIN_REVISIT_BYTES``, those with the largest page_id hold it and the
    others revisit it. NULL html is an empty payload; a NULL page_id counts as smaller than any other.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    read = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    holders = (read.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
               .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    told = read.join(holders, "digest", "left")
    other = F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id"))
    told = told.select(F.col("page_id").cast("string"), "url", "digest", F.when(~other, F.col("payload")).alias("payload"),
                       F.when(other, F.col("holder")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch.page_id, batch.url, batch.digest, batch.payload, batch.refers_to, strict=True)
            yield pd.DataFrame({"record": [r for page, url, digest, body, ref in rows for r in records_of(
                page, url, digest, body, None if ref is None else (ref,), segment_bytes)]})

    records = told.mapInPandas(write, "record binary").select(F.col("record").cast("string").alias("value"))
    (records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict, bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive stream."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        headers = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers.get("content-length", 0)))


def read_records(spark, path: str) -> DataFrame:
    """All records of the archives under ``path``. Continuations have their origin's id as ``record_id``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch.content:
                stream = io.BytesIO(content)
                found = [(h.get("warc-segment-origin-id", h.get("warc-record-id")), h.get("warc-type"), h.get("page-id"),
                          h.get("warc-refers-to"), h.get("warc-payload-digest", "").removeprefix("sha1:"),
                          int(h["warc-segment-number"]) if "warc-segment-number" in h else None,
                          int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None, block)
                         for h, block in parse(io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream)]
                frame = pd.DataFrame(found, columns=[c.split()[0] for c in _RECORD.split(", ")])
                yield frame.astype({"segment": "Int32", "total_length": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(rows, _RECORD)


@F.pandas_udf(BinaryType())
def _payload(blocks: pd.Series) -> pd.Series:
    def body(parts):
        return unchunked(b"".join(parts).partition(b"\r\n\r\n")[2])
    return blocks.map(body)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole response payloads: record_id, page_id, status and payload.

    ``status`` is ``ok``, ``missing segment``, ``wrong length`` or ``broken framing``; the payload is NULL unless ok.
    Segments may lie in any archive and order. A record archived n times comes back n times.
    """
    whole = records.filter("segment IS NULL AND type = 'response'").select(
        "record_id", "page_id", F.lit("ok").alias("status"), F.array("block").alias("blocks"), F.lit(1).alias("copies"))
    single = (records.filter("segment IS NOT NULL").groupBy("record_id", "segment")
              .agg(F.first("block").alias("block"), F.max("page_id").alias("page_id"),
                   F.max("total_length").alias("total_length"), F.count(F.lit(1)).alias("n")))
    joined = single.groupBy("record_id").agg(
        F.max("page_id").alias("page_id"), F.max("total_length").alias("total"), F.max("segment").alias("last"),
        F.count(F.lit(1)).alias("found"), F.sum(F.length("block")).alias("bytes"), F.max("n").cast("int").alias("copies"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    status = (F.when(F.col("total").isNull() | (F.col("found") != F.col("last")), "missing segment")
              .when(F.col("total") != F.col("bytes"), "wrong length").otherwise("ok"))
    segmented = joined.select("record_id", "page_id", status.alias("status"), F.col("parts.block").alias("blocks"), "copies")
    read = whole.unionByName(segmented).withColumn("payload", F.when(F.col("status") == "ok", _payload("blocks")))
    framed = F.when((F.col("status") == "ok") & F.col("payload").isNull(), "broken framing").otherwise(F.col("status"))
    return (read.withColumn("status", framed).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("record_id", "page_id", "status", "payload"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Size and digest of every archived page's payload, revisits resolved through the record they refer to."""
    responses = reassemble(records).filter("status = 'ok'").select(
        "record_id", "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    revisits = records.filter("type = 'revisit'").select("page_id", F.col("refers_to").alias("record_id"))
    held = responses.groupBy("record_id").agg(F.first("payload_bytes").alias("payload_bytes"),
                                              F.first("payload_digest").alias("payload_digest"),
                                              F.first("page_id").alias("refers_to"))
    found = revisits.join(held, "record_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to")
    own = responses.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
                           F.lit(None).cast("string").alias("refers_to"))
    both = own.unionByName(found)
    return both.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archive_pages(spark, folder: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    from uuid import uuid4

    from ..session import table_path

    path = table_path(spark, f"warc/{uuid4().hex}")
    write_archives(table(spark, folder, "pages"), path)
    return archived_pages(read_records(spark, path))
