"""Web archives (WARC 1.1): pages written as records, and records read back into whole payloads.

A page is one HTTP response in chunked transfer framing.  A response longer than a segment
continues in further records, which name the first one and their place after it.  A payload
that another page already holds becomes a ``revisit`` record without a body.

Reading brings segments together by the record they continue, puts them in order, checks the
total length, takes off the chunk framing and lets revisits refer to the page that they repeat.

Defined cases: a null payload is empty; null addresses and page numbers are left out of the
record and come back as null; a page stored twice keeps both records; an empty table gives an
empty archive; a record with missing segments or broken framing comes back with ``damage``
saying so and a null payload.  Archives may be gzipped, whole or record by record.
"""

from __future__ import annotations

import gzip
import io
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.session import materialize, scratch_root, ship_package

SEGMENT_BYTES = 1 << 16  # content of a record; with RECORDS_PER_FILE this bounds a file, which a task reads whole
RECORDS_PER_FILE = 1 << 12
CHUNK_BYTES = 1 << 13
HELD_BYTES = 1 << 22  # content that a reading task passes on at a time
LEAST_SHARED_BYTES = 100  # shorter payloads are stored again, as a revisit record would be no smaller
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n"
_PAGE_TYPES = {"response", "revisit", "continuation"}
_RECORD = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                     ("stated_digest", pa.string()), ("origin", pa.string()), ("segment", pa.int64()),
                     ("total", pa.int64()), ("block", pa.binary())])


def payload_digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


# ---- writing ----

def mark_repeats(pages: DataFrame) -> DataFrame:
    """Add ``payload``, ``digest`` and ``record_type``: a payload's smallest page number holds it, the rest revisit it."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", payload_digest("payload"))
    shared = (pages.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
              .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
              .where((F.col("copies") > 1) & F.col("first").isNotNull()).drop("copies"))
    repeated = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (pages.join(shared, "digest", "left")
            .withColumn("record_type", F.when(repeated, "revisit").otherwise("response")).drop("first"))


def record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """One record without the two line ends that close it."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers if value is not None),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + 2 * _END + block


def in_chunks(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def page_records(page: dict, date: str) -> Iterator[bytes]:
    """The records that store one page."""
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"])
    number = page["page_id"] and quote(page["page_id"])
    head = [("WARC-Date", date), ("WARC-Target-URI", url), ("Page-Number", number)]
    name = f"<urn:uuid:{uuid.uuid4()}>"
    digest = ("WARC-Payload-Digest", f"sha256:{page['digest']}")
    content = ("Content-Type", "application/http; msgtype=response")
    if page["record_type"] == "revisit":
        yield record([("WARC-Type", "revisit"), ("WARC-Record-ID", name), *head, digest, ("WARC-Profile", REVISIT),
                      content], b"HTTP/1.1 200 OK\r\n\r\n")
        return
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
            + in_chunks(page["payload"]))
    blocks = [http[i:i + SEGMENT_BYTES] for i in range(0, len(http), SEGMENT_BYTES)]
    first = ("WARC-Segment-Number", 1 if len(blocks) > 1 else None)
    yield record([("WARC-Type", "response"), ("WARC-Record-ID", name), *head, digest, first, content], blocks[0])
    for number, block in enumerate(blocks[1:], 2):
        total = len(http) if number == len(blocks) else None
        yield record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), *head,
                      ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", number),
                      ("WARC-Segment-Total-Length", total)], block)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives into a new folder; ``date`` is the crawl's."""
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [r for page in batch.to_pylist() for r in page_records(page, date)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    rows = mark_repeats(pages).withColumn("page_id", F.col("page_id").cast("string"))
    (rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


# ---- reading ----

def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of every record in one file."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no record starts here: {line[:40]!r}")
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


def read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The archives' whole records, or those that are segments of longer ones (``segmented``)."""
    ship_package(spark)

    def fields(headers: dict[str, str], block: bytes) -> dict:
        page = headers.get("page-number")
        total = headers.get("warc-segment-total-length")
        return {"page_id": page and unquote(page), "url": headers.get("warc-target-uri"),
                "record_type": headers["warc-type"],
                "stated_digest": headers.get("warc-payload-digest", "").rpartition(":")[2] or None,
                "origin": headers.get("warc-segment-origin-id", headers.get("warc-record-id")),
                "segment": int(headers.get("warc-segment-number", 1)), "total": total and int(total), "block": block}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value for batch in batches for value in batch.column(0)):
            rows, held = [], 0
            for headers, block in parse_archive(content.as_py()):
                if ("warc-segment-number" in headers) != segmented or headers["warc-type"] not in _PAGE_TYPES:
                    continue
                rows.append(fields(headers, block))
                held += len(block)
                if held >= HELD_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(run, "page_id string, url string, record_type string, stated_digest string, origin string, "
                             "segment long, total long, block binary"))


def without_chunks(body: bytes) -> bytes:
    """The payload that chunked transfer framing holds."""
    parts, at = [], 0
    while True:
        end = body.index(_END, at)
        size = int(body[at:end].partition(b";")[0], 16)
        at = end + 2
        if size == 0:
            return b"".join(parts)
        if body[at + size:at + size + 2] != _END:
            raise ValueError("a chunk doesn't end where it should")
        parts.append(body[at:at + size])
        at += size + 2


def http_payload(segments: list[dict]) -> bytes:
    """The payload of a response from its segments in order."""
    if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)):
        raise ValueError("segments are missing")
    http = b"".join(s["block"] for s in segments)
    if len(segments) > 1 and segments[-1]["total"] != len(http):
        raise ValueError("the segments' length differs from the stated total")
    head, end, body = http.partition(2 * _END)
    if not end:
        raise ValueError("the response has no end of headers")
    chunked = re.search(rb"^transfer-encoding:.*\bchunked\s*$", head, re.I | re.M)
    return without_chunks(body) if chunked else body


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored page: ``page_id`` (as text), ``url``, ``record_type``, ``stated_digest``, ``payload``, ``damage``.

    ``payload`` is null for revisits and damaged records.
    """
    @F.arrow_udf("payload binary, damage string")
    def decoded(records: pa.Array) -> pa.Array:
        found = []
        for segments in records.to_pylist():
            try:
                found.append({"payload": segments and http_payload(segments), "damage": None})
            except ValueError as e:
                found.append({"payload": None, "damage": str(e)})
        return pa.array(found, pa.struct([("payload", pa.binary()), ("damage", pa.string())]))

    part = F.struct("segment", "total", "block")
    about = ["page_id", "url", "record_type", "stated_digest"]
    whole = read_records(spark, folder, segmented=False).select(*about, F.array(part).alias("segments"))
    joined = (read_records(spark, folder, segmented=True).groupBy("origin")
              .agg(F.array_sort(F.collect_list(part)).alias("segments"),
                   *(F.min_by(c, "segment").alias(c) for c in about)).select(*about, "segments"))
    body = F.when(F.col("record_type") != "revisit", F.col("segments"))
    pages = whole.unionByName(joined).select(*about, decoded(body).alias("_found"))
    differs = F.col("stated_digest") != payload_digest(F.col("_found.payload"))
    damage = F.coalesce("_found.damage", F.when(differs, "the payload differs from its digest"))
    return pages.select(*about, F.when(damage.isNull(), F.col("_found.payload")).alias("payload"),
                        damage.alias("damage"))


def follow_revisits(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Give revisits the ``columns`` of the page whose payload they repeat, and its number as ``refers_to``.

    ``pages`` are rows of ``read_pages``, with columns worked out from the payload if need be.
    """
    smallest = F.struct(F.length("page_id"), "page_id")
    held = (pages.where("record_type = 'response' and damage is null").groupBy(F.col("stated_digest").alias("_digest"))
            .agg(*(F.min_by(c, smallest).alias(f"_{c}") for c in ["page_id", *columns])))
    revisit = F.col("record_type") == "revisit"
    return (pages.join(held, (F.col("stated_digest") == F.col("_digest")) & revisit, "left")
            .select(*(c for c in pages.columns if c not in columns), F.col("_page_id").alias("refers_to"),
                    *(F.when(revisit, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in columns)))


def archived_pages_at(spark: SparkSession, root: str) -> DataFrame:
    """All ``pages`` written to web archives and read back: size and digest of each whole payload."""
    folder = os.path.join(scratch_root(spark), "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(os.path.join(root, "pages.parquet")), folder)
    pages = materialize(read_pages(spark, folder).select(
        "page_id", "url", "record_type", "stated_digest", "damage",
        F.octet_length("payload").cast("long").alias("payload_bytes"), payload_digest("payload").alias("payload_digest")))
    return follow_revisits(pages, ["payload_bytes", "payload_digest"]).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long"), "url", "damage")
