"""Web archives: pages written as WARC records in chunks, and read back chunk by chunk."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.storage import sized, stored

CHUNK_BYTES = 1 << 20       # payload bytes in one record; a longer payload goes on in further ones
LEAST_SHARED = 100          # bytes from which equal payloads are stored once
END = "\r\n\r\n"            # ends a record, and a record's headers
START = "WARC/1.0\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"    # the format's name for such revisits


def _chunks(payload: bytes, size: int) -> Iterator[bytes]:
    """``payload`` in parts of at most ``size`` bytes, cut between characters.

    An archive is read by the bytes between two records, ``END + START``. A payload that has them
    is cut within ``START``, and so is one that begins with ``START``, since ``END`` stands before it.
    """
    start, mark = 0, (END + START).encode()
    while start < len(payload) or not start:
        end = min(start + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        if payload.startswith(START.encode(), start):
            end = start + 1
        elif (found := payload.find(mark, start, end)) >= 0:
            end = found + len(END) + 1
        yield payload[start:end]
        start = end
        if not payload:
            return


def _record(kind: str, headers: dict[str, object], block: str) -> str:
    fields = {"WARC-Type": kind} | headers | {"Content-Length": len(block.encode())}
    return START + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None) + "\r\n" + block


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files under ``path``, one per task.

    A payload is the page's HTML in UTF-8, empty if null. Of equal payloads of at least
    ``LEAST_SHARED`` bytes only the one with the smallest ``page_id`` is stored, as a response;
    the others revisit it. A payload beyond ``chunk_bytes`` is segmented: a response with its
    first chunk, then continuations, each with the digest of the payload up to its end. Repeated
    rows are written each; if one is a response, so are those with the same ``page_id``.
    An empty table writes an archive without records. All records carry the time of writing.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    shared = stored(shared.withColumnRenamed("digest", "shared_digest"), "shared-payloads")
    rows = rows.join(sized(shared), F.col("digest") == F.col("shared_digest"), "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))

    written = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for number, batch in enumerate(batches):
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                for record in _page_records(row, f"{number}-{at}", chunk_bytes, written):
                    ready.append(record)
                    size += len(record)
                    if size >= chunk_bytes:
                        yield pa.RecordBatch.from_pydict({"value": ready})
                        ready, size = [], 0
        if ready:
            yield pa.RecordBatch.from_pydict({"value": ready})

    # The writer puts the separator after every row, which makes each file a sequence of records.
    (rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "value string")
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def _page_records(row: dict, place: str, chunk_bytes: int, written: str) -> Iterator[str]:
    payload = row["html"].encode()
    name = f"<urn:page:{row['page_id']}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END}"
    headers = {"WARC-Record-ID": name, "WARC-Date": written, "WARC-Target-URI": row["url"] and "".join(row["url"].split()), "WARC-Payload-Digest": f"sha256:{row['digest']}",
               "Content-Type": "application/http; msgtype=response"}
    if row["refers_to"] is not None:
        yield _record("revisit", headers | {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}, http)
        return
    if len(payload) <= chunk_bytes and END + START not in END + row["html"]:
        yield _record("response", headers, http + row["html"])
        return
    so_far, size = hashlib.sha256(), 0
    for number, chunk in enumerate(_chunks(payload, chunk_bytes), 1):
        so_far.update(chunk)
        size += len(chunk)
        segment = {"WARC-Segment-Number": number, "Segment-Row": place, "Digest-So-Far": f"sha256:{so_far.hexdigest()}"}
        if number == 1:
            yield _record("response", headers | segment, http + chunk.decode())
        else:
            total = len(http) + size if size == len(payload) else None      # stated by the last segment
            yield _record("continuation", {"WARC-Record-ID": f"<urn:page:{row['page_id']}:{number}>", "WARC-Date": written, "WARC-Segment-Origin-ID": name,
                                           "WARC-Segment-Total-Length": total} | segment, chunk.decode())


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives under ``path`` as chunk rows.

    ``page_id, chunk, row, record_type, refers_to, payload_bytes, payload_digest, digest_so_far,
    data``: the payload's size and digest are those that its first record states, and ``data`` is
    this record's part of it. ``row`` tells repeated pages apart. Files are read in splits where
    their compression allows it, record by record.
    """
    lines = spark.read.option("lineSep", END + START).text(path).select("value", F.col("_metadata.file_name").alias("file"))
    head = F.concat(F.lit("\r\n"), F.substring_index("value", END, 1), F.lit("\r\n"))

    def field(name: str, within: Column = F.col("head")) -> Column:
        found = F.regexp_extract(within, rf"\r\n{name}: ([^\r]*)", 1)
        return F.when(found != "", found)

    block = F.substring(F.col("value").cast("binary"), F.octet_length(F.substring_index("value", END, 1)) + len(END) + 1,
                        field("Content-Length").cast("int"))
    records = (lines.where(F.length("value") > 0).withColumn("head", head).withColumn("block", block)
               .withColumn("record_type", field("WARC-Type")).where(F.col("record_type").isNotNull()))
    first = F.col("record_type") != "continuation"
    http = F.when(first, F.substring_index(F.col("block").cast("string"), END, 1)).otherwise("")
    page = F.regexp_extract(F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")), r"<urn:page:(-?\d+)>", 1)
    return records.withColumn("http", http).select(
        F.when(page != "", page).cast("long").alias("page_id"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk"),
        F.concat_ws("/", "file", field("Segment-Row")).alias("row"),
        F.col("record_type"), F.regexp_extract(field("WARC-Refers-To"), r"-?\d+", 0).cast("long").alias("refers_to"),
        field("Content-Length", F.concat(F.lit("\r\n"), F.col("http"))).cast("long").alias("payload_bytes"),
        F.regexp_extract(field("WARC-Payload-Digest"), r"sha256:(\w+)", 1).alias("payload_digest"),
        F.regexp_extract(field("Digest-So-Far"), r"sha256:(\w+)", 1).alias("digest_so_far"),
        F.when(first, F.substring(F.col("block"), F.octet_length("http") + len(END) + 1, F.octet_length("block"))).otherwise(F.col("block")).alias("data"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per page in the archives: ``page_id, payload_bytes, payload_digest, record_type, refers_to, intact``.

    ``intact`` says whether the stored payload has the size and digest that its record states; a
    revisit stores none, so it is intact. A payload in one chunk is checked in place. Those in
    several are sorted by chunk and hashed in a stream, one chunk in memory at a time.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    chunks = read_chunks(spark, path)
    same = (F.sha2("data", 256) == F.col("payload_digest")) & (F.octet_length("data") == F.col("payload_bytes"))
    whole = (chunks.where("digest_so_far is null")
             .select(*columns, (same | (F.col("record_type") == "revisit")).alias("intact")))
    parts = (chunks.where("digest_so_far is not null").repartition("page_id", "row")
             .sortWithinPartitions("page_id", "row", "chunk"))
    return whole.unionByName(parts.mapInArrow(_checked, whole.schema))


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per payload from its chunks in order, carrying only the digest and size so far."""
    page: dict | None = None
    digest, size, sound = hashlib.sha256(), 0, True
    fields = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_())])

    def done() -> pa.RecordBatch:
        intact = sound and size == page["payload_bytes"] and digest.hexdigest() == page["payload_digest"]
        return pa.RecordBatch.from_pylist([{name: page.get(name) for name in fields.names[:-1]} | {"intact": intact}], schema=fields)

    for batch in batches:
        for row in (batch.slice(at, 1).to_pylist()[0] for at in range(batch.num_rows)):
            if row["chunk"] == 1:
                if page is not None:
                    yield done()
                page, digest, size, sound = row, hashlib.sha256(), 0, True
            digest.update(row["data"])
            size += len(row["data"])
            sound = sound and digest.hexdigest() == row["digest_so_far"]
    if page is not None:
        yield done()
