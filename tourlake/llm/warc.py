"""WARC archives of web pages as a table of bounded chunks.

A page becomes one WARC record, or several segments of bounded size if its payload
is large.  Every segment is a row, both when writing and when reading back, so no
task holds a large record as a whole; digests of segmented payloads are carried
from row to row.  Payloads that were archived before are written as revisits.

Segments also end inside any text that looks like the start of a record.  So that
text occurs nowhere but between records, and Spark can split and read the files in
parallel by it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm.words import read_rows
from tourlake.session import scratch_path

VERSION = b"WARC/1.1\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT_BYTES = 1 << 20


def _segments(payload: memoryview, size: int) -> Iterator[memoryview]:
    """The payload in pieces of at most ``size`` bytes, none of which holds ``VERSION``."""
    at = 0
    while True:
        piece = payload[at : at + size]
        found = bytes(piece).find(VERSION)
        piece = piece[: found + 1] if found >= 0 else piece
        yield piece
        at += len(piece)
        if at >= len(payload):
            return


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None)
    return VERSION + head.encode() + b"\r\n" + block


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the
    largest page_id is a response and the others revisit it.  A null html is an empty
    payload, a null url ``about:blank``.  A null page_id never serves as a response
    for others.  Rows that repeat a page_id are archived each.  Other columns are
    ignored.
    """
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    scratch = scratch_path(pages.sparkSession, "archived-payloads")
    again = (
        rows.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("digest").alias("_digest"))
        .agg(F.max("page_id").alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    # Stored first: a join with a stored table can be split where one payload is very common.
    again.write.parquet(scratch)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for page, url, payload, digest, source in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "source"))):
                page, source, row = page.as_py(), source.as_py(), row + 1
                payload = memoryview(payload.as_buffer())
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                name = f"<urn:page:{page}:{row}>"
                fields = {
                    "WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": when,
                    "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url.as_py() or "about:blank"),
                    "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest.as_py())).decode()}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if source is not None and source != page:
                    out.append(_record(fields | {"WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{source}>"}, http))
                    continue
                pieces = list(_segments(payload, segment_bytes))
                for k, piece in enumerate(pieces, 1):
                    if k == 1:
                        out.append(_record(fields | {"WARC-Segment-Number": 1 if len(pieces) > 1 else None}, http + piece))
                    else:
                        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{row}:{k}>", "WARC-Date": when, "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": k}
                        total = len(http) + len(payload) if k == len(pieces) else None
                        out.append(_record(more | {"WARC-Segment-Total-Length": total}, bytes(piece)))
                    if sum(map(len, out[-64:])) > 16 * SEGMENT_BYTES:
                        yield pa.record_batch({"record": pa.array(out, pa.binary())})
                        out = []
            yield pa.record_batch({"record": pa.array(out, pa.binary())})

    written = rows.join(pages.sparkSession.read.parquet(scratch), F.col("digest") == F.col("_digest"), "left").drop("_digest")
    # A string column holds any bytes, and each record ends with two line breaks.
    written.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, a row for each segment.

    Columns: ``record`` (the id of a record's first segment), ``segment`` (from 1),
    ``segmented``, ``record_type``, ``refers_to``, ``digest`` as archived, ``length``
    of the whole payload, and the segment's part of the ``payload``.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch["value"]:
                head, _, rest = value.as_py().partition(b"\r\n\r\n")
                if not head.strip():
                    continue
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                size = int(fields["Content-Length"])
                if len(rest) < size:
                    raise ValueError(f"record {fields['WARC-Record-ID']} holds text that looks like the start of another")
                block, length = rest[:size], None
                if fields["WARC-Type"] != "continuation":
                    http, _, block = block.partition(b"\r\n\r\n")
                    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                out.append({
                    "record": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "segment": int(fields.get("WARC-Segment-Number", 1)),
                    "segmented": "WARC-Segment-Number" in fields, "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To"),
                    "digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), "length": length, "payload": block,
                })
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("record", pa.string()), ("segment", pa.int64()), ("segmented", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("length", pa.int64()), ("payload", pa.binary())])
    lines = spark.read.option("lineSep", VERSION.decode()).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, "record string, segment long, segmented boolean, record_type string, refers_to string, digest string, length long, payload binary")


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a response are computed from the archived bytes, segment by
    segment; a digest that differs from the archived one fails the job.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None  # record, running digest, bytes so far
        for batch in batches:
            out = []
            for r in zip(*(batch[c] for c in ("record", "segment", "record_type", "refers_to", "digest", "length", "payload"))):
                record, segment, kind, refers, digest, length = (x.as_py() for x in r[:6])
                if segment == 1:
                    state = [hashlib.sha1(), 0, kind, refers, digest, length]
                payload = memoryview(r[6].as_buffer())
                state[0].update(payload)
                state[1] += len(payload)
                whole = state[2] == "revisit" or state[1] == state[5]
                if whole:
                    own = base64.b32encode(state[0].digest()).decode()
                    if state[2] != "revisit" and own != state[4]:
                        raise ValueError(f"the payload of {record} doesn't match its digest")
                    page = record.split(":")[2]
                    source = re.fullmatch(r"<urn:page:(-?\d+)>", state[3] or "")
                    out.append({"page_id": None if page == "None" else int(page), "payload_bytes": state[5], "payload_digest": state[4], "record_type": state[2], "refers_to": int(source[1]) if source else None})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    segments = read_segments(spark, path)
    # Only segmented payloads need their rows brought together.
    large = segments.where("segmented").repartition("record").sortWithinPartitions("record", "segment")
    return segments.where("NOT segmented").mapInArrow(summarize, columns).unionByName(large.mapInArrow(summarize, columns))


def archived_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive all crawled pages as WARC files and list what the archives hold."""
    path = archive_dir or scratch_path(spark, "archives")
    write_archives(read_rows(spark, tables_dir, "pages"), path)
    return index_archives(spark, path)
