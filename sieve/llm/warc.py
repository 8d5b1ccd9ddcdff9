"""Web pages in WARC archives, found again through an index.

Tasks write archives of bounded size, one gzip member per record, and return
an index row per record: file, offset, length, URL and payload digest. Reading
starts from the index: the selected records' byte ranges are sorted and
neighbouring ones are fetched together, so a few records of a large archive
cost a few small reads.

A payload that occurs again is not stored again: one record holds it and the
others are revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 256 << 20
# Payloads shorter than this are always stored.
LEAST_REVISITED = 100
# Ranges closer than this are read together, up to so many bytes at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
COMPRESSION = 3
CAPTURED = "1970-01-01T00:00:00Z"

INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def _header(fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}\r\n" for k, v in fields.items() if v is not None]
    return "".join(lines).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           captured: str = CAPTURED) -> bytes:
    """One WARC record, a response or (with ``refers_to``) a revisit.

    ``Page-Payload-Length`` keeps the size of a payload that is not stored."""
    http = b"HTTP/1.1 200 OK\r\n" + _header({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    body = http if revisit else http + payload
    return b"WARC/1.1\r\n" + _header({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{uuid.uuid4() if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }) + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """A record as a row of ``RECORDS``. A response's digest and size are
    taken from the stored payload, not from its header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]

    def number(name: str) -> int | None:
        value = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(value) if value.lstrip("-").isdigit() else None

    row = {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
           "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None,
           "payload_bytes": int(fields["Page-Payload-Length"]),
           "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}
    if row["record_type"] == "response":
        payload = body.partition(b"\r\n\r\n")[2]
        row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    return row


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive ``page_id, url, html`` in ``folder`` (any store that Arrow can
    write to, seen by all executors) and return the index.

    Write the index to a table before using it: the archives are written when
    it is computed, under new names each time, so a repeated task leaves a
    stray file but never a wrong entry. Null html is an empty payload. Of
    equal payloads the one with the smallest page_id is stored; rows that
    repeat that page_id are stored too, rows without one refer to it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    stored = (hashed.where(F.length("payload") >= LEAST_REVISITED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = hashed.join(stored, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("first"))
    schema = _schema(INDEX)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                entries = []
                for row in batch.to_pylist():
                    if out is None or at >= archive_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    data = gzip.compress(record(row["page_id"], row["url"], row["payload"], row["digest"], row["first"]),
                                         COMPRESSION, mtime=0)
                    out.write(data)
                    entries.append({"page_id": row["page_id"], "url": row["url"], "payload_digest": row["digest"],
                                    "record_type": "response" if row["first"] is None else "revisit",
                                    "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield _batch(entries, schema)
        finally:
            if out is not None:
                out.close()

    return records.mapInArrow(write, INDEX)


def coalesced(ranges: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted ``file, offset, length`` into reads: file, start, end, and
    the ranges inside."""
    file, start, end, inside = "", 0, 0, []
    for name, offset, length in ranges:
        if inside and (name != file or offset > end + GAP_BYTES or offset + length > start + READ_BYTES):
            yield file, start, end, inside
            inside = []
        if not inside:
            file, start, end = name, offset, offset
        end = max(end, offset + length)
        inside.append((offset, length))
    if inside:
        yield file, start, end, inside


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of the ``selected`` index rows, as ``RECORDS``.

    Index rows are dealt by file and stretch of the file, and sorted, so each
    task reads forward through its part of an archive. The number of tasks is
    given outright: Spark would merge partitions by the size of the index,
    which says little about the size of the records."""
    schema = _schema(RECORDS)
    stretch = F.floor(F.col("offset") / READ_BYTES)
    tasks = int(selected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (selected.select("file", "offset", "length").repartition(tasks, F.col("file"), stretch)
               .sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        ranges = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("file", "offset", "length")),
                                                      strict=True))
        for file, start, end, inside in coalesced(ranges):
            with store.open_input_file(f"{root}/{file}") as source:
                data = source.read_at(end - start, start)
            yield _batch([parse_record(gzip.decompress(data[o - start:o - start + n])) for o, n in inside], schema)

    return ordered.mapInArrow(read, RECORDS)
