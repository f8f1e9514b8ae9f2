"""Legacy ARC web archives to WARC, and reading WARC back.

An ARC file is a row of records, each a header line, the declared number of
bytes and a newline.  Its first record names the version, which decides the
fields of all later header lines.  The converter reads these and writes for each
record a WARC record with a synthesised identifier, timestamp, type and digest.
Of records with equal payloads the one with the smallest key stays a
``response``; the others become ``revisit`` records, which keep the HTTP headers
and refer to it.

WARC records are written by Spark's text writer, whose line separator is the
blank lines that end every record; so archives can lie in any store.  The files
are compressed with gzip.

The records' key is a number in an HTTP header of the archived response.  A
record without it has a null key and always stays a response.  A damaged header
line or a length beyond the file raises an error.  Empty payloads are kept.  An empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import stored

#: Fields of a record's header line, by the version that the file's first record names.
HEADER_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
KEY_HEADER = "X-Record-Key"
SHORTEST_REVISITED = 100
RECORD_END = "\r\n\r\n"
_UUIDS = uuid.UUID("8d1e6a53-3a7e-5c0c-9d0b-52f1d3a1c001")


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the first, by the declared lengths."""
    fields, at = None, 0
    while at < len(content):
        line_end = content.find(b"\n", at)
        if line_end < 0:
            raise ValueError(f"no end of the header line at byte {at}")
        header = content[at:line_end].rstrip(b"\r").split(b" ")
        begin, end = line_end + 1, line_end + 1 + int(header[-1])
        if end > len(content):
            raise ValueError(f"the record at byte {at} is longer than the file")
        if fields is None:
            version = content[begin:end].split(b" ", 1)[0]
            if not header[0].startswith(b"filedesc:") or version not in HEADER_FIELDS:
                raise ValueError("not an ARC file of version 1 or 2")
            fields = HEADER_FIELDS[version]
        else:
            if len(header) != len(fields):
                raise ValueError(f"{len(header)} header fields at byte {at}, not {len(fields)}")
            yield dict(zip(fields, (x.decode("utf-8", "replace") for x in header))), content[begin:end]
        at = end
        while content[at:at + 1] in (b"\n", b"\r"):
            at += 1


def split_response(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the blank line that ends them, and payload."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def header_value(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + name.encode() + rb":[ \t]*([^\r\n]*)", head)
    return found[1].decode("utf-8", "replace").strip() if found else None


def record_id(key: int | str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_UUIDS, str(key))}>"


def record_key(head: bytes) -> int | None:
    """The record's key among the HTTP headers, where it has one."""
    key = header_value(head, KEY_HEADER)
    return int(key) if key else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for header, block in arc_records(content.as_py() or b""):
                head, payload = split_response(block)
                when = datetime.strptime(header["date"][:14], "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
                rows.append((record_key(head), header["url"], header["ip"],
                             when.strftime("%Y-%m-%dT%H:%M:%SZ"), head, payload, hashlib.sha256(payload).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string()))],
                    ["key", "url", "ip", "date", "head", "payload", "digest"])


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records without the blank lines that end them."""
    for batch in batches:
        records = []
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            block = r["head"] if revisit else r["head"] + r["payload"]
            name = r["key"] if r["key"] is not None else f"{r['url']} {r['date']} {r['digest']}"
            lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(name)}",
                     f"WARC-Date: {r['date']}", f"WARC-Target-URI: {r['url']}", f"WARC-IP-Address: {r['ip']}",
                     f"WARC-Payload-Digest: sha256:{r['digest']}", "Content-Type: application/http; msgtype=response"]
            if revisit:
                lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                          f"WARC-Refers-To: {record_id(r['refers_to'])}", f"WARC-Refers-To-Key: {r['refers_to']}"]
            lines += [f"Content-Length: {len(block)}", "", ""]
            records.append("\r\n".join(lines).encode() + block)
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def arc_to_warc(archives: DataFrame, path: str, records_per_file: int = 2000) -> None:
    """Convert ARC files, given as rows with their bytes in ``content``, into WARC files under ``path``."""
    records = stored(archives.select("content").mapInArrow(
        _parse, "key long, url string, ip string, date string, head binary, payload binary, digest string"), "arc-records")
    long_enough = F.length("payload") >= SHORTEST_REVISITED
    first = stored(records.where(long_enough).groupBy("digest")
                   .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
                   "repeated-payloads")
    refers = F.when(long_enough & (F.col("first") != F.col("key")), F.col("first"))
    warc = (records.join(first, "digest", "left").withColumn("refers_to", refers)
            .withColumn("payload", F.when(refers.isNull(), F.col("payload")))
            .select("key", "url", "ip", "date", "head", "payload", "digest", "refers_to").mapInArrow(_compose, "record binary"))
    (warc.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each WARC record, by the declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin = end + 4
        at = begin + int(header["content-length"])
        yield header, content[begin:at]
        at += len(RECORD_END)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for header, block in warc_records(gzip.decompress(content.as_py())):
                head, payload = split_response(block)
                kind, refers_to = header["warc-type"], header.get("warc-refers-to-key")
                # A revisit has no payload of its own: the response's length and digest stand in its headers.
                size = len(payload) if kind == "response" else int(header_value(head, "Content-Length"))
                digest = (hashlib.sha256(payload).hexdigest() if kind == "response"
                          else header["warc-payload-digest"].removeprefix("sha256:"))
                rows.append((record_key(head), size, digest, kind, refers_to and int(refers_to),
                             header["warc-target-uri"], payload))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()))],
                    ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record under ``path``; a revisit has an empty payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        _read, "key long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")
