"""Convert legacy ARC web archives to WARC, and read WARC records back.

An ARC record is a header line (its fields depend on the archive's version),
then as many bytes as that line declares.  The converter parses it and synthesises
what WARC asks for: a record id, an ISO timestamp, a type, digests.  Payloads that repeat
are stored once; later lookups follow ``revisit`` records to it.

Archives are unpacked and parsed record by record, so a task holds a compressed archive and some of its records.
What is no record is passed over up to the next header line, and reported.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.common import broadcast_if_small

#: Fields of an ARC record's header line, by the archive's version.
ARC_FIELDS = {
    1: ["url", "ip", "date", "type", "length"],
    2: ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
END = "\r\n\r\n"
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
#: A header line ends with a length, after a time of up to 14 digits and other fields.
_ARC_HEADER = re.compile(rb"\S.* [0-9]{4,14} .*?([0-9]+)\r?\n")
#: Records are passed on in batches of about this size.
BATCH_BYTES = 8 << 20


def unpacked(content: bytes) -> BinaryIO:
    """Read a file that may be plain, or of one or several gzip members."""
    file = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file


def arc_records(file: BinaryIO) -> Iterator[dict]:
    """Parse an ARC file.

    The version comes from its first record; a file part without one goes by the number of fields.  Lines that
    are no header where one should be give one record with nothing but an ``error``, and so does a cut-off end.
    """
    version, lost = None, False
    while line := file.readline():
        if not line.strip(b"\r\n"):
            continue
        values = line.decode("latin-1").rstrip("\r\n").split(" ")
        known = version or (2 if len(values) >= len(ARC_FIELDS[2]) else 1)
        names = ARC_FIELDS[1] if values[0].startswith("filedesc:") and len(values) == 5 else ARC_FIELDS[known]
        if len(values) < len(names) or not _ARC_HEADER.fullmatch(line.rstrip(b"\r\n") + b"\n"):
            if not lost:
                yield {"error": f"no header line: {line[:200]!r}"}
            lost = True
            continue
        lost = False
        spare = len(values) - len(names)  # an unescaped space can only be in the URL
        record = dict(zip(names, [" ".join(values[:spare + 1]), *values[spare + 1:]]))
        body = file.read(int(record["length"]))
        if len(body) < int(record["length"]):
            yield {"error": f"cut off: {line[:200]!r}"}
        elif record["url"].startswith("filedesc:"):
            version = 2 if body.startswith(b"2") else 1
        else:
            yield record | {"body": body}


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1000 + len(row.get("payload") or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _describe(path: str, content: bytes) -> Iterator[dict]:
    name = path.rsplit("/", 1)[-1]
    for number, record in enumerate(arc_records(unpacked(content))):
        if "error" in record:
            yield record
            continue
        head, gap, payload = record["body"].partition(END.encode())
        if not gap:
            head, payload = b"", record["body"]
        unique = f"{name} {number} {record['url']} {record['date']}"
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, unique)}", "url": record["url"],
               "ip": record["ip"], "date": record["date"].ljust(14, "0"), "http": head, "payload": payload,
               "payload_digest": _digest(payload), "payload_bytes": len(payload)}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield from _batches(_describe(path, content.as_py()), _PARSED)


_PARSED = pa.schema([("record_id", "string"), ("url", "string"), ("ip", "string"), ("date", "string"),
                     ("http", "binary"), ("payload", "binary"), ("payload_digest", "string"),
                     ("payload_bytes", "int64"), ("error", "string")])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path``, gzipped or not.

    What is no record gives a row with an ``error`` alone; that of other rows is null.  Empty files have no rows.
    """
    return (spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        _parse, "record_id string, url string, ip string, date string, http binary, payload binary, "
                "payload_digest string, payload_bytes long, error string"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = 0) -> None:
    """Write the records under ``arc_path`` as gzipped WARC files to the new folder ``warc_path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes the
    one captured last is the response, the others are revisits that refer to it; of
    captures of the same second the one with the largest record id is taken.  What is no record is left out.
    """
    records = read_arc(spark, arc_path).where("error is null")
    capture = F.struct("date", "record_id")
    responses = (records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
                 .agg(F.max(capture).alias("last"), F.count("*").alias("copies")).where("copies > 1"))
    revisit = F.col("last").isNotNull() & (capture != F.col("last"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    time = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", "$1-$2-$3T$4:$5:$6Z")
    http = F.when(F.length("http") > 0, F.concat("http", F.lit(END).cast("binary"))).otherwise(F.lit(b""))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", time),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.concat(F.lit("<"), "last.record_id", F.lit(">"))))).otherwise(""),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")),  # a revisit holds no payload to measure
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # Every record ends with two line breaks, so Spark's text writer makes valid WARC files.
    (records.join(broadcast_if_small(responses), "payload_digest", "left")
     .select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(warc_path))


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Parse a WARC file: the header fields (names in lower case) and block of each record.

    Lines that are no record, and a record without a length or with a cut-off block, give one
    record with nothing but an ``error``.
    """
    lost = False
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            if not lost:
                yield {"error": f"no record: {line[:200]!r}"}, b""
            lost = True
            continue
        lost, head = False, []
        while (line := file.readline()).strip():
            head.append(line)
        fields = {name.decode("latin-1").lower(): value.decode("utf-8", "replace")
                  for name, value in _FIELD.findall(b"".join(head))}
        length = fields.get("content-length", "")
        block = file.read(int(length)) if length.isdecimal() else b""
        if length.isdecimal() and len(block) == int(length):
            yield fields, block
        else:
            yield {"error": f"no whole record: {fields.get('warc-record-id')}"}, b""
            lost = True


def _row(fields: dict[str, str], block: bytes) -> dict:
    if "error" in fields:
        return fields
    is_http = fields.get("content-type", "").startswith("application/http")
    head, gap, payload = block.partition(END.encode()) if is_http else (b"", b"", block)
    http = {name.decode("latin-1").lower(): value.decode("latin-1") for name, value in _FIELD.findall(head)}
    size, checksum = len(payload), _digest(payload)
    if fields.get("warc-type") == "revisit":
        stated = fields.get("x-payload-length") or http.get("content-length", "")
        size = int(stated) if stated.isdecimal() else None
        checksum = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "http": list(http.items()), "payload_bytes": size, "payload_digest": checksum}


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            yield from _batches((_row(*record) for record in warc_records(unpacked(content.as_py()))), _READ)


_READ = pa.schema([("record_id", "string"), ("record_type", "string"), ("url", "string"), ("refers_to", "string"),
                   ("http", pa.map_("string", "string")), ("payload_bytes", "int64"), ("payload_digest", "string"),
                   ("error", "string")])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record, with the size and digest of the full payload.

    For a revisit they are those that its headers state, for other records they come from what is stored.
    Fields that a record lacks are null.  What is no record gives a row with an ``error`` alone; that of other rows is null.
    """
    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _headers, "record_id string, record_type string, url string, refers_to string, "
                  "http map<string,string>, payload_bytes long, payload_digest string, error string"))
