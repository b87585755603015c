"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file begins with a ``filedesc:`` record that names its version; the version decides
which fields a record's header line has.  The line declares how many bytes follow, so record
contents may hold anything.  Each ARC record becomes an equivalent WARC record with an
identifier, an ISO timestamp, a type and a payload digest made from what the ARC record says.
Records whose payload another record holds become ``revisit`` records without a payload.

Identifiers come from the record's place and content, so repeating a lost task gives the same
archive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import checkpoint_root

#: Payloads below this size are stored again; a revisit record would hardly be smaller.
LEAST_REVISITED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Fields before the length in a record's header line, by ARC version.
ARC_FIELDS = {b"1": ("uri", "ip", "date", "mime"), b"2": ("uri", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename")}
_ARC_LINE = re.compile(rb"[^\s:]+:\S* \S+ \d{12,14} .*\d")
RECORD = "file string, at long, uri string, ip string, date string, mime string, head binary, payload binary, truncated boolean"


def _http(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header of a block, if it has one, and its payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _unpacked(data: bytes) -> bytes:
    """A file's bytes without gzip; archives may be a row of gzip members."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def arc_records(data: bytes) -> Iterator[tuple]:
    """``(offset, fields, block, truncated)`` for each record of an ARC file.

    Lines that are no header of the file's version are passed over.
    """
    data = _unpacked(data)
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].rstrip(b"\r")
        start, parts = end + 1, line.split(b" ")
        described = line.startswith(b"filedesc:")
        names = ARC_FIELDS[b"1"] if described and len(parts) == 5 else fields
        # a media type may hold spaces, so the fields around it are counted from both ends
        after = len(names) - 4
        if not _ARC_LINE.fullmatch(line) or len(parts) < len(names) + 1 or not parts[-1].isdigit():
            at = start
            continue
        length = int(parts[-1])
        block = data[start : start + length]
        if described:
            fields = ARC_FIELDS.get(block[:1], fields)
        mime = b" ".join(parts[3 : len(parts) - 1 - after])
        yield at, (parts[0], parts[1], parts[2], mime), block, len(block) < length
        at = start + length


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC files under ``path``, one file to a task at most.

    ``head`` is the HTTP header (null if the record has none) and ``payload`` what follows it.
    Without ``payloads`` the column holds the SHA-1 of the payload instead, which is all that
    finding copies needs.  Empty files have no records.
    """
    from hashlib import sha1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for at, (uri, ip, date, mime), block, cut in arc_records(content.as_py()):
                    head, payload = _http(block)
                    text = [x.decode("utf-8", "replace") for x in (uri, ip, date, mime)]
                    rows.append((file, at, *text, head, payload if payloads else sha1(payload).digest() + len(payload).to_bytes(8, "big"), cut))
                if rows:
                    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.bool_()]
                    names = [x.split()[0] for x in RECORD.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(file: Column, at: Column) -> Column:
    """An identifier in the form of a UUID of version 5, made from a record's place."""
    x = F.sha1(F.concat_ws("#", file, at.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", x.substr(1, 8), x.substr(9, 4), F.concat(F.lit("5"), x.substr(14, 3)), F.concat(F.lit("8"), x.substr(18, 3)), x.substr(21, 12)), F.lit(">"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least: int = LEAST_REVISITED) -> None:
    """Write the ARC files under ``arc_path`` as gzipped WARC files to the new folder ``warc_path``.

    Of records with equal payloads of at least ``least`` bytes, the one with the largest
    ``order`` (an expression over the records without their payload; by default the date) is
    stored and the others refer to it; ties go to the last by file and place.
    """
    checkpoint_root(spark)
    order = F.col("date") if order is None else order
    brief = read_arc(spark, arc_path, payloads=False)
    brief = brief.select("file", "at", "uri", "date", F.hex("payload").alias("digest"), order.alias("order"), (F.conv(F.hex(F.substring("payload", 21, 8)), 16, 10).cast("long") >= least).alias("large"))
    brief = brief.where("large AND uri NOT LIKE 'filedesc:%'").checkpoint()
    kept = brief.groupBy("digest").agg(F.max(F.struct("order", "file", "at", "uri", "date")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    again = brief.join(kept, "digest").where("file <> kept.file OR at <> kept.at").select("file", "at", "kept")

    records = read_arc(spark, arc_path).join(again, ["file", "at"], "left")
    stamp = lambda date: F.date_format(F.to_timestamp(F.rpad(date, 14, "0"), "yyyyMMddHHmmss"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    kind = F.when(F.col("uri").startswith("filedesc:"), "warcinfo").when(F.col("kept").isNotNull(), "revisit").when(F.col("head").isNotNull(), "response").otherwise("resource")
    head = F.coalesce("head", F.lit(b""))
    block = F.when(F.col("kept").isNotNull(), head).otherwise(F.concat(head, F.col("payload")))
    mime = F.when(F.col("head").isNotNull(), "application/http; msgtype=response").otherwise(F.col("mime"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", _record_id(F.col("file"), F.col("at"))),
        _header("WARC-Date", F.coalesce(stamp(F.col("date")), F.lit("1970-01-01T00:00:00Z"))),
        _header("WARC-Target-URI", F.when(kind != "warcinfo", F.col("uri"))),
        _header("WARC-IP-Address", F.when(~F.col("ip").isin("-", "0.0.0.0"), F.col("ip"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        _header("WARC-Truncated", F.when(F.col("truncated"), "length")),
        _header("WARC-Profile", F.when(F.col("kept").isNotNull(), PROFILE)),
        _header("WARC-Refers-To", F.when(F.col("kept").isNotNull(), _record_id(F.col("kept.file"), F.col("kept.at")))),
        _header("WARC-Refers-To-Target-URI", F.col("kept.uri")),
        _header("WARC-Refers-To-Date", stamp(F.col("kept.date"))),
        _header("Content-Type", mime),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # the text writer passes bytes on as they are; its line end is what ends a WARC record
    whole = F.concat(header.cast("binary"), block).cast("string").alias("value")
    records.select(whole).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    data, at = _unpacked(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        fields = {}
        for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        at = end + 4 + int(fields.get("content-length", 0))
        yield fields, data[end + 4 : at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: ``fields`` (a map), ``head`` and ``payload``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = [(list(fields.items()), *_http(block)) for fields, block in warc_records(content.as_py())]
                if rows:
                    kinds = [pa.map_(pa.string(), pa.string()), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["fields", "head", "payload"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, "fields map<string,string>, head binary, payload binary")
