"""WARC archives of captured pages: written as text by Spark, read back and assembled by capture.

Each capture has a request record, a response or revisit record, and a metadata record. The first and last
name the capture's main record in WARC-Concurrent-To, and assembly joins them by it. Of captures with equal
payloads only the first keeps its payload; the others refer to it.
"""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from savorank.session import fresh_dir
from savorank.sources.storage import materialize

_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
            "payload_digest string, payload_bytes long, payload binary, fields string")


def base32_sha1(text: Column) -> Column:
    """The bare upper-case base32 SHA-1 of a text: five hex digits at a time are four base32 digits."""
    digest = F.sha1(text)
    digits = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A whole record but for its end. Headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_END)) for name, value in headers]
    return F.concat(F.lit(f"WARC/1.1{_END}WARC-Type: {kind}{_END}WARC-Record-ID: <"), record_id, F.lit(f">{_END}"),
                    *[F.coalesce(line, F.lit("")) for line in lines],
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END + _END), block)


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
               payload_column: str = "html", least_revisit_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write the records of every row to gzipped WARC files under ``path``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the least id is the
    response. Null payloads count as empty. Control characters and spaces in URLs are percent-encoded;
    a null URL leaves its headers out. Rows without an id are written under an empty one.
    """
    pages = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                         F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    pages = pages.withColumns({"digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload")})
    firsts = (pages.where(F.col("size") >= least_revisit_bytes).groupBy("digest", "size")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    firsts = materialize(firsts, f"{fresh_dir(pages.sparkSession, 'warc')}/firsts")
    pages = pages.join(firsts, ["digest", "size"], "left")

    key, first = F.coalesce(F.col("id").cast("string"), F.lit("")), F.col("first").cast("string")
    main, host = F.concat(F.lit("urn:capture:"), key), F.regexp_extract("url", "://([^/?#]*)", 1)
    uri = F.col("url")
    for character in ["%(?![0-9A-Fa-f]{2})", *[chr(c) for c in (9, 10, 13, 32)]]:
        code = "%25" if len(character) > 1 else f"%{ord(character):02X}"
        uri = F.regexp_replace(uri, character, code)
    date = ("WARC-Date", F.lit(captured))
    target, digest = ("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    beside = ("WARC-Concurrent-To", F.concat(F.lit("<"), main, F.lit(">")))
    http = f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"
    response = _record("response", main, [date, target, digest, ("Content-Type", F.lit("application/http; msgtype=response"))],
                       F.concat(F.lit(f"{http}Content-Length: "), F.col("size").cast("string"), F.lit(_END + _END),
                                F.col("payload")))
    revisit = _record("revisit", main, [
        date, target, digest, ("WARC-Profile", F.lit(_REVISIT)),
        ("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), first, F.lit(">"))),
        ("Content-Type", F.lit("application/http; msgtype=response"))], F.lit(http + _END))
    request = _record("request", F.concat(main, F.lit(":request")), [
        date, target, beside, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_END}Host: "),
                 F.regexp_replace(F.coalesce(host, F.lit("")), r"\s", ""), F.lit(_END + _END)))
    metadata = _record("metadata", F.concat(main, F.lit(":metadata")), [
        date, target, beside, ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("payload-bytes: "), F.col("size").cast("string"), F.lit(_END)))
    same = F.col("first").isNotNull() & (F.col("first") != F.coalesce("id", "first"))
    records = F.concat_ws(_END + _END, request, F.when(same, revisit).otherwise(response), metadata)
    # The text writer puts the line separator after each row, which is the end that a record needs.
    pages.select(records).write.option("lineSep", _END + _END).option("compression", "gzip").text(path)


def _parse_file(stream: io.BufferedIOBase) -> Iterator[dict]:
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers | {"block": block}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (x.split() for x in _RECORDS.split(", "))])
    bare = lambda x: x and x.strip("<>")
    for batch in batches:
        for content in batch.column(0):
            raw, rows, held = content.as_buffer(), [], 0
            packed = bytes(raw[:2]) == b"\x1f\x8b"
            with (gzip.open if packed else io.BufferedReader)(pa.BufferReader(raw)) as stream:
                for h in _parse_file(stream):
                    kind, block = h["warc-type"], h.pop("block")
                    http = h.get("content-type", "").startswith("application/http")
                    payload = block.partition(b"\r\n\r\n")[2] if http else block
                    full = kind == "response"
                    digest = b32encode(sha1(payload).digest()).decode() if full else None
                    stated = re.sub("^sha1:", "", h.get("warc-payload-digest", "")) or None
                    if full and stated not in (None, digest):
                        raise ValueError(f"the payload of {h['warc-record-id']} doesn't match its digest")
                    rows.append({
                        "record_id": bare(h.get("warc-record-id")), "record_type": kind,
                        "concurrent_to": bare(h.get("warc-concurrent-to")), "refers_to": bare(h.get("warc-refers-to")),
                        "target_uri": h.get("warc-target-uri"), "payload_digest": digest or stated,
                        "payload_bytes": len(payload) if full else None, "payload": payload if full else None,
                        "fields": block.decode() if kind in ("metadata", "request") else None})
                    held += len(payload)
                    if held > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the (gzipped or plain) WARC files under ``path``; payload digests are verified."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_rows, _RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, joined by WARC-Concurrent-To with its request and metadata.

    A capture whose request or metadata is missing has null there; of several, one is kept.
    """
    main = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to", "fields")
    side = (records.where("concurrent_to is not null").groupBy(F.col("concurrent_to").alias("record_id"))
            .agg(*[F.min(F.when(F.col("record_type") == kind, F.struct("record_id", "fields"))).alias(kind)
                   for kind in ("request", "metadata")]))
    return main.join(side, "record_id", "left")
