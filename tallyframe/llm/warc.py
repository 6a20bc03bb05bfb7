"""Web archives: pages written as WARC files, and segmented records put together again.

The writer stores each different payload once. Later pages with the same payload
become revisit records. Responses use chunked transfer framing, and a record
longer than ``SEGMENT_BYTES`` is cut into segments that may lie anywhere.

The reader parses all files at once. It groups continuation records by the
identifier of their origin, orders them by segment number, verifies the total
length and decodes the chunked framing. Only segmented records are shuffled.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.binary_files import read_binary, write_binary
from tallyframe.llm.text import whole

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
LINE = b"\r\n"
GZIP = b"\x1f\x8b"
RECORD_ID = "<urn:page:{}>"
CAPTURED = "2025-01-01T00:00:00Z"  # fixed, so that reruns write the same files

PARSED = (
    "record_id string, type string, uri string, digest string, refers_to string, "
    "origin string, segment int, total long, block binary"
)
PAYLOADS = "record_id string, record_type string, uri string, payload binary, payload_bytes long, payload_digest string, refers_to string"


# Writing


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """Frame a payload for chunked transfer."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def _record(headers: dict[str, str | int | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", *[f"{name}: {value}" for name, value in headers.items() if value is not None]]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + 2 * LINE + block + 2 * LINE


def page_records(page_id: int, uri: str | None, payload: bytes, first_id: int) -> list[bytes]:
    """A page's records: a revisit, a response, or the segments of a long response."""
    digest, revisit = payload_digest(payload), first_id != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    framing = f"Content-Length: {len(payload)}" if revisit else "Transfer-Encoding: chunked"
    block = f"{http}{framing}\r\n\r\n".encode() + (b"" if revisit else chunked(payload))
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": RECORD_ID.format(first_id) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    if len(block) <= SEGMENT_BYTES:
        return [_record(headers, block)]
    parts = [block[at : at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    records = [_record(headers | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], start=2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": RECORD_ID.format(f"{page_id}:{number}"),
            "WARC-Date": CAPTURED,
            "WARC-Segment-Origin-ID": RECORD_ID.format(page_id),
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        records.append(_record(more, part))
    return records


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0
) -> None:
    """Write every page to gzipped WARC files in a new folder.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id is the response and the others revisit it. A null page is an
    empty payload; a null address is left out. Ids must be unique integers;
    other columns are ignored.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200).to_pylist()
                found = [r for p in rows for r in page_records(p["id"], p["url"], p["html"].encode(), p["first"])]
                yield pa.record_batch([pa.array([r.removesuffix(LINE) for r in found], pa.binary())], names=["record"])

    html = whole(F.col(html_col))
    known = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    known = known.withColumn("digest", F.when(F.octet_length("html") >= min_bytes, F.sha2("html", 256)))
    firsts = known.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count("id").alias("pages"))
    firsts = firsts.where("pages > 1").drop("pages")
    dealt = known.join(firsts, "digest", "left").select("id", "url", "html", F.coalesce("first", "id").alias("first"))
    write_binary(dealt.mapInArrow(records, "record binary"), F.col("record"), path, separator="\r\n", compression="gzip")


# Reading


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of one uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.find(2 * LINE, at)
        if end < 0 or not content.startswith(b"WARC/", at):
            raise ValueError(f"no WARC record at byte {at}")
        fields = [line.partition(b":") for line in content[at:end].split(LINE)[1:]]
        head = {name.strip().lower().decode(): value.strip().decode() for name, _, value in fields}
        start, size = end + 4, int(head["content-length"])
        if start + size + 4 > len(content):
            raise ValueError(f"the record at byte {at} is cut off")
        number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
        yield {
            "record_id": head["warc-record-id"],
            "type": head["warc-type"],
            "uri": head.get("warc-target-uri"),
            "digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": head.get("warc-refers-to"),
            "origin": head.get("warc-segment-origin-id", head["warc-record-id"]),
            "segment": number and int(number),
            "total": total and int(total),
            "block": content[start : start + size],
        }
        at = start + size + 4


def dechunked(body: bytes) -> bytes:
    """Take chunked transfer framing off; chunk extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(LINE, at)
        size = int(body[at:end].partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size or body[end + 2 + size : end + 4 + size] != LINE:
            raise ValueError("a chunk is cut off")
        parts.append(part)
        at = end + 4 + size


def decode_record(record: dict) -> dict:
    """Payload, its size and its digest. A revisit has no payload and states both."""
    head, _, body = record["block"].partition(2 * LINE)
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(LINE)[1:])}
    known = {key: record[key] for key in ("record_id", "uri", "refers_to")} | {"record_type": record["type"]}
    if record["type"] == "revisit":
        size = int(fields.get(b"content-length", b"0"))
        return known | {"payload": None, "payload_bytes": size, "payload_digest": record["digest"]}
    payload = dechunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    digest = payload_digest(payload)
    if record["digest"] not in (None, digest):
        raise ValueError(f"{record['record_id']} has another payload than its digest states")
    return known | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All response and revisit records of a folder of WARC files, gzipped or plain, whole and decoded.

    Columns: ``record_id``, ``record_type``, ``uri``, ``payload`` (null for a
    revisit), ``payload_bytes``, ``payload_digest`` and ``refers_to``. A record
    whose segments are incomplete, whose length differs from the stated total, or
    whose payload doesn't match its digest fails the read.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, archive = [], content.as_py()
                if archive.startswith(GZIP):
                    archive = gzip.decompress(archive)
                for record in parse_records(archive):
                    rows.append(record)
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, parsed)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, parsed)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = [decode_record(record) for record in batch.slice(at, 200).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, payloads)

    parsed, payloads = _arrow(PARSED), _arrow(PAYLOADS)
    records = read_binary(spark, path).select("content").mapInArrow(parse, PARSED)
    entire = records.where("segment is null").select("record_id", "type", "uri", "digest", "refers_to", "block")
    return entire.unionByName(reassembled(records.where("segment is not null"))).mapInArrow(decode, PAYLOADS)


def reassembled(segments: DataFrame) -> DataFrame:
    """One whole record per origin identifier; missing or repeated segments raise an error."""
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    whole_records = segments.groupBy("origin").agg(
        *[first(name) for name in ("type", "uri", "digest", "refers_to")],
        F.max("total").alias("total"),
        parts.alias("parts"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda so_far, part: F.concat(so_far, part["block"]))
    numbers = F.transform("parts", lambda part: part["segment"])
    complete = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (F.octet_length("block") == F.col("total"))
    message = F.concat(F.lit("incomplete segments of "), F.col("origin"))
    checked = F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(F.raise_error(message).cast("binary"))
    whole_records = whole_records.withColumn("block", block)
    return whole_records.select(F.col("origin").alias("record_id"), "type", "uri", "digest", "refers_to", checked.alias("block"))
