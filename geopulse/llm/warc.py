"""WARC archives of web pages: writing with revisit records and segments, reading with reassembly.

Every page becomes one record. Of equal payloads the page with the smallest ``page_id``
is the ``response``; the others are ``revisit`` records that name it and carry no
payload. Payloads go out in chunked transfer framing; one above ``SEGMENT`` bytes is
split: the first part is the response, the rest ``continuation`` records with the
response's id as origin and their segment number, the last with the total length.

Archives are gzip files written by Spark, each row one record, so they are committed and
read through whatever storage the session uses. The reader parses the archives in
parallel, groups the parts of split records by origin, orders them, and checks total
length and digest.

A null html is an empty payload. Rows without ``page_id`` get records of their own and
are never referred to when another page has the same payload. Whole repeats of a row are
written and read one by one; revisits of such a page name the page but no single record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import work_dir
from geopulse.llm.tables import ship_package, size_checked, stored

SEGMENT = 32 << 10
ARCHIVE_RECORDS = 2000
LEAST_REVISIT = 0  # bytes; smaller payloads are always written in full
_CHUNK = 8 << 10
_END = b"\r\n\r\n"


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[k:k + _CHUNK] for k in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[line + 2:line + 2 + size])
        at = line + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("chunk without end")
        at += 2


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(kind: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]).encode() + _END


def page_records(row: int, page: int | None, url: str | None, payload: bytes, origin: int | None, segment: int = SEGMENT,
                 alone: bool = False) -> list[bytes]:
    """The records of one page, without the blank lines that end them.

    ``origin`` is the page that has the payload, for a revisit. ``alone`` says that just one row has that page and payload:
    its record is named after both, so that revisits can refer to it.
    """
    shared = f"<urn:page-id:{page if origin is None else origin}:{digest(payload)}>" if alone else None
    name = shared if shared and origin is None else f"<urn:page:{row}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    common = {"WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"[\x00-\x20]", "%20", url or "about:blank"),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Page-ID": page}
    if origin is not None:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload)
        return [_head("revisit", common | {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                           "WARC-Refers-To": shared, "X-Refers-To-Page-ID": origin, "Content-Length": len(block)}) + block]
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[k:k + segment] for k in range(0, len(block), segment)]
    if len(parts) == 1:
        return [_head("response", common | {"Content-Length": len(block)}) + block]
    out = [_head("response", common | {"WARC-Segment-Number": 1, "Content-Length": len(parts[0])}) + parts[0]]
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        out.append(_head("continuation", {"WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": common["WARC-Date"], "WARC-Segment-Origin-ID": name,
                                          "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total, "Content-Length": len(part)}) + part)
    return out


def write_archives(pages: DataFrame, path: str, least_revisit: int = LEAST_REVISIT, segment: int = SEGMENT) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"))
    key = F.sha1("payload").alias("content")
    same = pages.where(F.octet_length("payload") >= least_revisit).groupBy(key, "page_id").agg(F.count(F.lit(1)).alias("rows"))
    copies = same.groupBy("content").agg(F.min("page_id").alias("first_id"), F.sum("rows").alias("pages"), (F.min_by("rows", "page_id") == 1).alias("alone"))
    copies = stored(copies.where("pages > 1").select("content", "first_id", "alone"), "warc-copies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row, page, url, payload, first, alone in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records += page_records(row, page, url, payload, None if first is None or first == page else first, segment,
                                        first is not None and alone)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    rows = pages.withColumn("content", F.sha1("payload")).join(size_checked(copies, 56), "content", "left")
    rows.select(F.monotonically_increasing_id(), "page_id", "url", "payload", "first_id", "alone").mapInArrow(run, "value binary") \
        .select(F.col("value").cast("string")).write.option("lineSep", _END.decode()).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path, compression="gzip")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        stop = archive.index(_END, at)
        lines = archive[at:stop].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        yield fields, archive[stop + 4:stop + 4 + size]
        at = stop + 8 + size


def _page(fields: dict[str, str], block: bytes) -> dict:
    """What a whole record says about its page; the payload is checked against its digest."""
    head, _, body = block.partition(_END)
    kind, stated = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        return {"page_id": page, "payload": None, "payload_bytes": size, "payload_digest": stated, "record_type": kind,
                "refers_to": int(fields["X-Refers-To-Page-ID"])}
    payload = unchunked(body)
    if digest(payload) != stated:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {"page_id": page, "payload": payload, "payload_bytes": len(payload), "payload_digest": stated, "record_type": kind, "refers_to": None}


PAGE = "page_id bigint, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_PAGE_SCHEMA = pa.schema([("page_id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all archives under ``path``; revisits have no payload but its size and digest."""
    part = pa.schema([*_PAGE_SCHEMA, ("origin", pa.string()), ("number", pa.int32()), ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found = []
                for fields, block in records(gzip.decompress(archive.as_buffer())):
                    if "WARC-Segment-Number" in fields:
                        found.append({"origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "number": int(fields["WARC-Segment-Number"]),
                                      "fields": list(fields.items()), "block": block})
                    else:
                        found.append(_page(fields, block))
                yield pa.RecordBatch.from_pylist(found, part)

    def reassemble(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("number")
        block, last = b"".join(parts["block"]), dict(parts["fields"].iloc[-1])
        if parts["number"].tolist() != list(range(1, len(parts) + 1)) or len(block) != int(last.get("WARC-Segment-Total-Length", -1)):
            raise ValueError(f"segments of {parts['origin'].iloc[0]} are not complete")
        page = pd.DataFrame([_page(dict(parts["fields"].iloc[0]), block)])
        return page.astype({"page_id": "Int64", "refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    parsed = archives.mapInArrow(parse, f"{PAGE}, origin string, number int, fields map<string,string>, block binary")
    parsed = stored(parsed, "warc-parsed")
    whole = parsed.where("origin is null").select(*_PAGE_SCHEMA.names)
    split = parsed.where("origin is not null").select("origin", "number", "fields", "block")
    return whole.unionByName(split.groupBy("origin").applyInPandas(reassemble, PAGE))


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back and report each page's record."""
    ship_package(spark)
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
