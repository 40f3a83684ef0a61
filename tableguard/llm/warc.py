"""Web archives: pages written as WARC records and read back whole.

Spark's text writer and reader move the bytes, with the blank lines between
records as line separators, so archives can lie in any store Spark reaches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "WARC/1.1\r\n", "\r\n\r\n"
VERSION = "WARC/1."  # how records of all versions in use begin
CHUNK = 8192


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """Chunked transfer framing. What begins a record is never left whole, so a
    reader can tell records apart without reading them in order."""
    cuts = {*range(0, len(payload), size), len(payload)}
    cuts |= {m.start() + 4 for m in re.finditer(re.escape(VERSION.encode()), payload)}
    at = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(at, at[1:], strict=False)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(block: bytes) -> bytes:
    """The payload inside chunked transfer framing; raises when it breaks off."""
    parts, at = [], 0
    while True:
        end = block.index(b"\r\n", at)
        size = int(block[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size + 2
        if at > len(block):
            raise ValueError("a chunk is cut short")
        parts.append(block[end + 2:at - 2])


@F.udf(T.ArrayType(T.BinaryType()), useArrow=True)
def response_segments(payload, segment_bytes):
    """The HTTP response with this payload, cut into segments for one record each."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head + chunked(bytes(payload))
    return [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]


@F.udf(T.BinaryType(), useArrow=True)
def response_payload(segments, total):
    """The payload of an HTTP response given in segments; null when bytes or a whole block are missing."""
    if any(s is None for s in segments):
        return None
    block = b"".join(map(bytes, segments))
    if total is not None and len(block) != total:
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    try:
        return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body
    except ValueError:
        return None


def first_pages(pages: DataFrame, page_id: str, payload: Column, min_bytes: int) -> DataFrame:
    """`(_page, _digest, refers_to)` of pages whose payload an earlier page already has."""
    sizes = pages.select(F.col(page_id).alias("_page"), F.sha2(payload, 256).alias("_digest"), F.length(payload).alias("n"))
    sizes = sizes.where((F.col("n") >= min_bytes) & F.col("_page").isNotNull())
    first = sizes.groupBy("_digest").agg(F.min("_page").alias("refers_to"), F.max("_page").alias("last"))
    repeated = first.where("refers_to != last").drop("last")
    return sizes.join(repeated, "_digest").where("_page != refers_to").select("_page", "_digest", "refers_to").distinct()


def write_archive(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    min_revisit_bytes: int = 100, segment_bytes: int = 16384,
) -> None:
    """Write one response or revisit per page to gzipped archives under `path`.

    A payload of `min_revisit_bytes` or more is stored once, at the smallest
    page id; the others refer to it. Responses longer than `segment_bytes` go
    on in continuation records. Null html is an empty payload. Pages without
    an id, and rows repeated whole, are stored as they come.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    plain = pages.select(
        F.col(page_id).alias("_page"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20").alias("url"),
        payload.alias("payload"))
    known = first_pages(pages, page_id, payload, min_revisit_bytes)
    rows = plain.withColumn("_digest", F.sha2("payload", 256)).join(known, ["_page", "_digest"], "left")
    rows = rows.withColumn("id", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))
    segments = F.when(F.col("refers_to").isNotNull(), F.array(F.lit(b""))).otherwise(
        response_segments("payload", F.lit(segment_bytes)))
    rows = rows.withColumn("segments", segments).select(
        "_page", "url", "_digest", "refers_to", "id", F.size("segments").alias("last"),
        F.aggregate("segments", F.lit(0), lambda n, s: n + F.length(s)).alias("total"), F.posexplode("segments").alias("no", "block"))

    def header(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    more = F.col("no") > 0
    kind = F.when(F.col("refers_to").isNotNull(), "revisit").when(more, "continuation").otherwise("response")
    head = F.concat(
        F.lit(START), header("WARC-Type", kind),
        header("WARC-Record-ID", F.when(more, F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).otherwise(F.col("id"))),
        header("WARC-Target-URI", F.col("url")), header("Page-ID", F.col("_page")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "_digest"), ~more),
        header("Refers-To-Page-ID", F.col("refers_to")),
        header("WARC-Segment-Number", F.col("no") + 1, F.col("last") > 1),
        header("WARC-Segment-Origin-ID", F.col("id"), more),
        header("WARC-Segment-Total-Length", F.col("total"), more & (F.col("no") + 1 == F.col("last"))),
        header("Content-Length", F.length("block")), F.lit("\r\n"))
    record = F.concat(head.cast("binary"), "block").cast("string")
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives: their headers and their blocks, as they stand in the files.

    Records of WARC 1.0 and 1.1 are read. `whole` is false where a block has
    fewer bytes than its header says, which also happens when an archive from
    elsewhere holds a block with a blank line and the start of a record in it.
    """
    lines = spark.read.option("lineSep", END + VERSION).text(path).where("value != ''")
    head = F.substring_index("value", END, 1)

    def header(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    rows = lines.select(head.alias("head"), F.col("value").cast("binary").alias("bytes"))
    length = header("Content-Length").cast("int")
    block = F.substring("bytes", F.octet_length("head") + len(END) + 1, length)
    return rows.select(
        header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("id"), header("WARC-Target-URI").alias("url"),
        header("Page-ID").cast("long").alias("page_id"), header("Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("digest"),
        header("WARC-Segment-Number").cast("int").alias("segment"), header("WARC-Segment-Origin-ID").alias("origin"),
        header("WARC-Segment-Total-Length").cast("long").alias("total"), block.alias("block"),
        (F.length(block) == length).alias("whole"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits with their payloads, segments put together again.

    Returns `page_id, url, record_type, refers_to, digest, payload`. Segments
    are grouped by the record they began with and ordered by number. A
    response whose total length or framing is wrong has a null payload.
    Revisits carry no payload of their own.
    """
    records = read_records(spark, path)
    single = records.where("segment is null and type != 'continuation'").select(
        "page_id", "url", "type", "refers_to", "digest", F.array("block").alias("segments"),
        F.when(~F.col("whole"), F.lit(-1)).cast("long").alias("total"))
    part = F.struct("segment", "block")
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("origin")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("page_id", "url", "type", "refers_to", "digest")],
        F.sort_array(F.collect_list(part))["block"].alias("segments"), F.coalesce(F.max("total"), F.lit(-1)).alias("total"))
    both = single.unionByName(parts.drop("origin"))
    payload = F.when(F.col("type") == "response", response_payload("segments", "total"))
    return both.select("page_id", "url", F.col("type").alias("record_type"), "refers_to", "digest", payload.alias("payload"))
