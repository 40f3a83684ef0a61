"""Archives read back as they were written."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tableguard.llm.warc import CHUNK, START, chunked, read_archive, read_records, unchunked, write_archive

SCHEMA = "page_id BIGINT, url STRING, html STRING, payload INT"


@pytest.mark.parametrize("payload", [b"", b"x", b"0\r\n\r\n" * 30, START.encode() * 5, random.Random(1).randbytes(50_000)])
def test_framing_round_trip(payload):
    assert unchunked(chunked(payload, 100)) == payload
    assert START.encode() not in chunked(payload, 100)


def test_pages_round_trip(spark, tmp_path):
    long_text = "".join(random.Random(2).choice("aé€😀\r\n ") for _ in range(9000))
    copy = "the same page " * 20
    rows = [(1, "http://a/ b\r\n", "short"), (2, None, None), (3, "u", START * 40), (4, "u", long_text), (5, "u", copy), (6, "v", copy),
            (7, "w", copy), (7, "w", copy), (8, "u", "short"), (None, "n", copy), (9, "x", long_text + "."), (10, "u", "\r\n\r\nWARC/1.0")]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), path, segment_bytes=1000)
    got = read_archive(spark, path).collect()
    assert len(got) == len(rows)
    want = {i: (h or "").encode() for i, _, h in rows}
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {6: 5, 7: 5}
    for r in got:
        assert r.digest == hashlib.sha256(want[r.page_id]).hexdigest()
        if r.record_type == "response":
            assert bytes(r.payload) == want[r.page_id]


@pytest.mark.parametrize("end", ["WARC/1.1", "WARC/1.1\r\n", "WARC/1.0\r\n", "\r\n\r\nWARC/1.", "WARC/1.1\r\n\r\n"])
def test_texts_that_look_like_the_start_of_a_record(spark, tmp_path, end):
    # The second and third page put the words at the border of a chunk.
    htmls = [end, "x" * (CHUNK - len(end)) + end, "x" * (CHUNK - 8) + end * 3 + "y", end * 500, ""]
    rows = [(i, f"http://a/{i}/WARC/1.1", html, 0) for i, html in enumerate(htmls)] + [(9, "WARC/1.1", None, 0)]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, SCHEMA), path, segment_bytes=3000)
    got = {r.page_id: (r.url, bytes(r.payload).decode()) for r in read_archive(spark, path).collect()}
    assert got == {i: (url, html or "") for i, url, html, _ in rows}


def test_archives_from_elsewhere(spark, tmp_path):
    # Made up for the test: version 1.0, an info record first, a plain body, and a response without a block.
    record = lambda kind, more: f"WARC/1.0\r\nWARC-Record-ID: <{kind}>\r\nWARC-Type: {kind}\r\n{more}"
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nplain body"
    text = record("warcinfo", "Content-Length: 4\r\n\r\ninfo\r\n\r\n") + record(
        "response", f"Page-ID: 3\r\nContent-Length: {len(http)}\r\n\r\n{http}\r\n\r\n") + record("response", "Page-ID: 4\r\n\r\n")
    (tmp_path / "other.warc").write_bytes(text.encode())
    got = read_archive(spark, str(tmp_path / "other.warc")).where("record_type = 'response'").collect()
    assert {r.page_id: r.payload and bytes(r.payload) for r in got} == {3: b"plain body", 4: None}


def test_a_lost_segment_is_noticed(spark, tmp_path):
    path, cut = str(tmp_path / "archive"), str(tmp_path / "cut")
    write_archive(spark.createDataFrame([(1, "u", "y" * 5000, 0)], SCHEMA), path, segment_bytes=1000)
    assert read_records(spark, path).where("whole").count() == 6
    lines = spark.read.option("lineSep", START).text(path).where("value != '' and not value like '%Segment-Number: 3%'")
    lines.select(F.concat(F.lit(START), "value").alias("value")).write.option("lineSep", "\r\n").text(cut)
    assert [r.payload for r in read_archive(spark, cut).collect()] == [None]


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).collect() == []
