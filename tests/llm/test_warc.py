"""Archives read back equal the pages written."""

import pytest
from pyspark.sql import functions as F

from dayloom.llm import warc
from dayloom.session import new_work_dir

SCHEMA = "page_id long, url string, html string, origin string, digest string"


def test_round_trip_with_copies_segments_and_odd_rows(spark):
    long = "<p>déjà 漢字\r\n\r\nWARC/1.1\r\n</p>" * 4000
    rows = [(1, "http://a/ b\n", "<a>"), (2, None, "<a>"), (3, "u", None), (4, "u", ""), (5, "u", long), (6, "u", long), (None, "u", "<a>"), (None, "u", "alone"), (1, "http://a/", "<a>"), (7, "ü", "x\n")]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    folder = new_work_dir(spark, "test-warc")
    warc.write_archives(pages, folder)
    assert warc.read_records(spark, folder).where("record_type = 'continuation'").count() > 5
    got = warc.read_pages(spark, folder).collect()
    first = {"<a>": 1, "": 3, long: 5, "alone": None, "x\n": 7}
    expected = []
    for i, _, html in rows:
        html = html or ""
        revisit = first[html] is not None and i != first[html]
        expected.append((str(i), len(html.encode()), "revisit" if revisit else "response", first[html] if revisit else None, None if revisit else html.encode()))
    assert sorted(map(str, expected)) == sorted(str((str(r.page_id), r.payload_bytes, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))) for r in got)
    for r in got:
        if r.payload is not None:
            assert r.payload_digest == warc.payload_digest(bytes(r.payload))


def test_small_payloads_are_no_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "abc", "", ""), (2, "u", "abc", "", ""), (3, "u", "abcdef", "", ""), (4, "u", "abcdef", "", "")], SCHEMA)
    folder = new_work_dir(spark, "test-warc")
    warc.write_archives(pages, folder, least_bytes=4)
    assert {r.page_id for r in warc.read_pages(spark, folder).where("record_type = 'revisit'").collect()} == {4}


def test_no_pages(spark):
    folder = new_work_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.read_pages(spark, folder).count() == 0


def test_chunk_framing():
    for text in ("", "a", "é" * 9000):
        assert warc.unframe_chunks(warc.frame_chunks(text).encode()) == text.encode()
    assert warc.unframe_chunks(b"3;name=x\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unframe_chunks(b"5\r\nab")


def test_a_lost_segment_ends_the_read(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "u", "z" * 50_000, "", "")], SCHEMA)
    folder = new_work_dir(spark, "test-warc")
    warc.write_archives(pages, folder)
    whole = warc.read_records(spark, folder)
    monkeypatch.setattr(warc, "read_records", lambda *_: whole.where(F.coalesce(F.col("segment") != 2, F.lit(True))))
    with pytest.raises(Exception, match="incomplete"):
        warc.read_pages(spark, folder).collect()
