"""Pages written to archives come back whole, whatever their payloads hold."""

from __future__ import annotations

import hashlib
import random

import pytest

from pillarscore.llm import web_archive

# Made up for the test: a whole record that stands inside a payload.
RECORD = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
SCHEMA = "page_id long, url string, html string, size string, digest string"


def invented_pages() -> list[tuple]:
    r = random.Random(3)
    odd = [None, "", "a" * 2000, RECORD.rstrip() + "\r\n", "WARC/1.0\r\n\r\n\r\n", "\r\n\r\n" * 3, "é\u0000" * 400_000]
    texts = [*odd, *(RECORD * r.randint(1, 30) for _ in range(15)), *("x WARC/1.0\r\n" * n for n in range(1, 150, 10))]
    texts += ["é" * r.randrange(3000) for _ in range(60)]
    rows = [(i, f"http://a.example/{i}\n?q", t, "x", "y") for i, t in enumerate(texts)]
    return rows + [(500 + i, None, "a" * 2000, None, None) for i in range(20)]


def expected(rows: list[tuple]) -> list[tuple]:
    payloads = [(r[0], (r[2] or "").encode()) for r in rows]
    largest: dict[bytes, int] = {}
    for page, data in payloads:
        if len(data) >= 1000 and page is not None:
            largest[data] = max(page, largest.get(data, page))
    out = []
    for page, data in payloads:
        first = largest.get(data, page)
        kind = ("response", None) if first == page else ("revisit", first)
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), *kind))
    return sorted(out, key=str)


def read_back(spark, path: str, window: int) -> list[tuple]:
    pages = web_archive.archived_pages(web_archive.read_archive(spark, path, window))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return sorted((tuple(r) for r in pages.select(*columns).collect()), key=str)


@pytest.mark.parametrize("split, window", [("128m", web_archive.WINDOW_BYTES), ("9k", 4000)])
def test_round_trip(spark, scratch, split, window):
    # Repeated rows and a missing id keep their records.
    rows = invented_pages()
    rows += [rows[2], rows[-1], (None, "http://b.example", "b" * 50, None, None), (None, None, "a" * 2000, None, None)]
    web_archive.write_archive(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        assert read_back(spark, scratch, window) == expected(rows)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_payloads_and_urls(spark, scratch):
    pages = spark.createDataFrame([(7, "http://a.example/\r\nx", "<p>é</p>")], "page_id long, url string, html string")
    web_archive.write_archive(pages, scratch)
    row = web_archive.archived_pages(web_archive.read_archive(spark, scratch)).first()
    assert (row.url, bytes(row.payload).decode()) == ("http://a.example/%0D%0Ax", "<p>é</p>")


def test_damaged_end_is_left_out(spark, scratch):
    whole = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\nhello"
    text = spark.createDataFrame([(whole.format(5),), (whole.format(50),)], "value string").coalesce(1)
    text.write.option("lineSep", "\r\n\r\n").text(scratch)
    assert [bytes(r.block) for r in web_archive.read_archive(spark, scratch).collect()] == [b"hello"]


def test_empty_table(spark, scratch):
    web_archive.write_archive(spark.createDataFrame([], SCHEMA), scratch)
    assert read_back(spark, scratch, web_archive.WINDOW_BYTES) == []
