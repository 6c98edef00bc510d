"""Pages written to archives and read back."""

from __future__ import annotations

import hashlib
import struct
from collections import Counter

import pytest
import zstandard

from riskline.llm import warc
from riskline.session import run_folder

# Made-up pages: copies above and below the size limit, nulls and odd addresses.
BIG = "<p>" + "Grüße, world. " * 100 + "</p>"
PAGES = [
    (1, "http://a.example/1", BIG), (7, "http://a.example/7 b\r\nX: y%41", BIG), (4, None, BIG), (2, "http://a.example/2", "<p>small</p>"),
    (3, "http://a.example/3", "<p>small</p>"), (5, "", None), (6, "http://ü.example/", ""), (None, "http://none.example", BIG),
    (8, "http://a.example/8", "x" * 999), (9, "http://a.example/9", "x" * 999), (10, "u", "y" * 1000), (11, "u", "y" * 1000),
    (12, "u", "\r\n\r\nhead-like\r\n\r\n" + "z" * 3_000_000), (13, "u", "\x00\x01 no markup"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*p, "x", 0) for p in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string, payload int").repartition(3)


def test_records_come_back(spark, pages):
    folder = run_folder(spark, "archives")
    warc.write_archives(pages, folder, "2024-01-01T00:00:00Z")
    rows = warc.read_archives(spark, folder).collect()
    holder = {BIG: 7, "y" * 1000: 11}
    expected = Counter()
    for page, url, html in PAGES:
        payload = (html or "").encode()
        refers = holder.get(html) if page != holder.get(html) else None
        expected[page, url, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers,
                 None if refers else payload] += 1
    assert expected == Counter(
        (r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
        for r in rows
    )


def test_dictionary_leads_and_every_record_is_a_frame():
    records = [warc.make_record(i, f"http://a.example/{i}", b"<html>%d same words in all" % i * 20, "0", None, "d") for i in range(300)]
    frames = list(warc.compressed(iter(records)))
    magic, size = struct.unpack_from("<II", frames[0])
    assert magic & 0xFFFFFFF0 == 0x184D2A50 and size == len(frames[0]) - 8
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(frames[0][8:]))
    assert [reader.decompress(f) for f in frames[1:]] == records
    assert list(warc.records_of(b"".join(frames))) == records
    assert sum(map(len, frames[1:])) < sum(len(zstandard.compress(r)) for r in records)


def test_no_pages(spark, pages):
    folder = run_folder(spark, "archives")
    warc.write_archives(pages.where("false"), folder, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0


def test_archives_have_a_bounded_size(spark):
    folder = run_folder(spark, "archives")
    rows = spark.range(3000).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(cast(id AS string), 512), 3) AS html").coalesce(1)
    warc.write_archives(rows, folder, "2024-01-01T00:00:00Z", archive_bytes=100_000)
    sizes = [len(r.content) for r in spark.read.format("binaryFile").load(folder).select("content").collect()]
    assert len(sizes) > 3 and max(sizes) < 200_000
    back = warc.read_archives(spark, folder)
    assert back.count() == back.select("page_id").distinct().count() == 3000
