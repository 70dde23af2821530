import base64
import hashlib

import pytest

from saleslens.llm import warc
from saleslens.session import shared_output_dir
from tests.conftest import data_dir

PAGES = [(1, "http://a.example", "<p>x</p>"), (2, "http://b.example", "<p>x</p>"), (3, None, None), (4, "u\r\nX: y", ""), (5, "c", "é\r\n\r\nWARC/1.1\r\n"), (2, "http://b.example", "<p>x</p>"), (None, "n", "<p>x</p>"), (7, "d", "z" * 300_000)]


@pytest.fixture
def archive(spark):
    folder = shared_output_dir(spark, "test-archive")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS address", "2 AS digest", "3 AS of")
    warc.write_archive(pages, folder)
    return folder


def test_records_come_back_as_written(spark, archive):
    records = warc.read_records(spark, archive).collect()
    assert sorted((r["page_id"] or 0, bytes(r["payload"])) for r in records) == sorted((i or 0, (h or "").encode()) for i, _, h in PAGES)
    assert all(r["headers"].startswith("WARC/1.1\r\nWARC-Type: re") and r["headers"].endswith("\r\n\r\n") for r in records)
    assert all("\r\nX:" not in r["headers"] for r in records)
    assert warc.read_payloads(spark, archive).count() == 4


def test_copies_refer_to_the_largest_page(spark, archive):
    index = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in warc.read_index(spark, archive).collect())
    assert index == [(0, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None), (7, "response", None)]


def test_exported_files_parse_by_content_length(spark, archive):
    target = shared_output_dir(spark, "test-warc")
    warc.export_warc(spark, archive, target)
    data = b"".join(bytes(r[0]) for r in spark.read.format("binaryFile").load(f"{target}/part-*").select("content").collect())
    seen = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        seen.append(rest[:size])
        data = rest[size + 4 :]
    assert len(seen) == len(PAGES) and sorted(map(len, seen))[-2:] == [16, 300_000]


def test_whole_table(spark):
    tables = data_dir("sf0.001")
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    newest = {}
    for p in pages:
        newest[p["html"] or ""] = max(p["page_id"], newest.get(p["html"] or "", -1))
    want = set()
    for p in pages:
        body, last = (p["html"] or "").encode(), newest[p["html"] or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        kind = "response" if last == p["page_id"] else "revisit"
        want.add((p["page_id"], len(body), digest, kind, None if kind == "response" else last))
    assert {tuple(r) for r in warc.archived_pages(spark, tables).collect()} == want


def test_small_payloads_and_empty_table(spark):
    folder = shared_output_dir(spark, "test-archive")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, folder, min_bytes=9)
    assert {r["record_type"] for r in warc.read_index(spark, folder).collect()} == {"response"}
    folder = shared_output_dir(spark, "test-archive")
    warc.write_archive(pages.limit(0), folder)
    assert warc.read_index(spark, folder).collect() == []
