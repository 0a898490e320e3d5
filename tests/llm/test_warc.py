from __future__ import annotations

import glob
import hashlib

import pytest

from refinery.llm import jobs, warc

LONG = "<p>" + "ü" * 600
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\nxx"
PAGES = [(1, "a", LONG), (2, "a", LONG), (3, None, LONG), (None, "b c", LONG), (4, "x", "short"), (5, "x", "short"), (6, "x", None),
         (7, "x", ""), (8, "x", FAKE.format(2) + "\r\n\r\n" + FAKE.format(9999999)), (9, "x", "WARC/1.1\r\n" * 5 + "end"),
         (10, "x", "\r\n\r\nWARC/1.1\r\n"), (11, "x", "y" * 300_000), (3, None, LONG), (12, "x", FAKE.format(0)[:-2] + "\r\n\r\n")]


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_pages_come_back_whole(spark, tmp_path, split):
    pages = spark.createDataFrame(PAGES + [(i, "u", f"page {i} " * (i % 50)) for i in range(100, 300)],
                                  "page_id bigint, url string, html string")
    pages.coalesce(2).write.parquet(f"{tmp_path}/pages.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = jobs.archived_pages(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for r in pages.collect():
        data = (r.html or "").encode()
        kind = ("revisit", 3) if r.html == LONG and r.page_id != 3 else ("response", None)
        want.append((r.page_id, len(data), hashlib.sha1(data).hexdigest(), *kind))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_a_file_ends_at_its_first_damaged_record_and_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(5)], "page_id bigint, url string, html string")
    warc.write_warc(pages.coalesce(1), f"{tmp_path}/a", "page_id", "url", "html")
    (name,) = glob.glob(f"{tmp_path}/a/part*")
    data = open(name, "rb").read()
    (tmp_path / "b").mkdir()
    (tmp_path / "b/cut.warc").write_bytes(data.replace(b"page 3", b"pg 3"))
    records = warc.with_payload(warc.read_warc(spark, f"{tmp_path}/b"))
    assert [bytes(r.payload) for r in records.orderBy("payload").collect()][:3] == [b"page 0", b"page 1", b"page 2"]
    assert records.count() <= 4
    pages.limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path)).collect() == []
