from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from data_paths import odd_tables, tables
from pyspark.sql import functions as F

from riskline.llm.warc import archive_records, archived_pages, page_record, read_archives, write_pages

DAY = "2024-01-01T00:00:00Z"


@pytest.mark.parametrize("folder", [tables, odd_tables])
def test_pages_survive_the_round_trip(spark, folder):
    pages = spark.read.parquet(folder() + "/pages.parquet").collect()
    got = {r.page_id: r for r in archived_pages(spark, folder()).collect()}
    assert len(got) == len(pages)
    largest = {}
    for p in pages:
        largest[p.html or ""] = max(p.page_id, largest.get(p.html or "", p.page_id))
    for p in pages:
        body, r = (p.html or "").encode(), got[p.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        first = largest[p.html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if first == p.page_id else ("revisit", first))
        assert r.error is None


def test_odd_rows(spark, tmp_path):
    big = "x" * (17 << 20)
    rows = [(1, None, None), (2, "http://a/\r\nb", ""), (3, "u", big), (None, "u", "é"), (None, "v", "é"), (4, "u", "z"), (4, "u", "z"), (5, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(2)
    write_pages(pages, str(tmp_path / "a"), DAY)
    got = read_archives(spark, str(tmp_path / "a")).withColumn("payload", F.col("payload").cast("string")).collect()
    assert len(got) == 8 and not [r for r in got if r.error]
    kind = {int(r.headers.get("x-page-id", 0)): r for r in got}
    assert [kind[i].record_type for i in (1, 2, 3, 5, 4, 0)] == ["revisit", "response", "revisit", "response", "response", "response"]
    assert kind[5].payload == big and kind[3].payload is None and kind[3].payload_bytes == len(big)
    assert kind[2].target_uri == "http://a/ b"
    write_pages(pages.limit(0), str(tmp_path / "b"), DAY)
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_short_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_pages(pages, str(tmp_path / "a"), DAY, min_bytes=3)
    assert read_archives(spark, str(tmp_path / "a")).filter("record_type = 'revisit'").count() == 1


def test_other_tools_read_the_members():
    both = page_record(1, "u", b"one", None, DAY) + page_record(2, "u", b"two", None, DAY)
    assert gzip.decompress(both).count(b"WARC/1.1") == 2


def test_damage_costs_only_the_damaged_record():
    good = [page_record(i, "u", b"text %d" % i, None, DAY) for i in range(3)]
    bad_digest = gzip.compress(gzip.decompress(good[1]).replace(b"text 1", b"text 9"))
    flipped = bytearray(good[1])
    flipped[40] ^= 0xFF
    for middle in (bad_digest, bytes(flipped), good[1][:-10]):
        got = list(archive_records("a", memoryview(good[0] + middle + good[2])))
        assert [r["payload"] for r in got if not r.get("error")] == [b"text 0", b"text 2"]
        assert any(r.get("error") for r in got)
