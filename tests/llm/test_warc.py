"""WARC round trip, revisits and filters."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.queries import archived_pages
from ledgerlens.llm.warc import InflatedMember, arrow_uri, fresh_folder, gzip_member, read_archives, write_archives

#: Pages made up for the test: repeated, empty and NULL payloads, line ends that look like headers.
PAGES = [(1, "http://a/1", "<p>x</p>"), (2, "http://a/2", "<p>x</p>"), (3, None, None), (4, "http://a/\r\nb", ""),
         (5, "http://a/5", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n\u00e9"), (6, "http://a/6", "y" * 3_000_000), (None, "http://a/7", "z")]


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip(spark, compress):
    folder = fresh_folder(spark, "warc-test")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder, compress=compress)
    got = {r["record_id"]: r for r in read_archives(spark, folder).collect()}
    assert len(got) == len(PAGES)
    for key, _, html in PAGES:
        row, payload = got[None if key is None else str(key)], (html or "").encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = {1: "2", 3: "4"}.get(key)
        assert (row["record_type"], row["refers_to"]) == ("revisit" if again else "response", again)
        assert row["payload"] == (None if again else payload)


def test_members_of_other_writers(spark):
    """Plain gzip members without the length field."""
    first, second = b"WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", b"next"
    source = io.BufferedReader(io.BytesIO(gzip.compress(first) + gzip.compress(second)))
    member = InflatedMember(source)
    assert io.BufferedReader(member).read(8) == b"WARC/1.0"
    source.seek(member.end())
    assert gzip.decompress(source.read()) == second
    assert gzip.decompress(gzip_member(first)) == first


@pytest.mark.parametrize("pushed", ["false", "true"])
def test_filters(spark, pushed):
    setting = "spark.sql.python.filterPushdown.enabled"
    folder = fresh_folder(spark, "warc-test")
    write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), folder)
    before = spark.conf.get(setting)
    spark.conf.set(setting, pushed)
    try:
        records = read_archives(spark, folder)
        assert records.where("record_type = 'revisit'").count() == 2
        assert records.where(F.col("target_uri").isin("http://a/5", "http://a/6") & (F.col("record_type") == "response")).count() == 2
    finally:
        spark.conf.set(setting, before)


def test_sample_agrees_with_plain_grouping(spark, tiny_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tiny_dir}/pages.parquet").collect()}
    last = {}
    for key, payload in sorted(pages.items()):
        last[payload] = key
    want = {(key, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
             "response" if last[p] == key else "revisit", None if last[p] == key else last[p]) for key, p in pages.items()}
    assert {tuple(r) for r in archived_pages(spark, tiny_dir).collect()} == want


def test_empty_table(spark):
    folder = fresh_folder(spark, "warc-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_names_of_object_stores():
    """Hadoop and Arrow name the same store differently."""
    assert arrow_uri("s3a://bucket/some/folder") == "s3://bucket/some/folder"
    assert arrow_uri("hdfs://host:8020/x") == "hdfs://host:8020/x" and arrow_uri("/plain/path") == "/plain/path"
