"""WARC archives: round trips through the index, and records as other readers see them."""

import gzip
import os
from glob import glob

from pyspark.sql import functions as F

from tickstream.llm import warc_store
from tickstream.llm.warc_store import base32_sha1, build_index, lookup, read_records, url_key, write_archives

SCHEMA = "id long, url string, payload string"
#: Made up for the test.
PAGES = [
    (5, "https://a.example/1", "same"), (3, "https://b.example/2", "same"), (9, None, "same"), (4, "http://c.example:8080?q\n=1", ""),
    (6, "no scheme", None), (7, "https://a.example/1", "other \r\n\r\n text é"), (8, "", "x" * 300_000), (None, "https://d.example", "same"),
    (3, "https://b.example/2", "same"),
]


def stored(spark, scratch, rows, **limits):
    captures = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return build_index(write_archives(captures, scratch), scratch, **limits)


def found(spark, scratch, index, urls):
    entries = lookup(spark.createDataFrame([(u,) for u in urls], "url string"), index, scratch)
    return read_records(entries, scratch).collect()


def test_round_trip(spark, scratch):
    index = stored(spark, scratch, PAGES, block_lines=2)
    records = found(spark, scratch, index, [url for _, url, _ in PAGES])
    key = lambda r: (r[0] is None, r[0] or 0)
    content = lambda text: (text or "").encode()
    refers = {5: 3, 9: 3, 6: 4}
    expected = sorted(((i, url, len(content(t)), base32_sha1(content(t)), refers.get(i)) for i, url, t in PAGES), key=key)
    assert sorted(((r.id, r.url, r.payload_bytes, r.payload_digest, r.refers_to) for r in records), key=key) == expected
    assert all(r.intact and (r.record_type == "revisit") == (r.refers_to is not None) for r in records)
    texts = {i: content(t) for i, _, t in PAGES}
    assert all(r.payload == texts[r.id] for r in records if r.record_type == "response")


def test_lookup_over_many_blocks_and_files(spark, scratch):
    hot = [(i, "https://hot.example/", f"capture {i}") for i in range(400)]
    others = [(1000 + i, f"https://site{i}.example/{i}", f"page {i}") for i in range(300)]
    index = stored(spark, scratch, hot + others, block_lines=10, file_lines=100)
    assert index.count() > 3
    records = found(spark, scratch, index, ["https://hot.example/", "https://site7.example/7", "https://site7.example/", "zz://zz", "aa://aa", None])
    assert sorted(r.id for r in records) == [*range(400), 1007]


def test_archives_are_plain_gzip_members(spark, scratch):
    stored(spark, scratch, PAGES)
    content = b"".join(gzip.open(f).read() for f in glob(os.path.join(scratch, "*.warc.gz")))
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    assert content.count(b"WARC-Type: revisit") == 3 and b"WARC-Target-URI: http://c.example:8080?q%0A=1\r\n" in content


def test_nothing_to_archive(spark, scratch):
    index = stored(spark, scratch, [])
    assert found(spark, scratch, index, ["https://a.example/1"]) == []


def test_small_payloads_can_stay_whole(spark, scratch):
    captures = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy"), (3, "c", "xyz"), (4, "d", "xyz")], SCHEMA)
    marked = warc_store.with_references(captures.withColumn("first", F.lit(1)), smallest=3)
    assert {r.id: r.refers_to for r in marked.collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_keys_start_with_the_reversed_host():
    assert url_key("http://www.Example.com:80/a?b") == "com,example,www:80)/a?b"
    assert url_key("https://a.b?x=/") == "b,a)?x=/" and url_key(None) == ""
