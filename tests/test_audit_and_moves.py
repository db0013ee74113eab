"""Audit of scraped prices, correlations, and the move of the feed to another number of partitions."""

import os
from collections import defaultdict

import pytest

from tests.fixtures import envelope_df, ts
from tickstream.functions.partitioner import key_partition, murmur2
from tickstream.operators.as_of import latest_before
from tickstream.plans.common import price_cursor, tick_log
from tickstream.plans.correlation import correlations
from tickstream.plans.topic_repartition import move_topic, topic_repartition
from tickstream.sources import read_log, read_price_cursor


def plain_murmur2(data: bytes) -> int:
    """The hash written as a plain loop over the bytes."""
    factor, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for at in range(0, whole, 4):
        k = int.from_bytes(data[at:at + 4], "little") * factor & low
        h = (h * factor & low) ^ ((k ^ k >> 24) * factor & low)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * factor & low
    h = (h ^ h >> 13) * factor & low
    return h ^ h >> 15


def test_murmur2(spark):
    # Made-up keys of every length modulo four, with bytes above 127.
    keys = [b"", b"a", b"ab", b"abc", b"abcd", b"abcde", b"\xff" * 7, b"\x00\x80" * 9, "Übergröße".encode(), os.urandom(101)]
    rows = spark.createDataFrame([(bytearray(k),) for k in keys] + [(None,)], "key binary")
    found = {r.key and bytes(r.key) if r.key is not None else None: r for r in rows.select("key", murmur2("key").alias("h"), key_partition("key", 12).alias("p")).collect()}
    for key in keys:
        assert found[key].h == plain_murmur2(key)
        assert found[key].p == (plain_murmur2(key) & 0x7FFFFFFF) % 12
    assert (found[None].h, found[None].p) == (None, 0)
    named = spark.createDataFrame([(bytearray(b"KORU-USD"),), (bytearray(b"VELM-USD"),)], "key binary")
    assert [r[0] for r in named.select(key_partition("key", 12)).collect()] == [4, 6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moved_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    last = defaultdict(lambda: -1)
    for r in price_cursor(spark, data_dir).where("topic = 'spot-quotes'").collect():
        last[r.partition] = max(last[r.partition], r.offset)
    records = {}
    for r in tick_log(spark, data_dir).where("topic = 'spot-quotes'").collect():
        records[r.partition, r.offset] = r
    parts = defaultdict(list)
    for (partition, offset), r in records.items():
        new = 0 if r.key is None else (plain_murmur2(bytes(r.key)) & 0x7FFFFFFF) % 12
        handled = offset <= last[partition]
        parts[new].append((not handled, r.timestamp is not None, r.timestamp, partition, offset))
    want = {
        (partition, offset): (new, at, not pending)
        for new, some in parts.items()
        for at, (pending, _, _, partition, offset) in enumerate(sorted(some))
    }
    rows = topic_repartition(spark, data_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        old = records[r.old_partition, r.old_offset]
        assert (r.new_partition, r.new_offset, r.handled) == want[r.old_partition, r.old_offset]
        assert (r.key, r.value, r.timestamp) == (old.key, old.value, old.timestamp)


def test_job_resumes_with_the_moved_cursor(spark, scratch):
    log = envelope_df(spark, [(at, f"k{at % 5}", str(at), f"2024-01-01 00:{at % 7:02}:00") for at in range(40)])
    cursor = spark.createDataFrame([("spot-quotes", 0, 24, ts("2024-01-01 00:00:00"))], "topic string, partition int, offset long, timestamp timestamp")
    move_topic(log, cursor, 3, f"{scratch}/log", f"{scratch}/cursor")
    places = {r.partition: r.offset for r in read_price_cursor(spark, f"{scratch}/cursor").collect()}
    pending = [int(r.value) for r in read_log(spark, f"{scratch}/log").collect() if r.offset > places.get(r.partition, -1)]
    assert sorted(pending) == list(range(25, 40))


def test_latest_before_without_history(spark):
    rows = spark.createDataFrame([("a", ts("2024-01-01 00:00:00")), ("a", None), (None, None)] * 2, "k string, at timestamp")
    history = spark.createDataFrame([], "k string, at timestamp, v int")
    assert [r.latest_v for r in latest_before(rows, history, "k", "at", ["at"], ["v"]).collect()] == [None] * 6


def test_correlation_of_steady_keys(spark):
    changes = {"a": [1.0, 2.0, 4.0], "b": [-2.0, -4.0, -8.0], "steady": [0.1, 0.1, 0.1], "short": [1.0]}
    rows = [(key, ts(f"2024-01-01 0{hour}:00:00"), change) for key, some in changes.items() for hour, change in enumerate(some)]
    found = {(r.key_a, r.key_b): (r.n_hours, r.correlation) for r in correlations(spark.createDataFrame(rows, "key string, hour timestamp, change double")).collect()}
    assert found == {("a", "b"): (3, pytest.approx(-1)), ("a", "steady"): (3, None), ("b", "steady"): (3, None)}
