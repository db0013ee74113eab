"""What happens after the first run: late files, backfills, cut-short writes, other topics."""

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from tests.fixtures import CORE_TICKS, envelope_df
from tickstream.functions.prices import parse_number
from tickstream.operators.change_stats import daily_change_stats
from tickstream.operators.records import quote_ticks
from tickstream.plans.daily_table import _agree, merge_days
from tickstream.plans.log_reports import price_store_kafka_offsets
from tickstream.schemas import ENVELOPE
from tickstream.sources.log import landed_log_stream
from tickstream.streaming.control import run_until_done
from tickstream.streaming.daily_stats import start_daily_stats
from tickstream.streaming.price_store import price_view, start_price_store
from tickstream.streaming.tail import start_tail, tail_view


def _land(spark, folder, ticks, age_days=0, topic="spot-quotes"):
    """Adds records to a date of the log, as files of a given age."""
    path = os.path.join(folder, "date=2024-01-01")
    before = set(os.listdir(path)) if os.path.exists(path) else set()
    envelope_df(spark, ticks).withColumn("topic", F.lit(topic)).coalesce(1).write.mode("append").parquet(path)
    then = time.time() - age_days * 86_400
    for file in set(os.listdir(path)) - before:
        os.utime(os.path.join(path, file), (then, then))


def test_files_of_any_age_arrive_and_landed_again_count_once(spark, scratch):
    log, out, checkpoint = (os.path.join(scratch, x) for x in ("log", "out", "checkpoint"))
    _land(spark, log, CORE_TICKS[:2])
    nothing = spark.createDataFrame([], ENVELOPE)

    def tail():
        run_until_done(start_tail(spark, landed_log_stream(spark, log), nothing, out, checkpoint, available_now=True))
        return sorted(r.offset for r in tail_view(spark, out).collect())

    first = tail()
    assert len(first) == 2
    _land(spark, log, CORE_TICKS[2:4], age_days=8)
    assert len(tail()) == 4
    _land(spark, log, CORE_TICKS[1:5])
    assert tail() == sorted({*first, *tail()}) and len(tail()) == 5


def test_other_topics_are_stored(spark, scratch):
    log = os.path.join(scratch, "log")
    _land(spark, log, CORE_TICKS[:4], topic="other")
    store, daily, snapshot = (os.path.join(scratch, x) for x in ("store", "daily", "snapshot"))
    stream = lambda: landed_log_stream(spark, log)
    run_until_done(start_price_store(spark, stream(), store, scratch + "/c1", topic="other"))
    run_until_done(start_daily_stats(spark, stream(), daily, snapshot, scratch + "/c2", topic="other"))
    assert price_view(spark, store).count() and spark.read.parquet(daily).count()


def test_recomputed_days_replace_streamed_ones(spark, scratch):
    table = os.path.join(scratch, "daily")
    days = daily_change_stats(quote_ticks(envelope_df(spark, CORE_TICKS), distinct=False))
    merge_days(spark, table, days.withColumn("calculation_time", F.lit("2024-06-01").cast("timestamp")))
    changed = days.withColumn("latest_value", F.col("latest_value") + 1)
    merge_days(spark, table, changed.withColumn("calculation_time", F.lit("2024-02-01").cast("timestamp")))
    values = lambda df: sorted((r.key or "", r.win_date_start, repr(r.latest_value)) for r in df.collect())
    assert values(spark.read.parquet(table)) == values(changed)


def test_long_digit_runs_parse_fast(spark):
    began = time.time()
    texts = spark.createDataFrame([("9" * 300_000 + "x",), (" 1.5e3 ",)], "t string")
    assert [r[0] for r in texts.select(parse_number("t")).collect()] == [None, 1500.0]
    assert time.time() - began < 10


def test_reconciliation_tells_odd_numbers_apart(spark):
    nan, inf = float("nan"), float("inf")
    cases = [(5.0, nan, False), (5.0, inf, False), (nan, nan, True), (inf, inf, True), (inf, -inf, False),
             (nan, inf, False), (1.0, 1.0 + 1e-12, True), (1.0, 1.1, False), (None, None, True), (None, 1.0, False)]
    rows = spark.createDataFrame(cases, "a double, b double, same boolean")
    assert rows.where(_agree(F.col("a"), F.col("b")) != F.col("same")).count() == 0


def test_kafka_offsets_name_every_partition(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    row = price_store_kafka_offsets(spark, folder).first()
    found = json.loads(row.starting_offsets)["spot-quotes"]
    log = spark.read.parquet(f"{folder}/tick_log.parquet").where("topic = 'spot-quotes'")
    cursor = spark.read.parquet(f"{folder}/price_cursor.parquet").where("topic = 'spot-quotes'")
    expected = {str(r[0]): -2 for r in log.select("partition").distinct().collect()}
    expected |= {str(r[0]): r[1] + 1 for r in cursor.groupBy("partition").agg(F.max("offset")).collect()}
    assert found == expected
    assert price_store_kafka_offsets(spark, folder, "none").count() == 0
