"""Physical plans: pushed filters, pruned columns, shuffles, broadcasts, no Python on
the tick path."""

import contextlib
import io
import os

import pytest

from tickstream.plans import log_reports, volatility
from tickstream.sources.log import kafka_reader_options, kafka_starting_offsets


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_volatility_is_a_hash_aggregate(spark, sf):
    plan = plan_text(volatility.hourly_volatility(spark, sf))
    assert "SortAggregate" not in plan
    assert "EvalPython" not in plan
    # the dedup reads no column the job does not need
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_cursor_filter_is_a_broadcast_join(spark, sf):
    plan = plan_text(log_reports.resume_from_cursor(spark, sf))
    assert "BroadcastHashJoin" in plan
    # the dedup comes after the cursor filter
    assert plan.index("BroadcastHashJoin") < plan.index("Scan parquet")


def test_gap_report_reads_only_positions(spark, sf):
    plan = plan_text(log_reports.log_gap_report(spark, sf))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
    assert "value:binary" not in plan


def test_kafka_reader_options():
    opts = kafka_reader_options("broker:9092", "spot-quotes")
    assert opts["failOnDataLoss"] == "false"
    assert opts["startingOffsets"] == "earliest"
    assert opts["subscribe"] == "spot-quotes"


def test_kafka_starting_offsets_from_cursor():
    assert kafka_starting_offsets([]) == "earliest"
    text = kafka_starting_offsets([("spot-quotes", 0, 12), ("spot-quotes", 3, 7)])
    assert text == '{"spot-quotes": {"0": 12, "3": 7}}'
    full = kafka_starting_offsets([("spot-quotes", 0, 12)], partitions={"spot-quotes": [0, 1]})
    assert full == '{"spot-quotes": {"0": 12, "1": -2}}'


def test_tables_can_be_declared(spark, tmp_path):
    from tickstream.sinks.ddl import create_table_sql, declare_tables

    assert "PARTITIONED BY (`date`)" in create_table_sql("prices", "/x")
    names = declare_tables(spark, str(tmp_path))
    for name in names:
        assert spark.table(name).count() == 0
    assert spark.table("prices").columns == ["key", "timestamp", "price", "event_time", "date"]


def test_copies_collapse_before_the_block_shuffle(spark, sf):
    import re

    plan = plan_text(log_reports.log_gap_report(spark, sf))
    # scan -> partial aggregate -> shuffle: copies are removed on the map side
    assert re.search(r"Exchange \(\d+\)\n[ :|+-]*HashAggregate \(\d+\)\n[ :|+-]*Scan parquet", plan)


def test_landing_twice_reads_only_touched_dates(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from tickstream.plans.common import tick_log
    from tickstream.plans.log_reports import land_log

    sf = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "landed")
    log = tick_log(spark, sf)
    first = land_log(spark, log, out).count()
    one_day = log.where(F.to_date("timestamp") == F.lit("2026-02-10").cast("date"))
    again = land_log(spark, one_day, out)
    assert again.count() == first
    assert spark.read.parquet(out).select("date").distinct().count() > 1


def test_hourly_volatility_for_dates_matches_the_full_job(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from tickstream.plans.common import tick_log
    from tickstream.plans.log_reports import land_log

    sf = os.path.join(data_root, "sf0.01")
    landed = str(tmp_path / "landed")
    land_log(spark, tick_log(spark, sf), landed)
    some = volatility.hourly_volatility_for_dates(spark, landed, "2026-02-10", "2026-02-11")
    plan = plan_text(some)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert plan.count("Exchange (") == 1
    full = volatility.hourly_volatility(spark, sf).where(
        (F.to_date("window_start") >= F.lit("2026-02-10").cast("date"))
        & (F.to_date("window_start") <= F.lit("2026-02-11").cast("date"))
    )
    got = {r[0]: r[2] for r in some.collect()}
    want = {r[0]: r[2] for r in full.collect()}
    assert got.keys() == want.keys() and got
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_quarantine_keeps_every_record(spark, data_root, tmp_path):
    from tickstream.plans.log_reports import quarantine

    log = spark.read.parquet(os.path.join(data_root, "odd", "tick_log.parquet"))
    good, bad = quarantine(spark, log, str(tmp_path / "bad"))
    place = ["topic", "partition", "offset"]
    good, bad = good.select(place).distinct(), bad.select(place)
    assert good.count() and bad.count() and not good.intersect(bad).count()
    assert good.unionByName(bad).exceptAll(log.select(place).distinct()).count() == 0
    assert good.count() + bad.count() == log.select(place).distinct().count()
