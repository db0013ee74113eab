"""Daily statistics, volatility and the price series on the core ticks."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tests.fixtures import CORE_TICKS, envelope_df
from tickstream.operators.change_stats import ARRIVAL_ORDER, daily_change_stats
from tickstream.operators.records import quote_ticks

DAY = dt.datetime


def _daily(rows):
    return {
        (r["key"], r["win_date_start"]): (r["start_value"], r["latest_value"], r["difference_rate"], r["variation_rate"])
        for r in rows
    }


def test_daily_change_statistics(spark):
    ticks = quote_ticks(envelope_df(spark, CORE_TICKS), distinct=False)
    got = _daily(daily_change_stats(ticks).collect())
    assert got == {
        ("btc", DAY(2024, 1, 1)): (100.0, 125.0, 25.0, 25.0),
        ("btc", DAY(2024, 1, 2)): (200.0, 150.0, -50.0, -25.0),
        (None, DAY(2024, 1, 2)): (28765.97, 28765.97, 0.0, 0.0),
        ("btc", DAY(2024, 1, 3)): (0.0, 50.0, 50.0, None),
        ("btc", DAY(2024, 1, 4)): (None, 60.0, None, None),
    }


def test_daily_change_statistics_ignoring_bad_ticks(spark):
    ticks = quote_ticks(envelope_df(spark, CORE_TICKS), distinct=False)
    got = _daily(daily_change_stats(ticks, ignore_nulls=True).collect())
    assert got[("btc", DAY(2024, 1, 4))] == (60.0, 60.0, 0.0, 0.0)


def test_window_ends_are_half_open(spark):
    ticks = quote_ticks(envelope_df(spark, CORE_TICKS), distinct=False)
    rows = daily_change_stats(ticks).where(F.col("key") == "btc").orderBy("win_date_start").collect()
    assert [r["win_date_end"] - r["win_date_start"] for r in rows] == [dt.timedelta(days=1)] * 4


def test_result_ignores_row_order_and_partitioning(spark):
    df = envelope_df(spark, CORE_TICKS)
    a = _daily(daily_change_stats(quote_ticks(df, distinct=False)).collect())
    shuffled = df.repartition(5).orderBy(F.rand(7))
    b = _daily(daily_change_stats(quote_ticks(shuffled, distinct=False)).collect())
    assert a == b


def test_arrival_order_uses_offsets(spark):
    # Offsets 0 and 1 arrive in the opposite time order: arrival order picks offset 0 first.
    ticks = [
        (0, "btc", "10", "2024-01-01 10:00:00"),
        (1, "btc", "20", "2024-01-01 09:00:00"),
    ]
    t = quote_ticks(envelope_df(spark, ticks), distinct=False)
    by_time = daily_change_stats(t).first()
    by_arrival = daily_change_stats(t, order=ARRIVAL_ORDER).first()
    assert (by_time["start_value"], by_time["latest_value"]) == (20.0, 10.0)
    assert (by_arrival["start_value"], by_arrival["latest_value"]) == (10.0, 20.0)


def test_distinct_records_in_fixed_shares(spark):
    """Adaptive execution must not merge the shares of a deduplicated log."""
    from tickstream.operators.records import distinct_records

    log = spark.createDataFrame([("t", 0, i % 20) for i in range(40)], "topic string, partition int, offset long")
    found = distinct_records(log)
    assert found.count() == 20
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
