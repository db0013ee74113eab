"""A growing log: deliveries that repeat, stop part way or come again, and days that become final."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F
from tests.fixtures import envelope_df
from tickstream.operators.moments import WINDOW, deviation, longer_windows, merged_moments, price_moments
from tickstream.operators.records import quote_ticks
from tickstream.streaming.live_feed import apply_delivery, live_store, volatility_view

AT = dt.datetime(2024, 3, 1)


def contents(store):
    """What readers see of every table."""
    return {name: sorted(map(repr, store.read(name).collect())) for name in store.tables}


def test_an_hour_goes_on_after_a_restart_without_checkpoint(spark, scratch):
    prices = [10.0, 20.0, 40.0, 45.0, 15.5]
    ticks = [(i, "a", str(p), f"2024-01-01 10:{i:02d}:00") for i, p in enumerate(prices)]
    for name, part in (("before", ticks[:3]), ("after", ticks[2:])):
        store = live_store(spark, scratch, ("volatility", "volatility_by_key"))
        apply_delivery(store, envelope_df(spark, part), name, 0)
    row = volatility_view(store).first()
    assert row.n_prices == 5 and row.price_volatility == pytest.approx(statistics.stdev(prices), rel=1e-12)


def test_figures_combine_to_longer_windows(spark):
    values = ["1", "2.5", "0.1", "0.1", "0.1", "NaN", "7", "x", "1e3", "0.1", "Infinity"]
    hours = [0, 1, 5, 6, 7, 30, 31, 32, 50, 8, 80]
    ticks = [(i, "b" if v == "0.1" else "a", v, str(dt.datetime(2024, 1, 1) + dt.timedelta(hours=h))) for i, (v, h) in enumerate(zip(values, hours))]
    moments = price_moments(quote_ticks(envelope_df(spark, ticks)))
    days = longer_windows(moments, "1 day").select("key", F.dayofmonth("window_start").alias("day"), "n_prices", deviation().alias("v"))
    got = {(r.key, r.day): (r.n_prices, r.v if r.v is None or r.v == r.v else "NaN") for r in days.collect()}
    assert got == {
        ("a", 1): (2, pytest.approx(statistics.stdev([1, 2.5]))), ("b", 1): (4, 0.0), ("a", 2): (2, "NaN"), ("a", 3): (1, None), ("a", 4): (1, None),
    }


def test_longer_windows_read_the_shorter_ones_once(spark, scratch):
    times = ["1969-12-28 23:59:59.5", "1969-12-31 23:00:00", "2024-02-29 12:00:00", "2024-03-03 23:59:59", "2024-03-04 00:00:00"]
    ticks = [(i, None if i % 2 else "a", "N/A" if i == 2 else str(i), at) for i, at in enumerate(times)]
    price_moments(quote_ticks(envelope_df(spark, ticks))).write.parquet(f"{scratch}/hours")
    hours = spark.read.parquet(f"{scratch}/hours")
    hours = merged_moments(hours, ["key", *WINDOW])
    days = longer_windows(hours, "1 day")
    weeks = longer_windows(days, "7 days", "4 days")
    every = hours.unionByName(days).unionByName(weeks)
    for found, window in ((days, F.window("window_start", "1 day")), (weeks, F.window("window_start", "7 days", "7 days", "4 days"))):
        expected = {(r.key, r.w.start, r.w.end) for r in hours.select("key", window.alias("w")).collect()}
        assert {(r.key, r.window_start, r.window_end) for r in found.collect()} == expected
    assert len(every.collect()) == 15
    plan = every._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
