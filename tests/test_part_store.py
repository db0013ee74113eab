"""Appended parts: what a late tick touches, and what readers see when a job stops part way."""

import datetime as dt
import os

import pytest

from tests.fixtures import CORE_TICKS, envelope_df
from tickstream.streaming.price_store import (
    cursor_view, declare_views, price_view, seed_prices, store_batch,
)


def files(folder):
    """Every data file with its time of change."""
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")
    }


def prices(spark, path):
    return sorted(tuple(r) for r in price_view(spark, path).na.fill("").collect())


@pytest.fixture
def filled(spark, scratch):
    """A store that took the core ticks in three batches."""
    for n in range(3):
        assert store_batch(spark, envelope_df(spark, CORE_TICKS[4 * n:4 * n + 4]), scratch, "feed", n)
    return scratch


def test_a_late_tick_leaves_stored_files_alone(spark, filled):
    before, series = files(filled), prices(spark, filled)
    assert len(series) == 11
    assert store_batch(spark, envelope_df(spark, [(12, "btc", "111", "2024-01-01 00:00:00.950")]), filled, "feed", 3)
    after = files(filled)
    assert before.items() <= after.items() and len(after) > len(before)
    changed = set(prices(spark, filled)) - set(series)
    assert changed == {("btc", dt.datetime(2024, 1, 1), 111.0, dt.datetime(2024, 1, 1, 0, 0, 0, 950_000))}


def test_a_repeated_batch_adds_nothing(spark, filled):
    before, series = files(filled), prices(spark, filled)
    assert not store_batch(spark, envelope_df(spark, CORE_TICKS[8:12]), filled, "feed", 2)
    assert files(filled) == before
    # Another stream without memory of the first stores the same rows again; readers see no change.
    assert store_batch(spark, envelope_df(spark, CORE_TICKS), filled, "another", 0)
    assert prices(spark, filled) == series and cursor_view(spark, filled).count() == 1


def test_views_for_sql_hold_one_cursor_row_per_partition(spark, filled):
    store_batch(spark, envelope_df(spark, CORE_TICKS[:2], partition=1), filled, "feed", 3)
    declare_views(spark, filled)
    cursor = spark.sql("SELECT partition, offset FROM price_cursor ORDER BY partition").collect()
    assert [tuple(r) for r in cursor] == [(0, 11), (1, 1)]


def test_seeded_prices_give_way_to_ticks(spark, scratch):
    second = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame(
        [("btc", second, 1.0, second), ("btc", second, 2.0, second), ("eth", second, None, second)],
        "key string, timestamp timestamp, price double, event_time timestamp",
    )
    seed_prices(spark, scratch, stored)
    assert [r[2] for r in prices(spark, scratch)] == [2.0, None]
    store_batch(spark, envelope_df(spark, CORE_TICKS[:1]), scratch)
    assert [r[2] for r in prices(spark, scratch)] == [100.0, None]
