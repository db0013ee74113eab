"""The streaming jobs run over a data folder: the log is landed as a date-partitioned
file log, read as a stream from its earliest record, and the resulting tables are
returned once the stream has caught up."""

import os

from pyspark.sql import DataFrame, SparkSession

from tickstream import sources
from tickstream.plans.common import price_cursor, stored_prices, tick_log
from tickstream.plans.daily_table import MERGED_COLUMNS
from tickstream.plans.log_reports import land_log
from tickstream.session import run_dir, table_path
from tickstream.streaming.control import run_until_done, stop_after_batches
from tickstream.streaming.daily_stats import start_daily_stats
from tickstream.streaming.price_store import price_view, seed_prices, start_price_store
from tickstream.streaming.scrape import pages_stream, start_scrape_to_log
from tickstream.streaming.volatility import start_volatility, volatility_view

# Bytes of the landed log per micro-batch when replaying it as a stream: large batches
# amortise the fixed cost of each batch's table writes, whatever the size of its files.
BYTES_PER_BATCH = 256 * 1024 ** 3
# The restart jobs use smaller batches so that the stop falls inside the log.
RESTART_FILES_PER_BATCH = 8
# Batches completed before the restart jobs stop their first run.
BATCHES_BEFORE_STOP = 2


def _landed(spark: SparkSession, data_dir: str, base: str) -> str:
    path = f"{base}/log"
    land_log(spark, tick_log(spark, data_dir), path)
    return path


def _price_store(spark: SparkSession, data_dir: str, stop_after: int = None) -> DataFrame:
    base = run_dir(spark, "price_store")
    log = _landed(spark, data_dir, base)
    store, checkpoint = f"{base}/store", f"{base}/checkpoint"
    seed_prices(spark, store, stored_prices(spark, data_dir))
    cursor = price_cursor(spark, data_dir)

    batches = {"max_files_per_trigger": RESTART_FILES_PER_BATCH} if stop_after else {"max_bytes_per_trigger": BYTES_PER_BATCH}

    def start(available_now: bool):
        stream = sources.landed_log_stream(spark, log, **batches)
        return start_price_store(spark, stream, store, checkpoint, cursor, available_now)

    if stop_after:
        stop_after_batches(start(False), stop_after)
    run_until_done(start(True))
    return price_view(spark, store)


def stream_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price store stream from the stored cursor to the end of the log, merged
    into a price table seeded with the stored prices."""
    return _price_store(spark, data_dir)


def price_store_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price store stopped after a few batches and restarted from its checkpoint."""
    return _price_store(spark, data_dir, stop_after=BATCHES_BEFORE_STOP)


def _daily_stats(spark: SparkSession, data_dir: str, stop_after: int = None) -> DataFrame:
    base = run_dir(spark, "daily_stats")
    log = _landed(spark, data_dir, base)
    daily, snapshot, checkpoint = f"{base}/daily", f"{base}/snapshot", f"{base}/checkpoint"

    batches = {"max_files_per_trigger": RESTART_FILES_PER_BATCH} if stop_after else {"max_bytes_per_trigger": BYTES_PER_BATCH}

    def start(available_now: bool):
        stream = sources.landed_log_stream(spark, log, **batches)
        return start_daily_stats(
            spark, stream, daily, snapshot, checkpoint, available_now=available_now,
            state_partitions=spark.sparkContext.defaultParallelism,
        )

    if stop_after:
        stop_after_batches(start(False), stop_after)
    run_until_done(start(True))
    return spark.read.parquet(daily).select(*MERGED_COLUMNS)


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily statistics stream over the whole log: the final daily table."""
    return _daily_stats(spark, data_dir)


def daily_stats_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily statistics stream stopped part way and restarted from its checkpoint."""
    return _daily_stats(spark, data_dir, stop_after=BATCHES_BEFORE_STOP)


def stream_hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The volatility stream over the landed log.

    The backlog is one micro-batch, as when the job first starts on a full topic;
    the watermark then governs ticks that arrive in later batches.
    """
    base = run_dir(spark, "volatility")
    log = _landed(spark, data_dir, base)
    table = f"{base}/volatility"
    stream = sources.landed_log_stream(spark, log)
    width = spark.sparkContext.defaultParallelism
    run_until_done(start_volatility(spark, stream, table, f"{base}/checkpoint", state_partitions=width))
    return volatility_view(spark, table)


def stream_scrape_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """New quote pages published to a file log as they land; returns the records."""
    base = run_dir(spark, "scrape")
    pages_file = table_path(data_dir, "quote_pages")
    # A glob lets the file source watch a single file as well as a folder of them.
    pattern = os.path.join(os.path.dirname(pages_file), "quote_pages*.parquet")
    log = f"{base}/log"
    run_until_done(start_scrape_to_log(spark, pages_stream(spark, pattern), log, f"{base}/checkpoint"))
    return spark.read.parquet(log).select("key", "value", "timestamp")
