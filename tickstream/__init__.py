"""tickstream: batch and streaming analytics for a feed of market price ticks on Spark.

The feed is a log of quote records in the standard Kafka envelope (key = instrument
symbol, value = price text, timestamp = event time).  The package turns it into a
clean per-second price series, daily change statistics, hourly volatility, the read
views a dashboard serves, and the monitoring reports a data team needs to run the feed.

Layout:
    functions/  column expressions (text decoding, price parsing, time helpers, HTML)
    sources/    readers for the quote log, quote pages and the stored tables
    operators/  DataFrame -> DataFrame transforms shared by batch and streaming jobs
    sinks/      keyed upserts into date-partitioned Parquet tables, snapshots, DDL
    plans/      the batch jobs, each a function of (spark, data_dir)
    streaming/  the checkpointed Structured Streaming jobs
"""

__version__ = "0.1.0"
