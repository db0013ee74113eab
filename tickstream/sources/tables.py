"""Readers for the stored tables: earlier price loads, cursor, statistics, volatility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickstream.schemas import PRICE_CURSOR, QUOTE_PAGES

STORED_PRICES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])

STATS_VERSIONS = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("win_date_start", T.TimestampType()),
    T.StructField("win_date_end", T.TimestampType()),
    T.StructField("start_value", T.DoubleType()),
    T.StructField("latest_value", T.DoubleType()),
    T.StructField("calculation_time", T.TimestampType()),
    T.StructField("difference_rate", T.DoubleType()),
    T.StructField("variation_rate", T.DoubleType()),
])

VOLATILITY_UPDATES = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("price_volatility", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])


def _read(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_price_cursor(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, PRICE_CURSOR, path)


def read_quote_pages(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, QUOTE_PAGES, path)


def read_stored_prices(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, STORED_PRICES, path)


def read_stats_versions(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, STATS_VERSIONS, path)


def read_volatility_updates(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, VOLATILITY_UPDATES, path)
