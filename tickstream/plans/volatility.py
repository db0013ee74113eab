"""Hourly volatility jobs: backfill from the log, per key, and the keyed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.volatility import hourly_volatility as hourly_volatility_of
from tickstream import sources
from tickstream.operators.records import quote_ticks
from tickstream.plans.common import QUOTE_TICKS_CTE_SQL, ticks, volatility_updates
from tickstream.schemas import VOLATILITY_KEY
from tickstream.session import run_dir, use_utc
from tickstream.sinks import upsert_partitions


# Reference SQL (DuckDB) of the jobs below, used by the tests.
HOURLY_VOLATILITY_SQL = f"""
WITH {QUOTE_TICKS_CTE_SQL}
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CASE WHEN count(raw_price) < 2 THEN NULL
            WHEN bool_or(NOT isfinite(raw_price)) THEN CAST('NaN' AS DOUBLE)
            ELSE stddev_samp(CASE WHEN isfinite(raw_price) THEN raw_price END) END AS price_volatility
FROM ticks GROUP BY ALL"""

HOURLY_VOLATILITY_BY_KEY_SQL = f"""
WITH {QUOTE_TICKS_CTE_SQL}
SELECT "key", date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CASE WHEN count(raw_price) < 2 THEN NULL
            WHEN bool_or(NOT isfinite(raw_price)) THEN CAST('NaN' AS DOUBLE)
            ELSE stddev_samp(CASE WHEN isfinite(raw_price) THEN raw_price END) END AS price_volatility,
       count(raw_price) AS n_prices
FROM ticks GROUP BY ALL"""

VOLATILITY_UPSERT_SQL = """
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_end AS TIMESTAMP) AS window_end,
       price_volatility
FROM volatility_updates
QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY written_at DESC, write_id DESC) = 1
ORDER BY window_start DESC"""


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of unrounded prices per UTC hour, all keys pooled.

    Each distinct record counts once; producer retries under other offsets count
    separately.  No tick is dropped for lateness.
    """
    return hourly_volatility_of(ticks(spark, data_dir, distinct=True, columns=["event_time", "raw_price"]))


def hourly_volatility_for_dates(spark: SparkSession, landed_path: str, first_day: str, last_day: str) -> DataFrame:
    """Pooled hourly volatility of the days first_day..last_day (inclusive,
    'yyyy-MM-dd'), recomputed from the landed log, which is already free of copies
    and partitioned by the day each tick belongs to: only those dates are read and no
    dedup shuffle is needed."""
    use_utc(spark)
    d = F.col("date")
    log = sources.landed_log(spark, landed_path).where(
        (d >= F.lit(first_day).cast("date")) & (d <= F.lit(last_day).cast("date"))
    )
    return hourly_volatility_of(quote_ticks(log, distinct=False))


def hourly_volatility_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of unrounded prices per key and UTC hour."""
    t = ticks(spark, data_dir, distinct=True, columns=["key", "event_time", "raw_price"])
    return hourly_volatility_of(t, keys=("key",), with_count=True)


def upsert_volatility(spark: SparkSession, updates: DataFrame, table: str) -> int:
    """Keyed upsert of volatility updates into the hourly table: per hour the update
    with the greatest write time, then write id, wins, whatever the table held, so
    replaying updates changes nothing."""
    rows = updates.select(
        "window_start", "window_end", "price_volatility", "written_at", "write_id",
        F.to_date("window_start").alias("day"),
    )
    return upsert_partitions(spark, rows, table, VOLATILITY_KEY, ["written_at", "write_id"], "day")


def volatility_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appended volatility updates applied as a keyed table, newest hour first."""
    table = run_dir(spark, "volatility")
    upsert_volatility(spark, volatility_updates(spark, data_dir), table)
    return (
        spark.read.parquet(table)
        .select("window_start", "window_end", "price_volatility")
        .orderBy(F.col("window_start").desc())
    )
