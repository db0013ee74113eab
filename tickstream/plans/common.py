"""Shared table access for the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from tickstream import sources
from tickstream.operators.records import quote_ticks
from tickstream.session import table_path, use_utc


def tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_log(spark, table_path(data_dir, "tick_log"))


def ticks(spark: SparkSession, data_dir: str, distinct: bool = True, columns=None) -> DataFrame:
    """Typed ticks of the quote topic (see operators.records.quote_ticks)."""
    return quote_ticks(tick_log(spark, data_dir), distinct=distinct, columns=columns)


def price_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_price_cursor(spark, table_path(data_dir, "price_cursor"))


def stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_stored_prices(spark, table_path(data_dir, "stored_prices"))


def stats_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_stats_versions(spark, table_path(data_dir, "stats_versions"))


def volatility_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_volatility_updates(spark, table_path(data_dir, "volatility_updates"))


def quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return sources.read_quote_pages(spark, table_path(data_dir, "quote_pages"))


# Reference SQL (DuckDB dialect) over the feed's tables registered as views.  The
# fragment below defines `ticks`: one row per distinct quote record with the decoded
# key, record time, its second, and the raw and rounded price.  Rounding goes
# through a decimal so that it is half up on the shortest decimal form.
QUOTE_TICKS_CTE_SQL = r"""
quote_records AS (
  SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp"
  FROM tick_log WHERE topic = 'spot-quotes'
),
quote_texts AS (
  SELECT *, regexp_replace(try(decode("value")), '^\s+|\s+$', '', 'g') AS txt FROM quote_records
),
parsed_ticks AS (
  SELECT decode("key") AS "key", topic, "partition", "offset",
         CAST("timestamp" AS TIMESTAMP) AS event_time,
         date_trunc('second', CAST("timestamp" AS TIMESTAMP)) AS ts,
         CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity)')
              THEN TRY_CAST(txt AS DOUBLE) END AS raw_price
  FROM quote_texts
),
ticks AS (
  SELECT *, CASE WHEN isfinite(raw_price)
                 THEN CAST(round(CAST(raw_price AS DECIMAL(38, 10)), 2) AS DOUBLE)
                 ELSE raw_price END AS price
  FROM parsed_ticks
)"""

# The stored price load collapsed to one row per (key, second).
STORED_PRICES_CTE_SQL = r"""
stored AS (
  SELECT "key", CAST("timestamp" AS TIMESTAMP) AS ts, price, CAST(event_time AS TIMESTAMP) AS event_time
  FROM stored_prices
  QUALIFY row_number() OVER (PARTITION BY "key", "timestamp"
                             ORDER BY event_time DESC, price DESC NULLS LAST) = 1
)"""

# stats_versions compacted to one version per (key, day).
COMPACTED_STATS_CTE_SQL = r"""
compacted AS (
  SELECT write_id, "key", CAST(win_date_start AS TIMESTAMP) AS win_date_start,
         CAST(win_date_end AS TIMESTAMP) AS win_date_end, start_value, latest_value,
         CAST(calculation_time AS TIMESTAMP) AS calculation_time, difference_rate, variation_rate
  FROM stats_versions
  QUALIFY row_number() OVER (PARTITION BY "key", win_date_start
                             ORDER BY calculation_time DESC, write_id DESC) = 1
)"""


def window_stats_sql(
    bucket: str,
    width: str,
    start_name: str,
    end_name: str,
    ignore_nulls: bool = False,
    order: str = 'event_time, "partition", "offset"',
    with_average: bool = False,
) -> str:
    """Reference SQL of change statistics per key over ticks bucketed by `bucket`."""
    flt = " FILTER (WHERE price IS NOT NULL)" if ignore_nulls else ""
    avg_in = ", avg(price) AS avg_price" if with_average else ""
    avg_out = ", avg_price" if with_average else ""
    return f"""
WITH {QUOTE_TICKS_CTE_SQL},
w AS (
  SELECT "key", {bucket} AS ws,
         first(price ORDER BY {order}){flt} AS start_value,
         last(price ORDER BY {order}){flt} AS latest_value{avg_in}
  FROM ticks GROUP BY ALL
)
SELECT "key", ws AS {start_name}, ws + {width} AS {end_name},
       start_value, latest_value, latest_value - start_value AS difference_rate,
       CASE WHEN start_value <> 0 THEN (latest_value - start_value) / start_value * 100 END AS variation_rate{avg_out}
FROM w"""
