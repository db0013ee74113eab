"""The price series in pages, newest first."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.operators.prices import collapse_stored
from tickstream.plans.common import STORED_PRICES_CTE_SQL, stored_prices
from tickstream.streaming.price_store import price_store

PAGE_SIZE = 1000

# Reference SQL (DuckDB) of the numbered pages, used by the tests.
PRICE_PAGES_SQL = f"""
WITH {STORED_PRICES_CTE_SQL}
SELECT (row_number() OVER (ORDER BY ts DESC, "key") - 1) // {PAGE_SIZE} + 1 AS page, "key", ts AS "timestamp", price
FROM stored"""


def numbered_pages(prices: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Adds to every row of a series (key, timestamp, price) the page it is on.

    A row's place is the number of rows in later hours, in later seconds of its hour, and of
    smaller keys in its second, so no task has to order more than a second's rows or an hour's
    seconds.
    """
    later = lambda *groups: Window.partitionBy(*groups).orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, -1)
    seconds = prices.groupBy("timestamp").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", F.date_trunc("hour", "timestamp"))
    # One row per hour.
    hours = seconds.groupBy("hour").agg(F.sum("n").alias("n"))
    newer = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.coalesce(F.sum("n").over(newer), F.lit(0)).alias("hours_before"))
    before = seconds.withColumn("seconds_before", F.coalesce(F.sum("n").over(later("hour")), F.lit(0))).join(hours, "hour")
    in_second = F.row_number().over(Window.partitionBy("timestamp").orderBy("key"))
    place = F.col("hours_before") + F.col("seconds_before") + F.col("in_second") - 1
    return prices.withColumn("in_second", in_second).join(before, "timestamp").select(
        (F.floor(place / page_size) + 1).alias("page"), "key", "timestamp", "price"
    )


def price_history_pages(spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The whole stored series with the number of the page that each row is on."""
    return numbered_pages(collapse_stored(stored_prices(spark, data_dir)), page_size)


def next_page(
    spark: SparkSession, path: str, after: tuple[datetime, str | None] | None = None, page_size: int = PAGE_SIZE
) -> list[Row]:
    """One page of the price store at `path`: the rows that follow `after`, the time and key of the
    last row of the page before.

    Goes back date by date until the page is full and reads no other dates.  Prices stored in the
    meantime neither repeat nor hide rows, as a page does not depend on the number of rows before it.
    """
    store = price_store(spark, path)
    dates = sorted(store.state()["parts"].get("prices", {}), reverse=True)
    found = []
    for date in dates:
        if len(found) == page_size:
            break
        if after and date > after[0].strftime("%Y-%m-%d"):
            continue
        rows = store.read("prices", date.__eq__).select("key", "timestamp", "price")
        if after:
            second, key = F.lit(after[0]), F.col("key")
            # Keys rise within a second, and a missing key comes first.
            later_key = key.isNotNull() if after[1] is None else key > after[1]
            rows = rows.where((F.col("timestamp") < second) | ((F.col("timestamp") == second) & later_key))
        found += rows.orderBy(F.desc("timestamp"), "key").limit(page_size - len(found)).collect()
    return found
