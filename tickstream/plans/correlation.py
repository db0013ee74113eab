"""Which instruments move together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.operators.latest import latest_by
from tickstream.plans.common import QUOTE_TICKS_CTE_SQL, ticks

# Reference SQL (DuckDB) of the correlations, used by the tests.
INSTRUMENT_CORRELATION_SQL = f"""
WITH {QUOTE_TICKS_CTE_SQL},
closes AS (
  SELECT "key", date_trunc('hour', event_time) AS hour,
         last(raw_price ORDER BY event_time, "partition", "offset") AS price
  FROM ticks WHERE isfinite(raw_price) AND raw_price > 0 AND "key" IS NOT NULL GROUP BY ALL
),
changes AS (
  SELECT c."key", c.hour, c.price / p.price - 1 AS change
  FROM closes c JOIN closes p ON c."key" = p."key" AND c.hour = p.hour + INTERVAL 1 HOUR
)
SELECT a."key" AS key_a, b."key" AS key_b, count(*) AS n_hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.hour = b.hour AND a."key" < b."key"
GROUP BY ALL HAVING count(*) >= 2"""


def hourly_changes(ticks: DataFrame) -> DataFrame:
    """Relative change of each key's closing price against the hour just before: key, hour, change.

    `ticks` hold positive prices.  An hour after one without a price has no change.
    """
    closes = latest_by(
        ticks.withColumn("hour", F.date_trunc("hour", "event_time")),
        ["key", "hour"], ["event_time", "partition", "offset"], ["raw_price"],
    )
    # A key has one row per hour here, however many ticks it has.
    in_order = Window.partitionBy("key").orderBy("hour")
    adjoins = F.lag("hour").over(in_order) == F.col("hour") - F.expr("INTERVAL 1 HOUR")
    change = F.when(adjoins, F.col("raw_price") / F.lag("raw_price").over(in_order) - 1)
    return closes.select("key", "hour", change.alias("change")).where(F.col("change").isNotNull())


def correlations(changes: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of keys over the hours in which both have a change.

    The result itself has a row per pair.  Keys meet hour by hour, and the sums of a pair combine
    before they are shuffled.  Pairs with fewer than two common hours are left out; a key that
    always changes alike has no correlation (NULL).
    """
    a = changes.select("hour", F.col("key").alias("key_a"), F.col("change").alias("a"))
    b = changes.select("hour", F.col("key").alias("key_b"), F.col("change").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # corr() fails on a key that always changes alike.
    found = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    limited = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))
    return (
        a.join(b, "hour")
        .where(F.col("key_a") < F.col("key_b"))
        .groupBy("key_a", "key_b")
        .agg(F.count(F.lit(1)).alias("n_hours"), F.when(varies, limited).alias("correlation"))
        .where(F.col("n_hours") >= 2)
    )


def instrument_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of hourly price changes for every pair of instruments over the whole log."""
    price = F.col("raw_price")
    usable = F.col("key").isNotNull() & (price > 0) & (price < float("inf"))
    # Copies of a record tie with themselves for the closing price.
    return correlations(hourly_changes(ticks(spark, data_dir, distinct=False).where(usable)))
