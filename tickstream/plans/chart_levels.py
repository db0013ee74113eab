"""Chart data at several resolutions, so that any range is drawn from few points and keeps its peaks.

Each level holds the first, highest, lowest and last price of every interval and is made from the
next finer one.  A chart reads the finest level that stays within the points it can draw.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.plans.common import QUOTE_TICKS_CTE_SQL, ticks
from tickstream.plans.prices import last_tick_per_second
from tickstream.session import run_dir

#: Lengths of the intervals in seconds; each divides the next.
LEVELS = (60, 7200, 86400)
COLUMNS = ["key", "level_seconds", "ts_ms", "first_price", "high_price", "low_price", "last_price", "n_points"]

# Reference SQL (DuckDB) of the levels, used by the tests.
CHART_LEVELS_SQL = f"""
WITH {QUOTE_TICKS_CTE_SQL},
points AS (
  SELECT "key", ts, last(price ORDER BY event_time, "partition", "offset") AS price
  FROM ticks WHERE isfinite(price) GROUP BY "key", ts
),
levels AS (SELECT unnest([60, 7200, 86400]) AS level_seconds)
SELECT "key", level_seconds, CAST(epoch(ts) AS BIGINT) // level_seconds * level_seconds * 1000 AS ts_ms,
       first(price ORDER BY ts) AS first_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts) AS last_price, count(*) AS n_points
FROM points, levels GROUP BY ALL"""


def coarser(intervals: DataFrame, seconds: int) -> DataFrame:
    """Intervals of a greater length from those of a length that divides it."""
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(seconds * 1000))
    return intervals.groupBy("key", start.alias("start")).agg(
        F.min_by("first_price", "ts_ms").alias("first_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max_by("last_price", "ts_ms").alias("last_price"),
        F.sum("n_points").alias("n_points"),
    ).withColumnRenamed("start", "ts_ms").withColumn("level_seconds", F.lit(seconds)).select(*COLUMNS)


def write_levels(prices: DataFrame, path: str, levels: tuple[int, ...] = LEVELS) -> None:
    """Writes all levels of a price series (key, timestamp, price) to a table, level by level."""
    price = F.col("price")
    finer = prices.select(
        "key", F.unix_millis("timestamp").alias("ts_ms"), price.alias("first_price"), price.alias("high_price"),
        price.alias("low_price"), price.alias("last_price"), F.lit(1).cast("long").alias("n_points"),
    )
    for seconds in levels:
        # Files hold stretches of time, so a range skips most of them.
        level = coarser(finer, seconds).drop("level_seconds").repartitionByRange("ts_ms", "key").sortWithinPartitions("ts_ms", "key")
        level.write.mode("overwrite").parquet(f"{path}/level_seconds={seconds}")
        finer = prices.sparkSession.read.parquet(f"{path}/level_seconds={seconds}")


def chart_range(spark: SparkSession, path: str, lo_ms: int, hi_ms: int, most_points: int, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Every instrument's intervals that meet lo_ms <= time < hi_ms, at most `most_points` each.

    Only the finest level that is coarse enough is read.  Beyond the coarsest one, its intervals
    are joined to longer ones.
    """
    crossed = lambda seconds: (hi_ms - 1) // (seconds * 1000) - lo_ms // (seconds * 1000) + 1
    chosen = next((seconds for seconds in levels if crossed(seconds) <= most_points), levels[-1])
    seconds = chosen
    while crossed(seconds) > max(1, most_points):
        seconds += chosen
        if seconds * 1000 > hi_ms:
            break
    start = F.col("ts_ms")
    found = spark.read.parquet(f"{path}/level_seconds={chosen}").where(
        (start >= lo_ms - lo_ms % (chosen * 1000)) & (start < hi_ms)
    )
    return found.withColumn("level_seconds", F.lit(chosen)).select(*COLUMNS) if seconds == chosen else coarser(found, seconds)


def chart_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All levels of the log's finite prices: minutes, two hours and days."""
    usable = ticks(spark, data_dir, distinct=False).where(F.abs("price") < float("inf"))
    path = run_dir(spark, "chart_levels")
    write_levels(last_tick_per_second(usable), path)
    return spark.read.parquet(path).select(*COLUMNS)
