"""The stored daily statistics table: compaction, read views, JSON export, merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.times import http_date, text_datetime
from tickstream.operators.change_stats import daily_change_stats as daily_stats_of
from tickstream.operators.stats_tables import (
    HISTORY_COLUMNS,
    SNAPSHOT_COLUMNS,
    compact_versions,
    history,
    newest_day_per_key,
)
from tickstream.plans.change_stats import DAILY_CHANGE_STATS_SQL
from tickstream.schemas import STATS_VALUE_COLUMNS
from tickstream.plans.common import COMPACTED_STATS_CTE_SQL, stats_versions, ticks
from tickstream.session import run_dir
from tickstream.sinks import overwrite_snapshot, rebalanced, upsert_partitions

# Default "today" of the history read: the last second of the feed's final day.
AS_OF = "2026-02-28 23:59:59"

# Reference SQL (DuckDB) of the jobs below, used by the tests.
DAILY_TABLE_COMPACTION_SQL = f"""
WITH {COMPACTED_STATS_CTE_SQL}
SELECT "key", win_date_start, win_date_end, start_value, latest_value, calculation_time,
       difference_rate, variation_rate, write_id
FROM compacted"""

SERVE_STATS_SNAPSHOT_SQL = f"""
WITH {COMPACTED_STATS_CTE_SQL}
SELECT "key", win_date_start, win_date_end, start_value, latest_value, calculation_time,
       difference_rate, variation_rate
FROM compacted
QUALIFY row_number() OVER (PARTITION BY "key" ORDER BY win_date_start DESC) = 1"""

SERVE_STATS_HISTORY_SQL = f"""
WITH {COMPACTED_STATS_CTE_SQL}
SELECT "key", win_date_start, win_date_end, start_value, latest_value, difference_rate, variation_rate
FROM compacted
WHERE CAST(win_date_start AS DATE) <> CAST(TIMESTAMP '{AS_OF}' AS DATE)
ORDER BY win_date_start DESC, "key" ASC NULLS LAST"""

SERVE_NEWEST_STATS_ROW_SQL = f"""
WITH {COMPACTED_STATS_CTE_SQL}
SELECT "key", win_date_start, win_date_end, start_value, latest_value, calculation_time,
       difference_rate, variation_rate
FROM compacted ORDER BY win_date_start DESC, "key" ASC NULLS LAST LIMIT 1"""

STATS_RECONCILIATION_SQL = f"""
WITH {COMPACTED_STATS_CTE_SQL},
computed AS ({DAILY_CHANGE_STATS_SQL}),
j AS (
  SELECT coalesce(s."key", c."key") AS "key",
         coalesce(s.win_date_start, c.win_date_start) AS win_date_start,
         s.win_date_start IS NOT NULL AS has_s, c.win_date_start IS NOT NULL AS has_c,
         s.start_value AS stored_start, s.latest_value AS stored_latest,
         c.start_value AS computed_start, c.latest_value AS computed_latest
  FROM compacted s FULL OUTER JOIN computed c
    ON s."key" IS NOT DISTINCT FROM c."key" AND s.win_date_start = c.win_date_start
),
s AS (
  SELECT *,
    CASE WHEN NOT has_c THEN 'only_stored'
         WHEN NOT has_s THEN 'only_computed'
         WHEN NOT (
           ((stored_start IS NULL AND computed_start IS NULL)
            OR abs(stored_start - computed_start) <= 1e-9 * greatest(abs(stored_start), abs(computed_start))
            OR stored_start = computed_start)
           AND
           ((stored_latest IS NULL AND computed_latest IS NULL)
            OR abs(stored_latest - computed_latest) <= 1e-9 * greatest(abs(stored_latest), abs(computed_latest))
            OR stored_latest = computed_latest)
         ) IS NOT FALSE THEN 'differs'
    END AS status
  FROM j
)
SELECT "key", win_date_start, status, stored_start, stored_latest, computed_start, computed_latest
FROM s WHERE status IS NOT NULL"""

MERGED_COLUMNS = [
    "key", "win_date_start", "win_date_end", "start_value", "latest_value",
    "difference_rate", "variation_rate", "calculation_time",
]


def compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_versions(stats_versions(spark, data_dir))


def write_daily_table(df: DataFrame, path: str) -> None:
    """Overwrite a daily table, partitioned by the UTC date of its window."""
    rebalanced(df.withColumn("day", F.to_date("win_date_start")), "day").write.mode("overwrite").partitionBy(
        "day"
    ).parquet(path)


def daily_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appended versions compacted to one current row per key and day, written as
    the keyed daily table the read views rest on."""
    table = run_dir(spark, "daily_table")
    write_daily_table(compacted(spark, data_dir), table)
    cols = [
        "key", "win_date_start", "win_date_end", "start_value", "latest_value",
        "calculation_time", "difference_rate", "variation_rate", "write_id",
    ]
    return spark.read.parquet(table).select(*cols)


def serve_stats_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live snapshot: per key, the newest stored day in its latest version."""
    return newest_day_per_key(compacted(spark, data_dir).select(*SNAPSHOT_COLUMNS))


def serve_stats_history(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every stored day but the as_of day, latest version, newest first."""
    return history(compacted(spark, data_dir).select(*HISTORY_COLUMNS), as_of)


def serve_newest_stats_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single newest statistics row across all keys (ties: key ascending, NULL last)."""
    return (
        compacted(spark, data_dir)
        .select(*SNAPSHOT_COLUMNS)
        .orderBy(F.col("win_date_start").desc(), F.col("key").asc_nulls_last())
        .limit(1)
    )


def _stats_json(df: DataFrame, with_calculation_time: bool) -> F.Column:
    fields = [
        "key",
        text_datetime("win_date_start").alias("win_date_start"),
        text_datetime("win_date_end").alias("win_date_end"),
        "start_value",
        "latest_value",
        "difference_rate",
        "variation_rate",
    ]
    if with_calculation_time:
        fields.append(http_date("calculation_time").alias("calculation_time"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def stats_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live snapshot as JSON records, NULLs kept as null."""
    snap = newest_day_per_key(compacted(spark, data_dir).select(*SNAPSHOT_COLUMNS))
    return snap.select("key", _stats_json(snap, True).alias("json"))


def stats_history_json(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The stored history as JSON records, newest first."""
    hist = history(compacted(spark, data_dir).select(*HISTORY_COLUMNS), as_of)
    return hist.select("key", "win_date_start", _stats_json(hist, False).alias("json"))


def recomputed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics recomputed from the log, stamped with this run's time."""
    daily = daily_stats_of(ticks(spark, data_dir, distinct=False))
    return daily.withColumn("calculation_time", F.current_timestamp())


def merge_days(spark: SparkSession, table: str, days: DataFrame) -> int:
    """Keyed upsert of daily rows into the daily table.

    A row of the update replaces the stored row of its key and day, be it from a stream, a
    restarted stream or a recomputation.  An update whose values equal the stored row's
    leaves that row, calculation time included, so re-running a merge changes nothing.
    """
    rows = days.select(*MERGED_COLUMNS).withColumn("day", F.to_date("win_date_start"))
    return upsert_partitions(
        spark,
        rows,
        table,
        ["key", "win_date_start"],
        ["calculation_time"],
        "day",
        keep_when_equal=["win_date_end", *STATS_VALUE_COLUMNS],
        incoming_wins=True,
    )


def refresh_snapshot(spark: SparkSession, table: str, snapshot: str) -> DataFrame:
    """Overwrite the snapshot with the newest day per key of the merged table."""
    merged = spark.read.parquet(table).select(*MERGED_COLUMNS)
    overwrite_snapshot(newest_day_per_key(merged), snapshot)
    return spark.read.parquet(snapshot)


def _merged_daily_table(spark: SparkSession, data_dir: str):
    base = run_dir(spark, "daily")
    table = f"{base}/daily"
    stored = compacted(spark, data_dir).select(*MERGED_COLUMNS)
    stored = stored.withColumn("day", F.to_date("win_date_start"))
    stored.write.mode("overwrite").partitionBy("day").parquet(table)
    merge_days(spark, table, recomputed_days(spark, data_dir))
    return base, table


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed days merged into the compacted stored table; other days kept.

    Also refreshes the live snapshot from the merged table.  Rerunning the merge
    with the same input changes no value.
    """
    base, table = _merged_daily_table(spark, data_dir)
    refresh_snapshot(spark, table, f"{base}/snapshot")
    return spark.read.parquet(table).select(*MERGED_COLUMNS)


def live_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after merging recomputed days: newest merged day per key."""
    base, table = _merged_daily_table(spark, data_dir)
    return refresh_snapshot(spark, table, f"{base}/snapshot").select(*MERGED_COLUMNS)


def _agree(a: F.Column, b: F.Column) -> F.Column:
    both_null = a.isNull() & b.isNull()
    # Spark holds NaN equal to NaN and greater than all else, so only finite values are subtracted.
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    close = finite & (F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce(both_null | close | (a == b), F.lit(False))


def stats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing on one side, or whose opening or latest price differs, between
    the stored table and a recomputation from the log."""
    stored = compacted(spark, data_dir).select(
        "key", "win_date_start",
        F.col("start_value").alias("stored_start"), F.col("latest_value").alias("stored_latest"),
        F.lit(True).alias("_s"),
    )
    computed = daily_stats_of(ticks(spark, data_dir, distinct=False)).select(
        "key", "win_date_start",
        F.col("start_value").alias("computed_start"), F.col("latest_value").alias("computed_latest"),
        F.lit(True).alias("_c"),
    )
    key_match = stored["key"].eqNullSafe(computed["key"]) & (stored["win_date_start"] == computed["win_date_start"])
    j = stored.join(computed, key_match, "full_outer")
    status = (
        F.when(F.col("_c").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_computed"))
        .when(
            ~(_agree(F.col("stored_start"), F.col("computed_start")) & _agree(F.col("stored_latest"), F.col("computed_latest"))),
            F.lit("differs"),
        )
    )
    return (
        j.select(
            F.coalesce(stored["key"], computed["key"]).alias("key"),
            F.coalesce(stored["win_date_start"], computed["win_date_start"]).alias("win_date_start"),
            status.alias("status"),
            "stored_start", "stored_latest", "computed_start", "computed_latest",
        )
        .where(F.col("status").isNotNull())
    )
