"""Daily statistics as a stream: one daily table, a history view and a live snapshot.

The aggregation state (first and last tick of every key and day) lives in the
checkpoint, so a restart keeps each day's opening price without replaying the log.
Every batch upserts the days it changed into the daily table and refreshes the
snapshot (newest day per key) from the previous snapshot and the changed days, so a
late tick for an old day never replaces a newer day.  The history view is computed at
read time from an as_of instant, so it rolls over without a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.change_stats import daily_change_stats
from tickstream.operators.records import QUOTE_TOPIC, of_topic, to_ticks
from tickstream.operators.stats_tables import history, newest_day_per_key
from tickstream.plans.daily_table import MERGED_COLUMNS, merge_days
from tickstream.session import complete_table, use_utc
from tickstream.sinks import overwrite_snapshot
from tickstream.streaming.control import shuffle_width, trigger_options


def apply_daily_batch(
    spark: SparkSession, changed: DataFrame, daily_table: str, snapshot_table: str
) -> None:
    """Upsert the changed days, stamped with the batch's calculation time, then
    refresh the snapshot.

    The snapshot is the previous snapshot plus the changed days, newest day per key.
    When no complete previous snapshot exists (first batch, or a write cut short by a
    failure) it is rebuilt from the daily table, which already holds this batch.
    """
    rows = changed.withColumn("calculation_time", F.current_timestamp()).select(*MERGED_COLUMNS).persist()
    try:
        if merge_days(spark, daily_table, rows) == 0:
            return
        if complete_table(spark, snapshot_table):
            newest = newest_day_per_key(snapshot_view(spark, snapshot_table), rows)
        else:
            newest = newest_day_per_key(daily_table_view(spark, daily_table))
        overwrite_snapshot(newest, snapshot_table)
    finally:
        rows.unpersist()


def start_daily_stats(
    spark: SparkSession,
    log_stream: DataFrame,
    daily_table: str,
    snapshot_table: str,
    checkpoint: str,
    watermark: str = None,
    available_now: bool = True,
    state_partitions: int = None,
    topic: str = QUOTE_TOPIC,
):
    """Start the daily statistics stream over a streaming DataFrame of log records.

    Without `watermark` every late tick counts and the state keeps one row per key
    and day; with one (e.g. "2 days") days older than the watermark are finalised and
    their state is dropped.  `state_partitions` sets the state width at the first
    start (see control.shuffle_width).
    """
    use_utc(spark)
    ticks = to_ticks(of_topic(log_stream, topic))
    if watermark:
        ticks = ticks.withWatermark("event_time", watermark)
    changed = daily_change_stats(ticks)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_daily_batch(spark, batch, daily_table, snapshot_table)

    with shuffle_width(spark, state_partitions):
        return (
            changed.writeStream.outputMode("update")
            .foreachBatch(apply)
            .option("checkpointLocation", f"{checkpoint}/stream")
            .trigger(**trigger_options(available_now))
            .start()
        )


def daily_table_view(spark: SparkSession, daily_table: str) -> DataFrame:
    return spark.read.parquet(daily_table).select(*MERGED_COLUMNS)


def history_view(spark: SparkSession, daily_table: str, as_of) -> DataFrame:
    """Every stored day except the as_of day, newest first."""
    use_utc(spark)
    return history(daily_table_view(spark, daily_table), as_of)


def snapshot_view(spark: SparkSession, snapshot_table: str) -> DataFrame:
    return spark.read.parquet(snapshot_table).select(*MERGED_COLUMNS)
