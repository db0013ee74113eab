"""Moving the feed to a topic with another number of partitions.

A producer deals records by key, so more partitions put most instruments into another one.
The old log is written anew in the partitions that the producer uses from now on, in an order
that keeps every instrument's records in sequence and lets the price job go on where it was.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.functions.partitioner import key_partition
from tickstream.functions.times import second_of
from tickstream.operators.joins import join_small
from tickstream.operators.offsets import cursor_positions
from tickstream.operators.records import distinct_records, of_topic
from tickstream.plans.common import price_cursor, tick_log
from tickstream.schemas import ENVELOPE_COLUMNS, PRICE_CURSOR
from tickstream.session import run_dir

RECORD_ORDER = ("timestamp", "old_partition", "old_offset")


def renumbered(log: DataFrame, cursor: DataFrame, partitions: int) -> DataFrame:
    """Records of one topic at their new places, with `old_partition`, `old_offset` and `handled`.

    Handled records, those up to the cursor, come first in each new partition; both parts are in
    order of time.  Offsets count from 0 without holes.  Records are numbered within a minute of
    a partition, and the minutes before it add their sizes, so no task orders a whole partition.
    """
    positions = cursor_positions(cursor).select("topic", "partition", "last_offset")
    records = join_small(distinct_records(log.select(*ENVELOPE_COLUMNS)), positions, ["topic", "partition"], "left")
    placed = records.select(
        "key", "value", "topic", "timestamp", "timestampType",
        F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"),
        key_partition("key", partitions).alias("partition"),
        F.coalesce(F.col("offset") <= F.col("last_offset"), F.lit(False)).alias("handled"),
        # Records without a time come first, as they do in the order within a minute.
        F.coalesce(F.floor(F.unix_seconds("timestamp") / 60), F.lit(-(2 ** 60))).alias("minute"),
    )
    group = ["partition", "handled", "minute"]
    earlier = Window.partitionBy("partition").orderBy(F.col("handled").desc(), "minute")
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select(
        *group, F.coalesce(F.sum("size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*RECORD_ORDER)) - 1
    return (
        placed.withColumn("place", place)
        .join(starts, group)
        .select(
            "key", "value", "topic", "partition", (F.col("start") + F.col("place")).alias("offset"), "timestamp",
            "timestampType", "old_partition", "old_offset", "handled",
        )
    )


def move_topic(log: DataFrame, cursor: DataFrame, partitions: int, log_path: str, cursor_path: str) -> None:
    """Writes a topic's log for another number of partitions, then the cursor that belongs to it.

    The new log has the columns of the record envelope and, after them, each record's old place and
    whether it was handled; readers of the envelope do not see these.  The cursor names the last
    handled record of every new partition that has one.
    """
    spark = log.sparkSession
    renumbered(log, cursor, partitions).write.parquet(log_path)
    handled = spark.read.parquet(log_path).where("handled")
    handled.groupBy("topic", "partition").agg(
        F.max("offset").alias("offset"), second_of(F.max_by("timestamp", "offset")).alias("timestamp")
    ).select(*PRICE_CURSOR.fieldNames()).write.parquet(cursor_path)


def topic_repartition(spark: SparkSession, data_dir: str, n_partitions: int = 12) -> DataFrame:
    """The quote topic rewritten for `n_partitions` partitions: old and new place of every record."""
    log_path, cursor_path = run_dir(spark, "moved_log"), run_dir(spark, "moved_cursor")
    move_topic(
        of_topic(tick_log(spark, data_dir)), of_topic(price_cursor(spark, data_dir)), n_partitions, log_path, cursor_path
    )
    return spark.read.parquet(log_path).select(
        "old_partition", "old_offset", F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
        "key", "value", "timestamp", "handled",
    )
