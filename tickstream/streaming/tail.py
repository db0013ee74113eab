"""Tail the log: process only records appended after the job first starts.

With Kafka this is `startingOffsets=latest`.  On a file log the job records the log's
end position per partition (greatest offset) next to its checkpoint the first time it
starts, and from then on passes only records beyond it; restarts reuse the saved
position, so nothing appended meanwhile is skipped or processed twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.offsets import merged_ranges, offset_ranges, unseen
from tickstream.operators.records import QUOTE_TOPIC, TICK_COLUMNS, of_topic, to_ticks
from tickstream.schemas import ENVELOPE_COLUMNS, OFFSET_RANGES, TICKS
from tickstream.session import use_utc
from tickstream.sinks.parts import PartStore, PartTable
from tickstream.streaming.control import stream_name, trigger_options
from tickstream.streaming.positions import frozen_positions


def log_end_positions(log: DataFrame) -> DataFrame:
    """(topic, partition, last_offset) of the records present in a log table now."""
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))


def tail_store(spark: SparkSession, path: str) -> PartStore:
    """The ticks passed on, and the ranges of offsets they came from."""
    return PartStore(spark, path, {
        "ticks": PartTable(TICKS, lambda ticks: ticks, "date"),
        "positions": PartTable(OFFSET_RANGES, merged_ranges),
    })


def tail_view(spark: SparkSession, path: str) -> DataFrame:
    return tail_store(spark, path).read("ticks").select(*TICK_COLUMNS)


def start_tail(
    spark: SparkSession,
    log_stream: DataFrame,
    current_log: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    topic: str = QUOTE_TOPIC,
):
    """Append the typed ticks of records beyond the log's end at first start to the store at
    `out_path`, each record once.

    Landing a date again brings its records back in new files; those passed on before are told
    by their offsets.  These are kept as ranges, which grow with the log's gaps and not with its
    records, and are committed together with the ticks."""
    use_utc(spark)
    ends = frozen_positions(spark, checkpoint, lambda: log_end_positions(current_log))
    # One row per topic partition: bounded by the topic's partition count.
    ends = F.broadcast(ends.withColumnRenamed("last_offset", "_end"))
    fresh = of_topic(log_stream, topic).join(ends, ["topic", "partition"], "left").where(
        F.col("_end").isNull() | (F.col("offset") > F.col("_end"))
    )
    store, name = tail_store(spark, out_path), stream_name(spark, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = unseen(batch.select(*ENVELOPE_COLUMNS), store.read("positions")).persist()
        try:
            ticks = to_ticks(records).withColumn("date", F.to_date("timestamp"))
            store.commit({"ticks": ticks, "positions": offset_ranges(records)}, name, batch_id)
            store.compact("positions")
        finally:
            records.unpersist()

    return (
        fresh.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(**trigger_options(available_now))
        .start()
    )
