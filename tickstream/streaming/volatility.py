"""Hourly volatility as a stream with a 5-minute watermark.

Ticks later than the watermark are dropped once their hour has closed.  Replayed
records are removed by a dedup on the record id and its hour; keying the dedup by
the hour window (not the tick time) makes its late-row filter the same as the
aggregation's, so a late tick counts while its hour is open, and the dedup state is
evicted with the hour.  Each batch's updated hours replace the stored ones (keyed
upsert by hour).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.records import QUOTE_TOPIC, of_topic, to_ticks
from tickstream.operators.volatility import hourly_volatility
from tickstream.sinks import upsert_partitions
from tickstream.session import use_utc
from tickstream.streaming.control import shuffle_width, trigger_options

WATERMARK = "5 minutes"


def apply_volatility_batch(
    spark: SparkSession, updates: DataFrame, table: str, keys=()
) -> None:
    rows = updates.select(
        *keys,
        "window_start",
        "window_end",
        "price_volatility",
        F.to_date("window_start").alias("day"),
    )
    upsert_partitions(spark, rows, table, [*keys, "window_start", "window_end"], [], "day", incoming_wins=True)


def start_volatility(
    spark: SparkSession,
    log_stream: DataFrame,
    table: str,
    checkpoint: str,
    watermark: str = WATERMARK,
    available_now: bool = True,
    state_partitions: int = None,
    keys=(),
    topic: str = QUOTE_TOPIC,
):
    """Start the volatility stream over a streaming DataFrame of log records.

    The hours pool every instrument unless `keys` (for example ("key",)) split them.
    `state_partitions` sets the state width at the first start (see
    control.shuffle_width).
    """
    use_utc(spark)
    ticks = to_ticks(of_topic(log_stream, topic)).withWatermark("event_time", watermark)
    ticks = ticks.withColumn("hour", F.window("event_time", "1 hour"))
    ticks = ticks.dropDuplicates(["topic", "partition", "offset", "hour"])
    hourly = hourly_volatility(ticks, window_col="hour", keys=tuple(keys))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_volatility_batch(spark, batch, table, tuple(keys))

    with shuffle_width(spark, state_partitions):
        return (
            hourly.writeStream.outputMode("update")
            .foreachBatch(apply)
            .option("checkpointLocation", f"{checkpoint}/stream")
            .trigger(**trigger_options(available_now))
            .start()
        )


def volatility_view(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("window_start", "window_end", "price_volatility")
