"""The price store: a resumable stream from the quote log into the price series.

Per micro-batch: decode the records, keep one price per key and second, and append them to the
store together with the new cursor.  One commit makes both visible, so the cursor is never ahead
of the prices nor behind them.  Stored files are never rewritten: rows of one second meet when the
series is read, and `compact_prices` merges dates that have gathered many parts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import offsets
from tickstream.operators.latest import latest_by
from tickstream.operators.prices import collapse_prices, stored_as_price_rows, ticks_as_price_rows
from tickstream.operators.records import QUOTE_TOPIC, of_topic, to_ticks
from tickstream.schemas import PRICE_CURSOR, STORED_PRICE_ROWS
from tickstream.sinks.parts import CROWDED, PartStore, PartTable
from tickstream.sources.log import kafka_log, kafka_starting_offsets
from tickstream.session import use_utc
from tickstream.streaming.control import stream_name, trigger_options
from tickstream.streaming.positions import frozen_positions

PRICE_COLUMNS = ["key", "timestamp", "price", "event_time"]


def merged_cursor(cursor: DataFrame) -> DataFrame:
    """The greatest offset of every log partition, so a cursor never moves back."""
    return latest_by(cursor, offsets.PARTITION_COLS, ["offset", "timestamp"], ["offset", "timestamp"])


def price_store(spark: SparkSession, path: str) -> PartStore:
    """The tables `prices` and `cursor` under one folder."""
    return PartStore(spark, path, {
        "prices": PartTable(STORED_PRICE_ROWS, collapse_prices, "date"),
        "cursor": PartTable(PRICE_CURSOR, merged_cursor),
    })


def price_view(spark: SparkSession, path: str) -> DataFrame:
    """The stored series: one row per key and second."""
    return price_store(spark, path).read("prices").select(*PRICE_COLUMNS)


def cursor_view(spark: SparkSession, path: str) -> DataFrame:
    """The stored cursor: one row per log partition."""
    return price_store(spark, path).read("cursor")


def declare_views(spark: SparkSession, path: str) -> None:
    """Temporary views `prices` and `price_cursor` of what the store holds now."""
    price_view(spark, path).createOrReplaceTempView("prices")
    cursor_view(spark, path).createOrReplaceTempView("price_cursor")


def seed_prices(spark: SparkSession, path: str, stored: DataFrame, cursor: DataFrame = None) -> None:
    """Adds an earlier load of prices to the store, and the cursor it was left with."""
    rows = {"prices": stored_as_price_rows(stored)}
    if cursor is not None:
        rows["cursor"] = merged_cursor(cursor)
    price_store(spark, path).commit(rows)


def compact_prices(spark: SparkSession, path: str, crowded: int = CROWDED) -> int:
    """Merges the parts of every date that has at least `crowded`; runs beside the stream."""
    return price_store(spark, path).compact("prices", crowded)


def store_batch(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    source: str = None,
    batch_id: int = None,
    start_cursor: DataFrame = None,
    topic: str = QUOTE_TOPIC,
) -> bool:
    """Adds one batch of log records to the prices and the cursor, visible in both at once.

    `start_cursor` is the cursor the job started from.  A batch of `source` that was stored before
    changes nothing and gives False.
    """
    store = price_store(spark, path)
    if source is not None and store.handled(source, batch_id):
        return False
    records = of_topic(batch, topic).persist()
    try:
        # Filled before both tables are written side by side, or each of them reads the batch.
        records.count()
        cursor = offsets.log_cursor(records)
        if start_cursor is not None:
            cursor = merged_cursor(cursor.unionByName(start_cursor.select(*cursor.columns)))
        return store.commit({"prices": ticks_as_price_rows(to_ticks(records)), "cursor": cursor}, source, batch_id)
    finally:
        records.unpersist()


def start_price_store(
    spark: SparkSession,
    log_stream: DataFrame,
    path: str,
    checkpoint: str,
    stored_cursor: DataFrame = None,
    available_now: bool = True,
    filter_positions: bool = True,
    topic: str = QUOTE_TOPIC,
):
    """Start the price store at `path` over a streaming DataFrame of log records.

    Each partition starts after the greatest offset of `stored_cursor` (all of it
    when the partition has none).  The start positions are frozen in the checkpoint
    folder at the first start, so a restart resumes from the checkpoint, ahead of any
    cursor the job itself has written since.
    """
    use_utc(spark)
    stream = of_topic(log_stream, topic)
    if stored_cursor is not None and filter_positions:
        positions = frozen_positions(spark, checkpoint, lambda: offsets.cursor_positions(stored_cursor))
        # One row per topic partition: bounded by the topic's partition count.
        pos = F.broadcast(positions.withColumnRenamed("last_offset", "_last"))
        stream = stream.join(pos, ["topic", "partition"], "left").where(
            F.col("_last").isNull() | (F.col("offset") > F.col("_last"))
        ).drop("_last")

    name = stream_name(spark, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, batch, path, name, batch_id, stored_cursor, topic)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(**trigger_options(available_now))
        .start()
    )


def start_price_store_from_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    path: str,
    checkpoint: str,
    stored_cursor: DataFrame = None,
    partitions: list = None,
    max_offsets_per_trigger: int = None,
    available_now: bool = False,
):
    """The price store reading the topic from Kafka.

    Kafka seeks each partition to the stored cursor + 1 (`partitions` lists every
    partition of the topic, so those without a cursor row start at the earliest
    record); once a checkpoint exists, Spark resumes from it and ignores the start
    offsets.  Missing offsets are skipped without failing.
    """
    starting = "earliest"
    if stored_cursor is not None:
        # One row per topic partition, bounded by the topic's partition count.
        rows = offsets.cursor_positions(of_topic(stored_cursor, topic)).select("topic", "partition", "next_offset").collect()
        starting = kafka_starting_offsets(rows, partitions={topic: partitions} if partitions else None)
    stream = kafka_log(
        spark,
        bootstrap_servers,
        topic,
        starting_offsets=starting,
        fail_on_data_loss=False,
        max_offsets_per_trigger=max_offsets_per_trigger,
    )
    return start_price_store(
        spark, stream, path, checkpoint, stored_cursor, available_now,
        filter_positions=False, topic=topic,
    )
