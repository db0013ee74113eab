"""The quote log: a Kafka topic, or a Parquet dump / landed table of its records.

Every reader returns the standard envelope (key, value, topic, partition, offset,
timestamp, timestampType) with its fixed schema; nothing is inferred.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from tickstream.schemas import ENVELOPE, ENVELOPE_COLUMNS, LANDED_LOG

#: By default the file source passes over files a week older than the newest one it has
#: seen.  A log is replayed from its earliest record, whatever the age of its files.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dump of the log, read with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path).select(*ENVELOPE_COLUMNS)


def landed_log(spark: SparkSession, path: str) -> DataFrame:
    """The landed, date-partitioned log (see operators.landing)."""
    return spark.read.schema(LANDED_LOG).option("basePath", path).parquet(path)


def landed_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int = None,
    max_bytes_per_trigger: int = None,
) -> DataFrame:
    """The landed log read as a stream of new files, oldest first.

    Micro-batches can be bounded by file count or, better for a replay of a large
    backlog, by bytes.
    """
    reader = spark.readStream.schema(LANDED_LOG).options(basePath=path, **ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(path)


def kafka_starting_offsets(cursor_rows, default: str = "earliest", partitions: dict = None) -> str:
    """startingOffsets JSON from (topic, partition, next_offset) rows.

    The rows come from operators.offsets.cursor_positions, one per topic partition,
    so their number is bounded by the topic's partition count.  `partitions` maps a
    topic to all its partition numbers; those without a cursor row start at `default`
    (Kafka's -2 is earliest, -1 latest), since the source needs every partition.
    """
    fallback = -2 if default == "earliest" else -1
    offsets = {}
    for topic, partitions_of_topic in (partitions or {}).items():
        for p in partitions_of_topic:
            offsets.setdefault(topic, {})[str(p)] = fallback
    for topic, partition, next_offset in cursor_rows:
        offsets.setdefault(topic, {})[str(partition)] = int(next_offset)
    return json.dumps(offsets) if offsets else default


def kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int = None,
    stream: bool = True,
    extra_options: dict = None,
) -> DataFrame:
    """The topic through Spark's Kafka source (needs the spark-sql-kafka package).

    `fail_on_data_loss=False` lets the price job continue past offsets the broker no
    longer holds, as the feed requires.
    """
    reader = spark.readStream if stream else spark.read
    options = kafka_reader_options(bootstrap_servers, topic, starting_offsets, fail_on_data_loss)
    reader = reader.format("kafka").options(**options)
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def kafka_reader_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
) -> dict:
    """The options that kafka_log reads with."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(bool(fail_on_data_loss)).lower(),
    }


__all__ = [
    "ENVELOPE",
    "read_log",
    "landed_log",
    "landed_log_stream",
    "kafka_log",
    "kafka_reader_options",
    "kafka_starting_offsets",
]
