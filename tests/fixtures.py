"""Small hand-built inputs with known answers (made up for the tests)."""

import datetime as dt

from pyspark.sql import SparkSession

from tickstream.schemas import ENVELOPE

TOPIC = "spot-quotes"


def ts(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


# (offset, key, value, timestamp): the core ticks, one partition.
CORE_TICKS = [
    (0, "btc", "100.004", "2024-01-01 00:00:00.250"),
    (1, "btc", "110.005", "2024-01-01 00:00:00.900"),
    (2, "btc", "120", "2024-01-01 00:30:00"),
    (3, "btc", "125.00", "2024-01-01 23:59:59.999"),
    (4, "btc", "200", "2024-01-02 00:00:00"),
    (5, None, "28765.97", "2024-01-02 06:00:00"),
    (6, "btc", "N/A", "2024-01-02 12:00:00"),
    (7, "btc", "150", "2024-01-02 12:00:30"),
    (8, "btc", "0", "2024-01-03 00:00:00"),
    (9, "btc", "50", "2024-01-03 00:00:30"),
    (10, "btc", "", "2024-01-04 00:00:00"),
    (11, "btc", "60", "2024-01-04 00:00:30"),
]


def envelope_rows(ticks, partition: int = 0, topic: str = TOPIC):
    rows = []
    for offset, key, value, when in ticks:
        rows.append((
            None if key is None else bytearray(key.encode("utf-8")),
            None if value is None else bytearray(value.encode("utf-8")) if isinstance(value, str) else bytearray(value),
            topic,
            partition,
            offset,
            ts(when),
            0,
        ))
    return rows


def envelope_df(spark: SparkSession, ticks, partition: int = 0, topic: str = TOPIC):
    return spark.createDataFrame(envelope_rows(ticks, partition, topic), ENVELOPE)
