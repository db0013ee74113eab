"""From raw log records to typed ticks.

A tick is one distinct log record of the quote topic: (topic, partition, offset)
identifies it, and exact copies from overlapping dumps collapse to one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.prices import raw_price, round_price
from tickstream.functions.text import decode_utf8
from tickstream.functions.times import second_of
from tickstream.schemas import RECORD_ID
from tickstream.session import dealt

QUOTE_TOPIC = "spot-quotes"

TICK_COLUMNS = [
    "topic", "partition", "offset", "key", "event_time", "timestamp", "raw_price", "price",
]


def of_topic(log: DataFrame, topic: str = QUOTE_TOPIC) -> DataFrame:
    """Records of one topic (the filter reaches the Parquet scan)."""
    return log.where(F.col("topic") == F.lit(topic))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are exact copies, so a distinct over the projected columns is
    the same as keeping one row per record id.  Records are dealt by their id, so no
    instrument or date can make the shuffle skew, and a task holds only its share of them.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_records needs the record id columns, missing {missing}")
    return dealt(df, *RECORD_ID).distinct()


def decode_envelope(log: DataFrame) -> DataFrame:
    """Key and value bytes read as UTF-8 text, position and time passed through.

    Invalid byte sequences become U+FFFD; no trimming or case folding.
    """
    return log.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
    )


def to_ticks(log: DataFrame, *more: str) -> DataFrame:
    """Typed ticks: decoded key, raw and rounded price, event time and its second.

    raw_price is NULL when the value is NULL, not valid UTF-8, or not a number once
    trimmed; price is raw_price rounded half up to 2 places.  Bad ticks are kept.
    `more` names columns of the log to pass through.
    """
    raw = raw_price("value")
    return log.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        F.col("timestamp").alias("event_time"),
        second_of("timestamp").alias("timestamp"),
        raw.alias("raw_price"),
        round_price(raw).alias("price"),
        *more,
    )


def quote_ticks(log: DataFrame, topic: str = QUOTE_TOPIC, distinct: bool = True, columns=None) -> DataFrame:
    """Ticks of the quote topic, one per distinct record when `distinct` is set.

    Order-based statistics (first, last, latest) give the same answer with or without
    copies, so their callers pass distinct=False and save the shuffle.  `columns`
    projects the ticks (the record id is always kept) before the dedup, so the
    shuffle carries only what the caller needs.
    """
    ticks = to_ticks(of_topic(log, topic))
    if columns is not None:
        ticks = ticks.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return distinct_records(ticks) if distinct else ticks
