"""Validation of quote records: which values are not usable prices, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.prices import parse_number
from tickstream.functions.text import decode_utf8

REASON_MISSING = "missing"
REASON_NOT_UTF8 = "not_utf8"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_NOT_FINITE = "not_finite"


def with_bad_reason(records: DataFrame) -> DataFrame:
    """Adds `reason`: NULL for a usable (finite) price, else why the value is bad."""
    text = F.col("value").cast("string")
    number = parse_number(text)
    reason = (
        F.when(F.col("value").isNull(), F.lit(REASON_MISSING))
        .when(~F.is_valid_utf8(text), F.lit(REASON_NOT_UTF8))
        .when(number.isNull(), F.lit(REASON_NOT_A_NUMBER))
        .when(F.isnan(number) | (F.abs(number) == F.lit(float("inf"))), F.lit(REASON_NOT_FINITE))
    )
    return records.withColumn("reason", reason)


def split_bad(records: DataFrame):
    """(good records unchanged, bad records with key text, value bytes and reason)."""
    tagged = with_bad_reason(records)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        "value",
        "timestamp",
        "reason",
    )
    return good, bad
