"""The latest earlier record of the same key, for every row of another table."""

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, history: DataFrame, key: str, at: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Adds to each row the `values` of its key's last record in `history` at or before the row's time.

    `at` names the time in both tables and leads `order`, which decides between records.  Rows and
    records meet hour by hour; where an hour has no earlier record, the last one of the hours before
    counts.  So no task holds more of a key than one hour, however many records the key has.  Rows
    without a key, a time or an earlier record get NULLs; no row is lost or repeated.
    """
    hour = F.date_trunc("hour", at)
    record = F.struct(*order, *[c for c in values if c not in order])
    # One record per key and time is enough; the others are dropped before the shuffle.
    known = (
        history.where(F.col(key).isNotNull() & F.col(at).isNotNull())
        .groupBy(key, at)
        .agg(F.max_by(record, F.struct(*order)).alias("_record"))
        .withColumn("_hour", hour)
    )
    both = rows.withColumns({"_hour": hour, "_row": F.lit(True)}).unionByName(known, allowMissingColumns=True)
    # At equal times the record comes first: it counts for the row.
    in_hour = Window.partitionBy(key, "_hour").orderBy(at, F.col("_row").isNotNull())
    both = both.withColumn("_same", F.last("_record", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))

    hours = both.groupBy(key, "_hour").agg(F.max_by("_record", F.when(F.col("_record").isNotNull(), F.col(at))).alias("_last"))
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    found = both.where("_row").join(carried, [key, "_hour"], "left")
    record = F.coalesce("_same", "_earlier")
    return found.select(*rows.columns, *[record[c].alias(f"latest_{c}") for c in values])
