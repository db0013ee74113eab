"""Keyed "latest row wins" selection, the core of every upsert and compaction."""

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    values: Sequence[str],
) -> DataFrame:
    """One row per `keys`: the values of the row with the greatest `order`.

    `order` is compared as a struct, field by field, NULL lowest.  This is a plain
    aggregation, so Spark pre-aggregates on the map side before the shuffle and a
    hot key costs one partial row per input partition, not one task per key.
    """
    order_struct = F.struct(*[o if isinstance(o, Column) else F.col(o) for o in order])
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), order_struct).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])

