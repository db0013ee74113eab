"""Change statistics over tumbling windows: opening price, latest price and changes.

The same aggregation serves the batch backfill and the streaming job: first and last
are min_by / max_by over an explicit tick order, so the result does not depend on
partitioning or arrival order.
"""

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event-time order of ticks: record time, then log position.
EVENT_ORDER = ("event_time", "partition", "offset")
# Log arrival order, as a single-partition consumer sees it.
ARRIVAL_ORDER = ("offset", "partition")

# Monday 00:00 UTC: tumbling windows start at the epoch (a Thursday) plus this offset.
MONDAY_OFFSET = "4 days"


def difference(latest: Column, start: Column) -> Column:
    """Absolute change, latest - start, not rounded."""
    return latest - start


def percent_change(latest: Column, start: Column) -> Column:
    """Change against the window's opening price in percent; NULL when it is 0 or NULL."""
    return F.when(start != F.lit(0.0), (latest - start) / start * F.lit(100.0))


def with_changes(df: DataFrame, start: str = "start_value", latest: str = "latest_value") -> DataFrame:
    return df.withColumn("difference_rate", difference(F.col(latest), F.col(start))).withColumn(
        "variation_rate", percent_change(F.col(latest), F.col(start))
    )


def window_change_stats(
    ticks: DataFrame,
    duration: str,
    *,
    time_col: str = "event_time",
    price_col: str = "price",
    keys: Sequence[str] = ("key",),
    order: Sequence[str] = EVENT_ORDER,
    ignore_nulls: bool = False,
    start_time: Optional[str] = None,
    start_name: str = "win_date_start",
    end_name: str = "win_date_end",
    with_average: bool = False,
) -> DataFrame:
    """Per key and tumbling window of `duration`: first and last price and the changes.

    Windows are half-open [start, end) and aligned to the epoch in UTC (plus
    `start_time`).  A tick with a NULL price still counts as first or last unless
    `ignore_nulls`; then the first and last non-NULL prices are taken, and a window of
    only NULL prices still gives a row of NULLs.  `order` names tick columns; the
    default is the record time, then partition, then offset.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    if ignore_nulls:
        order_struct = F.when(F.col(price_col).isNotNull(), order_struct)
    win = F.window(time_col, duration, duration, start_time) if start_time else F.window(time_col, duration)
    aggs = [
        F.min_by(F.col(price_col), order_struct).alias("start_value"),
        F.max_by(F.col(price_col), order_struct).alias("latest_value"),
    ]
    if with_average:
        aggs.append(F.avg(F.col(price_col)).alias("avg_price"))
    out = ticks.groupBy(*keys, win.alias("w")).agg(*aggs)
    out = with_changes(out)
    cols = [
        *keys,
        F.col("w.start").alias(start_name),
        F.col("w.end").alias(end_name),
        "start_value",
        "latest_value",
        "difference_rate",
        "variation_rate",
    ]
    if with_average:
        cols.append("avg_price")
    return out.select(*cols)


def daily_change_stats(ticks: DataFrame, **kwargs) -> DataFrame:
    """Change statistics per key and UTC day."""
    return window_change_stats(ticks, "1 day", **kwargs)
