"""The whole feed kept live: every delivery of log records extends all result tables at once.

Tables hold figures that combine (see operators.moments and operators.day_parts), so a delivery
is read once and no earlier tick again.  Its parts are committed together, with the ranges of
offsets they came from: readers see a delivery in all tables or in none, a repeated one changes
nothing, and a restart goes on after the last complete one, checkpoint or not.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.day_parts import day_changes, day_parts, merged_day_parts, newest_days
from tickstream.operators.moments import WINDOW, deviation, merged_moments, price_moments
from tickstream.operators.offsets import log_cursor, merged_ranges, offset_ranges, unseen
from tickstream.operators.prices import collapse_prices, ticks_as_price_rows
from tickstream.operators.records import QUOTE_TOPIC, of_topic, to_ticks
from tickstream.schemas import (
    DAY_PARTS,
    ENVELOPE_COLUMNS,
    KEY_MOMENTS,
    LIVE_DAYS,
    LIVE_SNAPSHOTS,
    MOMENTS,
    OFFSET_RANGES,
    PRICE_CURSOR,
    SECONDS_SEEN,
    STORED_PRICE_ROWS,
)
from tickstream.session import persisted
from tickstream.sinks.parts import PartStore, PartTable
from tickstream.streaming.price_store import merged_cursor


def seconds_seen(ticks: DataFrame) -> DataFrame:
    """Per key and day, the seconds that have a tick, as bits."""
    second = F.unix_seconds("timestamp") - F.unix_seconds(F.to_date("timestamp").cast("timestamp")) + 1
    groups = F.to_date("timestamp").alias("date"), F.bitmap_bucket_number(second).alias("slice")
    return ticks.groupBy("key", *groups).agg(F.bitmap_construct_agg(F.bitmap_bit_position(second)).alias("seconds"))


def merged_seconds(parts: DataFrame) -> DataFrame:
    """One row per key, day and slice."""
    return parts.groupBy("key", "date", "slice").agg(F.bitmap_or_agg("seconds").alias("seconds"))


TABLES = {
    "positions": PartTable(OFFSET_RANGES, merged_ranges),
    "cursor": PartTable(PRICE_CURSOR, merged_cursor),
    "prices": PartTable(STORED_PRICE_ROWS, collapse_prices, "date"),
    "seconds": PartTable(SECONDS_SEEN, merged_seconds, "date"),
    "days": PartTable(DAY_PARTS, merged_day_parts, "date"),
    "volatility": PartTable(MOMENTS, lambda parts: merged_moments(parts, [*WINDOW, "date"]), "date"),
    "volatility_by_key": PartTable(KEY_MOMENTS, lambda parts: merged_moments(parts, ["key", *WINDOW, "date"]), "date"),
    "live": PartTable(LIVE_DAYS, newest_days),
    "snapshots": PartTable(LIVE_SNAPSHOTS, lambda rows: rows),
}


def live_store(spark: SparkSession, path: str, tables=tuple(TABLES)) -> PartStore:
    """The feed's tables, or some of them; `positions` is always among them, and `live` needs `seconds` and `days`."""
    return PartStore(spark, path, {name: TABLES[name] for name in {"positions": None, **dict.fromkeys(tables)}})


def _new_seconds(store: PartStore, ticks: DataFrame, days: DataFrame) -> DataFrame:
    """Per key, how many seconds of the ticks had none before.

    Reads the bits of their dates, not the stored prices, so the work does not grow with these.
    """
    # One value per day that the delivery touches.
    dates = {str(row[0]) for row in days.select("date").distinct().collect()}
    stored = store.read("seconds", dates.__contains__).withColumn("before", F.bitmap_count("seconds"))
    both = stored.unionByName(seconds_seen(ticks).withColumn("before", F.lit(0).cast("long")))
    slices = both.groupBy("key", "date", "slice").agg(F.bitmap_or_agg("seconds").alias("seconds"), F.sum("before").alias("before"))
    return slices.groupBy("key").agg(F.sum(F.bitmap_count("seconds") - F.col("before")).alias("n_seconds"))


def _live_rows(store: PartStore, ticks: DataFrame, days: DataFrame) -> DataFrame:
    """The delivery's newest day of every key, and how many new seconds the key has."""
    newest = newest_days(days.withColumn("n_seconds", F.lit(0).cast("long"))).drop("n_seconds")
    seconds = _new_seconds(store, ticks, days).withColumnRenamed("key", "_key")
    both = newest.join(seconds, newest["key"].eqNullSafe(seconds["_key"]), "left").drop("_key")
    return both.fillna(0, "n_seconds")


def apply_delivery(
    store: PartStore, delivery: DataFrame, source: str, number: int, landed_at: datetime = None, topic: str = QUOTE_TOPIC
) -> bool:
    """Extends the store's tables by a delivery of log records; False if it was stored before.

    Deliveries of a source have rising numbers.  With `landed_at`, the live snapshot as it then
    stands is added to the snapshots.
    """
    if store.handled(source, number):
        return False
    records = unseen(of_topic(delivery, topic).select(*ENVELOPE_COLUMNS), store.read("positions"))
    # With their block the ticks stay clustered for the ranges of their offsets.
    ticks = persisted(to_ticks(records, "block"))
    by_date = lambda moments: moments.withColumn("date", F.to_date("window_start"))
    kept = [ticks]
    try:
        # Filled before the tables are written side by side, or each of them computes ticks again.
        found = ticks.count()
        make = {
            "positions": lambda: offset_ranges(ticks),
            "cursor": lambda: log_cursor(ticks),
            "prices": lambda: ticks_as_price_rows(ticks),
            "seconds": lambda: seconds_seen(ticks),
            "days": lambda: day_parts(ticks),
            "volatility": lambda: by_date(price_moments(ticks, keys=())),
            "volatility_by_key": lambda: by_date(price_moments(ticks)),
        }
        rows = {table: rows() for table, rows in make.items() if table in store.tables}
        if "live" in store.tables:
            days = rows["days"] = persisted(rows["days"])
            kept.append(days)
            live = rows["live"] = persisted(_live_rows(store, ticks, days))
            kept.append(live)
            if landed_at is not None and (found or not of_topic(delivery, topic).isEmpty()):
                rows["snapshots"] = day_changes(store.extended("live", live)).withColumn("landed_at", F.lit(landed_at))
        return store.commit(rows, source, number)
    finally:
        for table in kept:
            table.unpersist()


def daily_view(store: PartStore) -> DataFrame:
    """Daily statistics: one row per key and day."""
    return day_changes(store.read("days")).drop("start_at", "latest_at", "date")


def volatility_view(store: PartStore) -> DataFrame:
    """Hourly volatility over all instruments."""
    return store.read("volatility").select(*WINDOW, "n_prices", deviation().alias("price_volatility"))
