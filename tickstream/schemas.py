"""Fixed schemas of the quote log and of the tables the jobs keep.

Nothing is inferred: readers apply these schemas, and writers produce them.
"""

from pyspark.sql import types as T

# The standard Kafka record envelope the quote feed is published in.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "partition", "offset"]

# The landed log: the envelope plus the UTC date it is partitioned by.
LANDED_LOG = T.StructType(ENVELOPE.fields + [T.StructField("date", T.DateType())])

# Later records of the log, with the time at which the file that held them landed.
DELIVERIES = T.StructType(ENVELOPE.fields + [T.StructField("landed_at", T.TimestampType())])

# Cursor of the price job: every (offset, second) of its last batch.
PRICE_CURSOR = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Scraped quote pages.
QUOTE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

# The per-second price series, keyed by (key, timestamp).
PRICES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
])
PRICES_KEY = ["key", "timestamp"]

# Daily change statistics, keyed by (key, win_date_start).
DAILY_STATS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("win_date_start", T.TimestampType()),
    T.StructField("win_date_end", T.TimestampType()),
    T.StructField("start_value", T.DoubleType()),
    T.StructField("latest_value", T.DoubleType()),
    T.StructField("difference_rate", T.DoubleType()),
    T.StructField("variation_rate", T.DoubleType()),
    T.StructField("calculation_time", T.TimestampType()),
])
DAILY_STATS_KEY = ["key", "win_date_start"]
STATS_VALUE_COLUMNS = ["start_value", "latest_value", "difference_rate", "variation_rate"]

# Hourly volatility, keyed by its window.
VOLATILITY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("price_volatility", T.DoubleType()),
])
VOLATILITY_KEY = ["window_start", "window_end"]

# The price series as the stores keep it: with its date, and what decides between equal seconds.
STORED_PRICE_ROWS = T.StructType([
    *PRICES.fields,
    T.StructField("src", T.IntegerType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("date", T.DateType()),
])

# Offsets handled so far, as ranges within blocks of a log partition.
OFFSET_RANGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("block", T.LongType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])

# Typed ticks, with the date they are stored by.
TICKS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("raw_price", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.DateType()),
])


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_TEXT, _WHEN, _NUMBER, _COUNT, _DATE = T.StringType(), T.TimestampType(), T.DoubleType(), T.LongType(), T.DateType()
_TICK_PLACE = _columns(event_time=_WHEN, partition=T.IntegerType(), offset=_COUNT)

# Opening and latest price of a day, with the places of their ticks, so that parts of a day combine.
DAY_PARTS = _columns(key=_TEXT, date=_DATE, start_at=_TICK_PLACE, start_value=_NUMBER, latest_at=_TICK_PLACE, latest_value=_NUMBER)
LIVE_DAYS = _columns(**{f.name: f.dataType for f in DAY_PARTS}, n_seconds=_COUNT)

# Seconds of a day with a tick, as bits; a slice holds those of about nine hours.
SECONDS_SEEN = _columns(key=_TEXT, date=_DATE, slice=_COUNT, seconds=T.BinaryType())

# Figures of a window's prices that combine to its volatility; pooled, or per key.
MOMENTS = _columns(
    window_start=_WHEN, window_end=_WHEN, n_prices=_COUNT, n_finite=_COUNT, mean=_NUMBER, squares=_NUMBER,
    low=_NUMBER, high=_NUMBER, date=_DATE,
)
KEY_MOMENTS = T.StructType([T.StructField("key", _TEXT), *MOMENTS.fields])

# The live snapshot as it stood after each delivery.
LIVE_SNAPSHOTS = _columns(
    landed_at=_WHEN, key=_TEXT, win_date_start=_WHEN, win_date_end=_WHEN, start_value=_NUMBER, latest_value=_NUMBER,
    difference_rate=_NUMBER, variation_rate=_NUMBER, n_seconds=_COUNT,
)

# The newest tick time of everything that landed together.
LANDINGS = _columns(landed_at=_WHEN, newest=_WHEN)
