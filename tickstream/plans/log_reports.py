"""Jobs over the raw log: landing, decoding, validation, cursors and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import offsets
from tickstream.operators.prices import ticks_as_price_rows
from tickstream.operators.quality import split_bad
from tickstream.operators.records import (
    QUOTE_TOPIC,
    TICK_COLUMNS,
    decode_envelope as decode_records,
    distinct_records,
    of_topic,
    quote_ticks,
    to_ticks,
)
from tickstream.plans.common import QUOTE_TICKS_CTE_SQL, price_cursor, tick_log
from tickstream.schemas import ENVELOPE_COLUMNS
from tickstream.sinks import rebalanced
from tickstream.session import path_exists, run_dir
from tickstream.streaming.price_store import merged_cursor, price_store

# Lateness the volatility job's watermark allows.
WATERMARK_DELAY_SECONDS = 5 * 60

# Reference SQL (DuckDB) of the jobs below, used by the tests.
LAND_TICK_LOG_SQL = """
SELECT DISTINCT "key", "value", topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       timestampType, CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS date
FROM tick_log"""

NORMALIZED_TICKS_SQL = f"""
WITH {QUOTE_TICKS_CTE_SQL}
SELECT topic, "partition", "offset", "key", event_time, ts AS "timestamp", raw_price, price FROM ticks"""

BAD_TICK_QUARANTINE_SQL = r"""
WITH records AS (
  SELECT DISTINCT "key", "value", topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp"
  FROM tick_log WHERE topic = 'spot-quotes'
),
texts AS (
  SELECT *, regexp_replace(try(decode("value")), '^\s+|\s+$', '', 'g') AS txt FROM records
),
tagged AS (
  SELECT *, CASE
    WHEN "value" IS NULL THEN 'missing'
    WHEN txt IS NULL THEN 'not_utf8'
    WHEN NOT regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity)')
      THEN 'not_a_number'
    WHEN NOT isfinite(TRY_CAST(txt AS DOUBLE)) THEN 'not_finite'
  END AS reason
  FROM texts
)
SELECT topic, "partition", "offset", decode("key") AS "key", "value", "timestamp", reason
FROM tagged WHERE reason IS NOT NULL"""

OFFSET_CURSOR_SQL = """
SELECT topic, "partition", max("offset") AS "offset",
       date_trunc('second', CAST(arg_max("timestamp", "offset") AS TIMESTAMP)) AS "timestamp"
FROM tick_log WHERE topic = 'spot-quotes' GROUP BY ALL"""

CURSOR_LOOKUP_SQL = """
SELECT topic, "partition", max("offset") AS last_offset, max("offset") + 1 AS next_offset
FROM price_cursor GROUP BY ALL"""

RESUME_FROM_CURSOR_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", CAST("timestamp" AS TIMESTAMP) AS "timestamp"
  FROM tick_log WHERE topic = 'spot-quotes'
),
pos AS (SELECT topic, "partition", max("offset") AS last_offset FROM price_cursor GROUP BY ALL)
SELECT r.* FROM records r LEFT JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE p.last_offset IS NULL OR r."offset" > p.last_offset"""

CONSUMER_LAG_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset" FROM tick_log WHERE topic = 'spot-quotes'
),
pos AS (SELECT topic, "partition", max("offset") AS committed_offset FROM price_cursor GROUP BY ALL)
SELECT r.topic, r."partition", any_value(p.committed_offset) AS committed_offset,
       max(r."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE p.committed_offset IS NULL OR r."offset" > p.committed_offset) AS pending
FROM records r LEFT JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
GROUP BY r.topic, r."partition"
"""

LOG_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM tick_log),
n AS (
  SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1"""

PRODUCER_RETRY_REPORT_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value", CAST("timestamp" AS TIMESTAMP) AS "timestamp"
  FROM tick_log
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       "key", "value", "timestamp", count(*) AS copies
FROM records GROUP BY topic, "partition", "key", "value", "timestamp" HAVING count(*) > 1"""


def land_log(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Land log records as a date-partitioned table of distinct records.

    Envelope columns are kept byte for byte and nothing is dropped for bad content.
    Only the dates the input touches are rewritten: their stored records and the new
    ones are merged and deduplicated, so landing the same dump again (or an
    overlapping one) leaves the same table.

    The dedup shuffle is keyed by whole records, so no date or key can make it skew;
    the write is then rebalanced by date, which lets adaptive execution split a hot
    date into several files and pack quiet dates into one.
    """
    rows = log.select(*ENVELOPE_COLUMNS).withColumn("date", F.to_date("timestamp"))
    if path_exists(spark, path):
        # The dates an input touches are few and come from a timestamp-only scan; as a
        # literal filter they prune the stored table to those date partitions.
        touched = [r[0] for r in rows.select("date").distinct().collect()]
        stored = spark.read.option("basePath", path).parquet(path).where(F.col("date").isin(touched))
        rows = stored.select(*rows.columns).unionByName(rows)
    landed = rebalanced(distinct_records(rows), "date")
    landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return spark.read.parquet(path)


def land_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw dump landed as a date-partitioned table of distinct records."""
    out = run_dir(spark, "landed_log")
    return land_log(spark, tick_log(spark, data_dir), out).select(*ENVELOPE_COLUMNS, "date")


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record, copies included, with key and value read as UTF-8 text."""
    return decode_records(tick_log(spark, data_dir))


def normalized_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks: one row per distinct record of the quote topic."""
    return quote_ticks(tick_log(spark, data_dir), distinct=True).select(*TICK_COLUMNS)


def bad_tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is not a usable price, with the reason, written to a
    quarantine table; the good records flow on unchanged."""
    # A record's verdict depends only on its bytes, so copies share it: split first
    # and deduplicate only the (few) bad records.
    out = run_dir(spark, "quarantine")
    _, bad = quarantine(spark, of_topic(tick_log(spark, data_dir)), out)
    return bad


def quarantine(spark: SparkSession, records: DataFrame, path: str):
    """Writes the distinct bad records to a table; returns the good records and that table."""
    good, bad = split_bad(records)
    distinct_records(bad).write.mode("overwrite").parquet(path)
    return good, spark.read.parquet(path)


def offset_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor that a full pass of the price job leaves, for every partition of the log.

    The pass starts from the stored cursor and writes the prices; the cursor becomes visible with
    them.  A partition without new records keeps its place.
    """
    log, store = of_topic(tick_log(spark, data_dir)), price_store(spark, run_dir(spark, "price_store"))
    cursor = offsets.log_cursor(log).unionByName(of_topic(price_cursor(spark, data_dir)))
    store.commit({"prices": ticks_as_price_rows(to_ticks(log)), "cursor": merged_cursor(cursor)})
    return store.read("cursor").join(log.select("topic", "partition").distinct(), ["topic", "partition"], "left_semi")


def cursor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition of the stored cursor: last handled and next offset."""
    return offsets.cursor_positions(price_cursor(spark, data_dir))


def resume_from_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the price job still has to process, envelope bytes passed through."""
    positions = offsets.cursor_positions(price_cursor(spark, data_dir))
    # The cursor filter is a map-side broadcast join; only the records it keeps are
    # deduplicated.
    pending = offsets.after_positions(of_topic(tick_log(spark, data_dir)), positions)
    return distinct_records(pending.select("topic", "partition", "offset", "key", "value", "timestamp"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the stored cursor trails the log, per topic partition."""
    positions = offsets.cursor_positions(price_cursor(spark, data_dir))
    records = of_topic(tick_log(spark, data_dir)).select("topic", "partition", "offset").distinct()
    return offsets.consumer_lag(records, positions)


def log_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return offsets.offset_gaps(tick_log(spark, data_dir))


def producer_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same quote written more than once under different offsets of a partition."""
    return offsets.producer_retries(tick_log(spark, data_dir))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks the volatility job's 5-minute watermark would drop, and by how much.

    Arrival order is offset order within a partition.  A tick's watermark is the
    greatest record time seen earlier in its partition minus the delay; the tick is
    dropped when its hour has ended by then.  late_by_seconds is how far its record
    time trails the greatest earlier record time.  A tick stamped ahead of time moves
    the watermark ahead, so the ticks after it are reported until time catches up,
    just as a watermark-driven stream would drop them.
    """
    t = quote_ticks(tick_log(spark, data_dir), distinct=False)
    t = t.select("topic", "partition", "offset", "key", "event_time", "raw_price")
    seen = offsets.prior_max(t, "event_time", distinct=True)
    watermark = F.col("prior_max") - F.expr(f"INTERVAL {WATERMARK_DELAY_SECONDS} SECONDS")
    hour_end = F.window("event_time", "1 hour").end
    late = seen.where(hour_end <= watermark)
    return late.select(
        "topic",
        "partition",
        "offset",
        "key",
        "event_time",
        "raw_price",
        watermark.alias("watermark"),
        hour_end.alias("window_end"),
        ((F.unix_micros("prior_max") - F.unix_micros("event_time")) / F.lit(1e6)).alias("late_by_seconds"),
    )


def price_store_kafka_offsets(spark: SparkSession, data_dir: str, topic: str = QUOTE_TOPIC) -> DataFrame:
    """Start offsets of the price job on a topic, as the JSON that the Kafka source takes.

    Every partition of the topic is named: those with a cursor start after it, the others at
    their earliest record, which Kafka writes as -2.
    """
    positions = offsets.cursor_positions(of_topic(price_cursor(spark, data_dir), topic))
    known = of_topic(tick_log(spark, data_dir), topic).select("topic", "partition").distinct()
    starts = (
        positions.select("topic", "partition", "next_offset")
        .unionByName(known.withColumn("next_offset", F.lit(-2).cast("long")))
        .groupBy("topic", "partition")
        .agg(F.max("next_offset").alias("start"))
    )
    entry = F.struct(F.col("partition").cast("string"), "start")
    by_topic = starts.groupBy("topic").agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("starts"))
    return by_topic.select("topic", F.to_json(F.create_map("topic", "starts")).alias("starting_offsets"))
