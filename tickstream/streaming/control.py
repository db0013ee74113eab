"""Running streaming queries to completion, or stopping them part way."""

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.sinks.files import create_text, read_text

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

POLL_SECONDS = 0.2


def run_until_done(query: StreamingQuery, timeout_seconds: float = None) -> StreamingQuery:
    """Wait for a query started with an availableNow trigger to finish."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def stop_after_batches(query: StreamingQuery, batches: int, timeout_seconds: float = 600) -> int:
    """Stop a running query once it has completed `batches` micro-batches.

    Returns the number of batches completed before the stop.  A batch in flight at
    the stop is rolled back by Spark and replayed from the checkpoint on restart.
    """
    deadline = time.monotonic() + timeout_seconds
    done = 0
    while query.isActive and time.monotonic() < deadline:
        progress = query.recentProgress
        done = len([p for p in progress if p.get("numInputRows") is not None])
        if done >= batches:
            break
        time.sleep(POLL_SECONDS)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return done


def trigger_options(available_now: bool = True, processing_time: str = None) -> dict:
    """Keyword arguments for DataStreamWriter.trigger."""
    if processing_time:
        return {"processingTime": processing_time}
    return {"availableNow": True} if available_now else {"processingTime": "0 seconds"}


@contextmanager
def shuffle_width(spark: SparkSession, partitions: int = None):
    """Start a stream with `partitions` shuffle (and state store) partitions.

    A stateful stream keeps the width it first started with in its checkpoint, so it
    is chosen once, up front; the session's own setting is restored afterwards.  With
    None the session's setting is used.
    """
    if not partitions:
        yield
        return
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(int(partitions)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that belongs to a checkpoint, whose batch numbers start anew with each checkpoint."""
    file = f"{checkpoint}/name"
    create_text(spark, file, uuid.uuid4().hex)
    return read_text(spark, file)
