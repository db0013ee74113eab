"""Time helpers.  Every job runs with a UTC session, see tickstream.session."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.functions.text import _col

MILLIS_PER_DAY = 86_400_000

# Text formats of the read endpoints: HTTP dates for event times, and plain
# 'yyyy-MM-dd HH:mm:ss' for window bounds.
HTTP_DATE_FORMAT = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"
TEXT_DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def second_of(c) -> Column:
    """Timestamp cut down to the whole second."""
    return F.date_trunc("second", _col(c))


def epoch_millis(c) -> Column:
    """Milliseconds since 1970-01-01 00:00 UTC."""
    return F.unix_millis(_col(c))


def shift_days(ms, days: int) -> Column:
    """Epoch milliseconds moved by a whole number of days."""
    return _col(ms) + F.lit(int(days) * MILLIS_PER_DAY)


def http_date(c) -> Column:
    """'Sun, 01 Feb 2026 00:00:00 GMT' with English names (the session must be UTC)."""
    return F.date_format(_col(c), HTTP_DATE_FORMAT)


def text_datetime(c) -> Column:
    """'2026-02-01 00:00:00' in UTC (the session must be UTC)."""
    return F.date_format(_col(c), TEXT_DATETIME_FORMAT)


def parse_http_date(text) -> Column:
    """Timestamp from 'Sun, 01 Feb 2026 00:00:00 GMT' (the inverse of http_date).

    Spark's parser does not accept day names, so the 'EEE, ' prefix is dropped first.
    """
    return F.to_timestamp(F.substring(_col(text), 6, 64), "dd MMM yyyy HH:mm:ss 'GMT'")
