"""Readers for the quote log, the quote pages and the stored tables."""

from tickstream.sources.log import (
    kafka_log,
    kafka_starting_offsets,
    landed_log,
    landed_log_stream,
    read_log,
)
from tickstream.sources.tables import (
    read_price_cursor,
    read_quote_pages,
    read_stats_versions,
    read_stored_prices,
    read_volatility_updates,
)

__all__ = [
    "kafka_log",
    "kafka_starting_offsets",
    "landed_log",
    "landed_log_stream",
    "read_log",
    "read_price_cursor",
    "read_quote_pages",
    "read_stats_versions",
    "read_stored_prices",
    "read_volatility_updates",
]
