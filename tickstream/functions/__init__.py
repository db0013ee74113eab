"""Column expressions used by every job: text decoding, price parsing, time helpers."""

from tickstream.functions.text import decode_utf8, trim_white_space, valid_utf8_text
from tickstream.functions.prices import parse_number, raw_price, round_price
from tickstream.functions.times import (
    epoch_millis,
    http_date,
    parse_http_date,
    second_of,
    shift_days,
    text_datetime,
)

__all__ = [
    "decode_utf8",
    "trim_white_space",
    "valid_utf8_text",
    "parse_number",
    "raw_price",
    "round_price",
    "epoch_millis",
    "http_date",
    "parse_http_date",
    "second_of",
    "shift_days",
    "text_datetime",
]
