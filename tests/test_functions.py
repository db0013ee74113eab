"""Column functions on small exact cases."""

import datetime as dt
import math

import pytest

from tickstream.functions import decode_utf8, epoch_millis, http_date, parse_number, round_price, shift_days

PRICE_TEXT = [
    ("28765.97", 28765.97),
    ("  28765.97 ", 28765.97),
    ("2.675", 2.68),
    ("1e3", 1000.0),
    ("4.6315e+03", 4631.5),
    ("28,765.97", None),
    ("28 765,97", None),
    ("$28765.97", None),
    ("N/A", None),
    ("", None),
    ("NaN", "nan"),
    ("-nan", "nan"),
    ("+NaN", "nan"),
    ("inf", math.inf),
    ("-INF", -math.inf),
    ("Infinity", math.inf),
    ("-Infinity", -math.inf),
    ("1.005", 1.01),
    ("-1.005", -1.01),
    ("12d", None),
    ("1_000", None),
    ("0", 0.0),
    (None, None),
]


def test_price_text_parses_and_rounds_half_up(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_TEXT], "value string")
    got = [r[0] for r in df.select(round_price(parse_number("value"))).collect()]
    for (text, want), value in zip(PRICE_TEXT, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, (text, value, want)


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately corrupted bytes, made up for the test.
    raw = [
        b"\xff\xfe0.52", b" 12.5 ", b"KORU-USD ", None,
        b"a\xe2\x82b", b"\xf0\x9f\x98", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf8\x88\x80\x80\x80", b"ok\xffx",
    ]
    df = spark.createDataFrame([(None if b is None else bytearray(b),) for b in raw], "v binary")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    want = [None if b is None else b.decode("utf-8", errors="replace") for b in raw]
    assert got == want


def test_invalid_utf8_is_not_a_price(spark):
    # Deliberately corrupted bytes, made up for the test.
    df = spark.createDataFrame([(bytearray(b"\xff\xfe0.52"),)], "v binary")
    from tickstream.functions import raw_price

    assert df.select(raw_price("v")).first()[0] is None


def test_chart_point_and_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp")
    ms, shifted = df.select(epoch_millis("t"), shift_days(epoch_millis("t"), 1)).first()
    assert ms == 1704067200000
    assert shifted == 1704153600000


def test_http_date_is_english_gmt(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1),)], "t timestamp")
    assert df.select(http_date("t")).first()[0] == "Sun, 01 Feb 2026 00:00:00 GMT"


def test_http_date_round_trip(spark):
    from tickstream.functions import parse_http_date

    when = [dt.datetime(2026, 2, 1), dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(1999, 12, 31, 7, 5, 3)]
    df = spark.createDataFrame([(w,) for w in when], "t timestamp")
    assert [r[0] for r in df.select(parse_http_date(http_date("t"))).collect()] == when


# Quote page markup, made up for the tests.
PAGES = [
    ('<span class="instrument-price">28765.97</span>', "28765.97"),
    ('<div class="big instrument-price up"> 101.5 </div><div class="instrument-price">7</div>', "101.5"),
    ('<span class="instrument-price-old">1</span>', None),
    ('<span class="instrument-price"><b>12</b>.5</span>', "12.5"),
    ('<SPAN CLASS="instrument-price">1.18</SPAN>', "1.18"),
    ('<span class="instrument-price">1266.52\xa0</span>', "1266.52"),
    ('<span class="instrument-price">&#49;2&amp;</span>', "12&"),
    ('<span class="instrument-price"><span>4</span>2</span> tail', "42"),
    ('<p>no price here</p>', None),
    (None, None),
]


def test_bad_tick_reasons(spark):
    from tickstream.operators.quality import with_bad_reason

    # Values made up for the test, one per reason, including corrupted bytes.
    cases = [
        (None, "missing"),
        (b"\xff\xfe12", "not_utf8"),
        (b"N/A", "not_a_number"),
        (b"28,765.97", "not_a_number"),
        (b"", "not_a_number"),
        (b"NaN", "not_finite"),
        (b"-nan", "not_finite"),
        (b"Infinity", "not_finite"),
        (b" 12.5 ", None),
        (b"0", None),
    ]
    df = spark.createDataFrame([(None if v is None else bytearray(v),) for v, _ in cases], "value binary")
    got = [r["reason"] for r in with_bad_reason(df).collect()]
    assert got == [w for _, w in cases]
