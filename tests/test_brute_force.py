"""Jobs without reference SQL, checked against plain-Python brute force versions."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import compare, duckdb_rows
from tests.html_model import brute_price_text
from tickstream.plans import daily_table, log_reports, streams, volatility


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(data_root, request):
    return os.path.join(data_root, request.param)


def _utc(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def test_decode_envelope_replaces_bad_bytes(spark, sf):
    raw = pq.read_table(os.path.join(sf, "tick_log.parquet")).to_pylist()

    def dec(b):
        return None if b is None else b.decode("utf-8", errors="replace")

    want = sorted((r["topic"], r["partition"], r["offset"], dec(r["key"]) or "\0", dec(r["value"]) or "\0") for r in raw)
    got = sorted(
        (r["topic"], r["partition"], r["offset"], r["key"] or "\0", r["value"] or "\0")
        for r in log_reports.decode_envelope(spark, sf).collect()
    )
    assert got == want


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(?i:nan|inf|infinity)", t):
        return None
    v = float(t)
    if math.isnan(v) or math.isinf(v):
        return v
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _page_ticks(sf):
    pages = pq.read_table(os.path.join(sf, "quote_pages.parquet")).to_pylist()
    out = []
    for p in pages:
        text = brute_price_text(p["html"])
        if text:
            symbol = re.sub(r"[?#].*$", "", p["url"]).rsplit("/", 1)[-1]
            out.append((symbol, _utc(p["fetched_at"]), p["page_id"], _parse(text), text))
    return out


def test_late_tick_report_matches_brute_force(spark, sf):
    raw = pq.read_table(os.path.join(sf, "tick_log.parquet")).to_pylist()
    recs = {}
    for r in raw:
        if r["topic"] == "spot-quotes":
            recs[(r["topic"], r["partition"], r["offset"])] = _utc(r["timestamp"])
    want = set()
    seen = {}
    for (topic, part, off), t in sorted(recs.items()):
        prior = seen.get((topic, part))
        if prior is not None:
            hour_end = t.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            if hour_end <= prior - dt.timedelta(minutes=5):
                want.add((topic, part, off))
        seen[(topic, part)] = t if prior is None else max(prior, t)
    got = {(r["topic"], r["partition"], r["offset"]) for r in log_reports.late_tick_report(spark, sf).collect()}
    assert got == want


def test_json_exports_carry_the_stored_values(spark, sf):
    snap = {r["key"]: r for r in daily_table.serve_stats_snapshot(spark, sf).collect()}
    for r in daily_table.stats_snapshot_json(spark, sf).collect():
        doc = json.loads(r["json"])
        s = snap[r["key"]]
        assert set(doc) == {"key", "win_date_start", "win_date_end", "start_value", "latest_value",
                            "calculation_time", "difference_rate", "variation_rate"}
        assert doc["win_date_start"] == s["win_date_start"].strftime("%Y-%m-%d %H:%M:%S")
        assert doc["calculation_time"] == s["calculation_time"].strftime("%a, %d %b %Y %H:%M:%S GMT")
        assert doc["start_value"] == s["start_value"] and doc["variation_rate"] == s["variation_rate"]
    hist = daily_table.serve_stats_history(spark, sf).collect()
    docs = daily_table.stats_history_json(spark, sf).collect()
    assert [(h["key"], h["win_date_start"]) for h in hist] == [(d["key"], d["win_date_start"]) for d in docs]
    for h, d in zip(hist, docs):
        doc = json.loads(d["json"])
        assert doc["latest_value"] == h["latest_value"] and doc["difference_rate"] == h["difference_rate"]
        assert "calculation_time" not in doc


VALUE_COLUMNS = ["key", "win_date_start", "win_date_end", "start_value", "latest_value", "difference_rate",
                 "variation_rate"]


def test_volatility_stream_backlog_matches_batch_sql(spark, sf):
    df = streams.stream_hourly_volatility(spark, sf)
    cols, want = duckdb_rows(sf, volatility.HOURLY_VOLATILITY_SQL)
    compare([tuple(r) for r in df.collect()], df.columns, want, cols, rel=1e-6)
