"""Chart levels and price pages: bounded reads that lose nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import compare, duckdb_rows
from tests.fixtures import CORE_TICKS, envelope_df
from tickstream.plans.chart_levels import CHART_LEVELS_SQL, chart_range, chart_zoom_levels, write_levels
from tickstream.plans.price_pages import PRICE_PAGES_SQL, next_page, price_history_pages
from tickstream.streaming.price_store import price_view, store_batch

DAY_MS = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(chart_zoom_levels, CHART_LEVELS_SQL), (price_history_pages, PRICE_PAGES_SQL)])
def test_equals_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    found = job(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, sql)
    compare([tuple(r) for r in found.collect()], found.columns, expected, columns)


def test_any_range_is_bounded_and_keeps_its_extremes(spark, scratch):
    start = 1_704_067_200_000  # 2024-01-01
    price = lambda i: float((i * 7919) % 1009)
    rows = [("a", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), price(i)) for i in range(0, 40 * 1440, 7)]
    write_levels(spark.createDataFrame(rows, "key string, timestamp timestamp, price double"), scratch)
    for lo, hi, most, level in [
        (0, 3_600_000, 60, 60), (0, 3_600_000, 59, 7200), (0, DAY_MS, 100, 7200), (0, 40 * DAY_MS, 40, 86400),
        (0, 40 * DAY_MS, 7, None), (721 * 60_000 + 5, 721 * 60_000 + 6, 1, 60), (0, 40 * DAY_MS, 1, None),
    ]:
        found = chart_range(spark, scratch, start + lo, start + hi, most)
        got = found.collect()
        assert 0 < len(got) <= most and (level is None or {r.level_seconds for r in got} == {level})
        inside = [p for _, t, p in rows if lo <= (t - dt.datetime(2024, 1, 1)).total_seconds() * 1000 < hi]
        if hi - lo >= DAY_MS:
            assert (max(r.high_price for r in got), min(r.low_price for r in got)) == (max(inside), min(inside))
            assert sum(r.n_points for r in got) == len(inside)


def test_pages_go_on_from_the_last_row(spark, scratch):
    ticks = [(i, k, str(i), t) for i, (k, t) in enumerate((k, t) for t in ("2024-02-01 00:00:00", "2024-02-01 00:00:01", "2024-01-30 12:00:00") for k in ("b", "a", None))]
    store_batch(spark, envelope_df(spark, ticks + [(100 + o, k, v, t) for o, k, v, t in CORE_TICKS]), scratch)
    whole = [tuple(r) for r in price_view(spark, scratch).orderBy(F.desc("timestamp"), "key").select("key", "timestamp", "price").collect()]
    for size in (1, 4, 1000):
        pages, after = [], None
        while page := next_page(spark, scratch, after, size):
            pages.append([tuple(r) for r in page])
            after = page[-1].timestamp, page[-1].key
        assert [row for page in pages for row in page] == whole and {len(p) for p in pages[:-1]} <= {size}

    first = next_page(spark, scratch, None, 3)
    store_batch(spark, envelope_df(spark, [(200, "c", "1", "2024-03-01 00:00:00")]), scratch)
    second = next_page(spark, scratch, (first[-1].timestamp, first[-1].key), 3)
    assert [tuple(r) for r in second] == whole[3:6]
