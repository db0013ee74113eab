"""Property checks: price parsing against a plain-Python model, order independence and
replays of the statistics."""

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.fixtures import envelope_df
from tickstream.functions import parse_number, round_price
from tickstream.operators.change_stats import daily_change_stats
from tickstream.operators.records import quote_ticks

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(?i:nan|inf|infinity)")
ALPHABET = "0123456789+-.eE ,$\t\xa0NaIfinty_d"


def model_price(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    if math.isnan(v) or math.isinf(v):
        return v
    return float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_parse_matches_model_on_random_text(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(3000):
        n = rng.randint(0, 12)
        texts.append("".join(rng.choice(ALPHABET) for _ in range(n)))
    # Well-formed numbers too, so that rounding is exercised.
    for _ in range(2000):
        whole = rng.randint(0, 10 ** rng.randint(0, 7))
        frac = rng.randint(0, 10 ** 4)
        texts.append(f"{rng.choice(['', '-', '+'])}{whole}.{frac:0{rng.randint(1, 4)}d}"[: 20])
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [r[0] for r in df.select(round_price(parse_number("value"))).collect()]
    bad = [(t, g, model_price(t)) for t, g in zip(texts, got) if not _same(g, model_price(t))]
    assert not bad, bad[:10]


TICK = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["1", "2.5", "3.333", "N/A", "", "0", "NaN"]),
    st.integers(min_value=0, max_value=3 * 86400 - 1),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(TICK, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_statistics_ignore_order_partitioning_and_replays(spark, ticks, rnd):
    rows = []
    for i, (key, value, sec) in enumerate(ticks):
        h, rem = divmod(sec, 3600)
        day, hour = divmod(h, 24)
        rows.append((i, key, value, f"2024-01-{day + 1:02d} {hour:02d}:{rem // 60:02d}:{rem % 60:02d}"))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    replayed = shuffled + shuffled[: len(shuffled) // 2]

    def stats(r, parts):
        df = envelope_df(spark, r).repartition(parts)
        out = daily_change_stats(quote_ticks(df, distinct=False)).collect()
        return sorted((x["key"] or "", x["win_date_start"], repr(x["start_value"]), repr(x["latest_value"])) for x in out)

    base = stats(rows, 1)
    assert stats(shuffled, 3) == base
    assert stats(replayed, 5) == base


# Markup fragments, made up for the test: decoy classes, nesting, entities, odd case.
FRAGMENTS = [
    '<div class="row">x</div>',
    '<span class="instrument-price-old">1</span>',
    '<span class="label instrument-price">{p}</span>',
    '<SPAN CLASS="instrument-price">{p}</SPAN>',
    '<div class="big instrument-price up"> <b>{p}</b> </div>',
    '<span class="instrument-price"><span>{p}</span>&nbsp;</span>',
    '<p>&amp; text</p>',
    '<br>',
]
