"""Volatility from figures that combine: counts, means and squared deviations of prices.

Figures of disjoint ticks add up to those of all of them, so a window can be extended by later
ticks, or built from shorter windows, without reading a tick again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = ("window_start", "window_end")


def price_moments(ticks: DataFrame, duration: str = "1 hour", keys: Sequence[str] = ("key",)) -> DataFrame:
    """Per window: the number of prices and of finite ones, and of these the mean, the sum of
    squared deviations from it, and the lowest and highest."""
    price = F.col("raw_price")
    finite = F.when(F.abs(price) < float("inf"), price)
    found = ticks.groupBy(*keys, F.window("event_time", duration).alias("w")).agg(
        F.count(price).alias("n_prices"), F.count(finite).alias("n_finite"), F.avg(finite).alias("mean"),
        (F.var_pop(finite) * F.count(finite)).alias("squares"), F.min(finite).alias("low"), F.max(finite).alias("high"),
    )
    figures = ["n_prices", "n_finite", "mean", "squares", "low", "high"]
    return found.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *figures)


def _combined(a: Column, b: Column) -> Column:
    n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
    mean = a["mean"] + apart * (b["n"] / n)
    squares = a["squares"] + b["squares"] + apart * apart * a["n"] * (b["n"] / n)
    return F.struct(n.alias("n"), mean.alias("mean"), squares.alias("squares"))


def merged_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per `keys` (window included) from the figures of several parts or shorter windows.

    The parts of a group are few: one for each batch that touched it since the last compaction.
    """
    one = F.struct(F.col("n_finite").cast("double").alias("n"), "mean", "squares")
    nothing = F.struct(*(F.lit(0.0).alias(name) for name in ("n", "mean", "squares")))
    found = parts.groupBy(*keys).agg(
        F.sum("n_prices").alias("n_prices"), F.sum("n_finite").alias("n_finite"),
        F.array_sort(F.collect_list(F.when(F.col("n_finite") > 0, one))).alias("parts"),
        F.min("low").alias("low"), F.max("high").alias("high"),
    )
    total = F.aggregate("parts", nothing, _combined)
    return found.withColumn("total", total).select(
        *keys, "n_prices", "n_finite", F.when(F.col("n_finite") > 0, F.col("total.mean")).alias("mean"),
        F.when(F.col("n_finite") > 0, F.col("total.squares")).alias("squares"), "low", "high",
    )


def longer_windows(moments: DataFrame, duration: str, start_time: str = "0 seconds") -> DataFrame:
    """Figures per key of longer windows from those of shorter ones that divide them.

    These are the windows of F.window.  That also filters by the window's start, down to the scan,
    and the shorter windows would then be read and merged anew for every length.
    """
    width, offset = (F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {text}")) for text in (duration, start_time))
    micros = F.unix_micros("window_start")
    start = micros - F.pmod(micros - offset, width)
    moved = moments.withColumns({"window_start": F.timestamp_micros(start), "window_end": F.timestamp_micros(start + width)})
    return merged_moments(moved, ["key", *WINDOW])


def deviation() -> Column:
    """Sample standard deviation (n - 1): NULL below two prices, NaN if one is not finite, and
    exactly 0 if all are equal."""
    return (
        F.when(F.col("n_prices") < 2, F.lit(None).cast("double"))
        .when(F.col("n_finite") < F.col("n_prices"), F.lit(float("nan")))
        .when(F.col("low") == F.col("high"), F.lit(0.0))
        .otherwise(F.sqrt(F.col("squares") / (F.col("n_prices") - 1)))
    )
