"""Joins against small, size-checked tables."""

from typing import Sequence, Union

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: Union[str, Sequence[str]],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join `large` with a side that is usually small: broadcast it after counting it.

    `small` must be cheap to count (a per-partition summary, a cursor table).  Above
    `max_rows` the join is an ordinary shuffle join, which adaptive execution may
    still turn into a broadcast once it sees the real sizes.
    """
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
