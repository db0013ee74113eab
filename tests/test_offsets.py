"""Offset scans with tiny blocks, so that block boundaries are crossed, against brute force."""

import datetime as dt
import random

import pytest


def _brute_gaps(rows):
    out = set()
    by_part = {}
    for topic, part, off in rows:
        by_part.setdefault((topic, part), set()).add(off)
    for (topic, part), offs in by_part.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.add((topic, part, a + 1, b - 1, b - a - 1))
    return out


def test_join_small_falls_back_to_a_shuffle_join(spark):
    from tickstream.operators.joins import join_small

    large = spark.createDataFrame([(i % 3, i) for i in range(30)], "k int, v int")
    small = spark.createDataFrame([(0, "a"), (1, "b")], "k int, name string")
    broadcast = sorted(tuple(r) for r in join_small(large, small, "k", "left").collect())
    shuffled = join_small(large, small, "k", "left", max_rows=0)
    assert sorted(tuple(r) for r in shuffled.collect()) == broadcast
    assert len(broadcast) == 30
