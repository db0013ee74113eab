"""Whitening against numpy, over several blocks of rows and columns."""

import numpy as np

from tickstream.llm import whitening

NAN, INFINITE = float("nan"), float("inf")


def vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    return table.selectExpr("vec_id", "vector", "1 as place", "2 as entries", "3 as index", "4 as part")


def test_equals_numpy_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", 4)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(90, 9)) @ rng.normal(size=(9, 9))
    rows = [(i, row.tolist()) for i, row in enumerate(data)]
    rows += [(3, data[3].tolist()), (None, data[4].tolist()), (100, None), (101, [None] * 9), (102, [NAN] * 9), (103, [INFINITE] * 9)]
    found = whitening.whiten(vectors(spark, rows), components=5, factor=64, shift=1000).collect()

    used = np.array([r[1] for r in rows[:92]], dtype=np.float32).astype(float)
    x = np.floor(used * 64).astype(int) + 1000
    n, from_mean = len(x), len(x) * x - x.sum(0)
    covariance = from_mean.T @ from_mean / n ** 3
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    expected = from_mean / n @ directions / np.sqrt(values)
    assert len(found) == n
    got = np.array([r.whitened for r in found])
    place = [r.vec_id if r.vec_id is not None else 91 for r in found]
    signs = np.sign((got * expected[place]).sum(0))
    assert np.allclose(got * signs, expected[place], atol=1e-9)
    assert [r.deviation for r in found] == (from_mean ** 2).sum(1)[place].tolist()
    assert np.allclose(found[0].explained, values / np.trace(covariance)) and found[0].identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 7), 2.0 * (i % 7), 1.0]) for i in range(40)]
    assert {len(r.whitened) for r in whitening.whiten(vectors(spark, rows)).collect()} == {1}
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_short_huge_and_missing_vectors(spark):
    rows = [(1, [1.0]), (2, [3.4e38, -3.4e38]), (3, []), (4, [0.5, 0.25])]
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert {r.vec_id for r in found} == {1, 2, 3, 4}
    assert whitening.whiten(vectors(spark, [(1, None), (2, [NAN])])).count() == 0
    assert whitening.whiten(vectors(spark, [])).count() == 0
