"""Rank-one updates and whitened vectors, against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from velotrail.llm import whitening


def test_rank_one_updates_follow_the_matrix_through_ties_and_zero_weights():
    draw = np.random.default_rng(1)
    values, vectors, whole = np.zeros(6), np.eye(6), np.zeros((6, 6))
    steps = [np.zeros(6), np.eye(6)[2], np.eye(6)[2], np.eye(6)[4] * np.sqrt(2), *draw.standard_normal((40, 6)) * 10.0 ** draw.integers(-6, 4, (40, 1))]
    for added in steps:
        whole = whole + np.outer(added, added)
        values, vectors = whitening.rank_one_update(values, vectors, added)
        assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-9)
        assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-7 * max(1e-9, np.abs(whole).max()))


def vectors_frame(spark, x):
    rows = [(i if i else None, [int(c) for c in row], "clash") for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "vec_id bigint, x array<bigint>, component string").repartition(5)


def test_whitened_vectors_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    x = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12)) * 300).astype(np.int64) + 100_000
    x[:100] = x[0]  # a third of all rows are the same
    got = whitening.whiten(vectors_frame(spark, x), 4).toPandas()
    assert len(got) == 1200 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-9
    off = x - x.mean(0)
    values, vectors = np.linalg.eigh(off.T @ off / 300)
    exact = (((300 * x - x.sum(0)).astype(object)) ** 2).sum(1)
    got["vec_id"] = got["vec_id"].fillna(0).astype(int)
    assert (got["deviation"] == [exact[i] for i in got["vec_id"]]).all()
    for k in range(4):
        part = got[got["component"] == k + 1].set_index("vec_id").sort_index()
        want = off @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(want @ part["whitened"])
        assert np.allclose(part["whitened"], sign * want, atol=1e-8)
        assert part["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9)


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whiten(vectors_frame(spark, np.zeros((0, 3), int))).count() == 0
    assert whitening.whiten(vectors_frame(spark, np.full((5, 3), 7))).count() == 0
    assert whitening.whiten(vectors_frame(spark, np.array([[1, 5], [3, 5]]))).count() == 2  # one direction varies
