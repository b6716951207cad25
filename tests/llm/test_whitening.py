"""Whitening against plain numpy. All vectors here are made up for the tests."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm import whitening

VECTORS = "vec_id long, embedding array<double>, whitened string"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(-(2**62), 2**62) | st.integers(-9, 9), min_size=3, max_size=3), min_size=1, max_size=70))
def test_sums_of_products_are_exact(rows):
    sums, cross = whitening.products(np.array(rows, np.int64))
    assert list(sums) == [sum(r[i] for r in rows) for i in range(3)]
    assert all(cross[i, j] == sum(r[i] * r[j] for r in rows) for i in range(3) for j in range(i, 3))


def test_whitening_equals_plain_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6))).tolist()
    rows = [(k, v, "x") for k, v in enumerate(vectors)] + [(1000 + k, vectors[0], None) for k in range(300)]
    odd = [None, [None] * 6, [1.0, math.nan] + [0.0] * 4, [math.inf] + [0.0] * 5]
    df = spark.createDataFrame(rows + [(2000 + k, v, None) for k, v in enumerate(odd)], VECTORS).repartition(5)
    model = whitening.fit_whitening(df)
    got = {r.vec_id: r.whitened for r in whitening.whiten(df, model).collect()}
    assert set(got) == {r[0] for r in rows}

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.n == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    for k, v in enumerate(x.tolist()):
        assert int(got[k].deviation) == sum((n * a - int(s)) ** 2 for a, s in zip(v, sums))
    own = np.array([got[k]["values"] for k in range(500)])
    plain = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(own), np.abs(plain), atol=1e-7)


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 2.0], None)], [(1, [], None), (2, [1.0], None)], [(1, [1e300, 1.0], None), (2, [-1e300, 2.0], None)]])
def test_small_and_extreme_tables(spark, rows):
    df = spark.createDataFrame(rows, VECTORS)
    model = whitening.fit_whitening(df)
    got = whitening.whiten(df, model).collect()
    assert len(got) == len(rows) and model.n == len(rows)
    assert all(len(r.whitened["values"]) == len(model.eigenvalues) for r in got)
    assert len(model.eigenvalues) == (1 if len(rows) > 1 else 0)
