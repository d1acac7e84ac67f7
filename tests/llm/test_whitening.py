"""Whitened embeddings against numpy's eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from costlayer.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, n int"


@pytest.mark.parametrize("spread", [(9.0, 5.0, 3.0, 2.0, 1.0, 0.5), (4.0, 4.0, 4.0, 1.0, 1.0, 1.0), (1.0, 1 - 1e-9, 0.5, 1e-3, 0.0, 0.0), (1e9, 1e3, 1.0, 0.1, 0.1, 0.0)])
def test_eigenvectors_and_their_numbers(spread):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(6, 6)))
    matrix = (turn * spread) @ turn.T
    values, vectors = whitening.leading((matrix + matrix.T) / 2)
    assert len(values) == 4
    assert np.allclose(values, spread[:4], atol=1e-13 * spread[0], rtol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-13)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-13 * 6 * spread[0]
    assert [whitening.count_above(matrix, s) for s in (-1.0, spread[0] * 2)] == [6, 0]


def test_matches_numpy_on_odd_vectors(spark):
    rng = np.random.default_rng(7)
    scales = np.array([3.0, 2.0, 1.5, 1.0, 0.5, 0.1, 0.0])
    data = (rng.normal(size=(300, 7)) * scales + [0, 1000, 0, -5, 0, 0, 2]).astype(np.float32)
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(data)]
    odd = [(900, None), (901, [1.0] * 6 + [None]), (902, [float("nan")] * 7), (903, [float("inf")] * 7), (904, [1.0, 2.0]), (905, [])]
    df = spark.createDataFrame([(*r, "x", 0) for r in [*rows, *rows[:40], (None, rows[5][1]), *odd]], SCHEMA).repartition(4)
    found = whitening.whitened(df).collect()
    x = np.floor(256 * data.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(found) == 4 * (len(rows) + 41)
    for r in found:
        i, k = 5 if r.vec_id is None else r.vec_id, 7 - r.component
        want = (x[i] - total / n) @ vectors[:, k] / np.sqrt(values[k])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], total)))
        assert abs(r.explained - values[k] / values.sum()) < 1e-10 and r.identity_error < 1e-9
    assert len({(r.component, r.whitened) for r in found if r.vec_id in (5, None)}) == 4


def test_tables_without_spread(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [float("nan")])]):
        assert whitening.whitened(spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)).count() == 0
    one = whitening.whitened(spark.createDataFrame([(1, [1.0, 0.0], "x", 0), (2, [2.0, 0.0], "x", 0)], SCHEMA)).collect()
    assert sorted((r.component, round(abs(r.whitened), 12)) for r in one) == [(1, 1.0), (1, 1.0)]
