"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from tripstack.llm import queries
from tripstack.llm.whitening import count_below, leading_eigenpairs, tridiagonal, whitened_vectors


def matrices():
    rng = np.random.default_rng(4)
    orthogonal = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    yield np.cov(rng.standard_normal((5, 40)))
    yield np.cov(rng.standard_normal((64, 900)))
    yield orthogonal @ np.diag([5, 5, 5, 3, 3, *[1e-9] * 25]) @ orthogonal.T
    yield orthogonal @ np.diag([1e6, 1 + 1e-9, 1, 1 - 1e-9, *np.linspace(0, 0.9, 26)]) @ orthogonal.T
    yield np.eye(6)
    yield np.diag([3.0, 0, 0, 0])
    yield np.array([[2.0]])


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_eigenpairs(matrix):
    want = np.sort(np.linalg.eigvalsh(matrix))[::-1][:4]
    values, vectors = leading_eigenpairs(matrix, 4)
    scale = np.abs(matrix).sum(axis=1).max()
    assert np.allclose(values, want, rtol=0, atol=1e-13 * scale)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)


def test_pivots_count_the_eigenvalues_below_a_shift():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((20, 20))
    a += a.T
    values = np.linalg.eigvalsh(a)
    for shift in [*rng.uniform(-12, 12, 50), values[3] - 1e-9, values[3] + 1e-9]:
        assert count_below(tridiagonal(a), shift) == (values < shift).sum()


def plain(vectors):
    """``{id: (deviation, whitened up to sign)}`` and the explained shares."""
    grid = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    fit = np.unique(np.array(list(grid.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, parts = values[::-1], parts[:, ::-1]
    out = {i: (sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total)), (x - total / n) @ parts[:, :4] / np.sqrt(values[:4])) for i, x in grid.items()}
    return n, out, values[:4] / values.sum()


def compare(rows, vectors):
    n, want, shares = plain(vectors)
    got = {}
    for r in rows:
        got.setdefault(r.vec_id, {})[r.component] = r
    assert got.keys() == want.keys() and len(rows) == 4 * len(got)
    signs = {}
    for i, (deviation, whitened) in want.items():
        assert [*sorted(got[i])] == [1, 2, 3, 4]
        for k, r in got[i].items():
            assert (r.n, r.deviation) == (n, deviation)
            assert r.explained == pytest.approx(shares[k - 1], rel=1e-9) and r.identity_error < 1e-9
            if abs(r.whitened) > 1e-3:
                sign = signs.setdefault(k, np.sign(r.whitened * whitened[k - 1]))
                assert r.whitened == pytest.approx(sign * whitened[k - 1], rel=1e-6)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(rng.standard_normal((80, 6)) * [9, 7, 5, 3, 1, 0.1])]
    rows += [(100 + i, v) for i, (_, v) in enumerate(rows[:50])] + [(150 + i, rows[0][1]) for i in range(200)]
    rows += [(900, None), (901, []), (902, [1.0, None] + [0.0] * 4), (903, [float("nan")] * 6), (904, [float("-inf")] + [0.0] * 5)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, x string, id int")
    compare(whitened_vectors(df).collect(), rows)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema)).collect() == []
    assert whitened_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)]
    got = whitened_vectors(spark.createDataFrame(line, schema)).collect()
    assert [(r.vec_id, r.component, round(r.explained, 9)) for r in sorted(got)] == [(i, 1, 1.0) for i in range(5)]


def test_ids_beyond_double_precision_and_missing_ones(spark):
    rows = [(2**60 + 1, [1.0, 0.0]), (None, [0.0, 3.0]), (7, [5.0, 1.0])]
    got = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).collect()
    assert {r.vec_id for r in got} == {2**60 + 1, None, 7}


def test_job_whitens_every_embedding(spark, data_root):
    data = str(data_root / "odd")
    vectors = [tuple(r) for r in queries.table(spark, data, "embeddings").select("vec_id", "embedding").collect()]
    compare(queries.whitened_embeddings(spark, data).collect(), vectors)
