"""Whitening against a dense eigensolver, on made-up vectors."""

import numpy as np
import pytest

from skyloom.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(rows, components):
    """Whitened coordinates by the plain formulas, one process, all vectors at once."""
    kept = [(i, [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v]) for i, v in rows]
    fit = np.array(sorted({tuple(x) for _, x in kept}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((n * fit - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return {i: (n, sum(int(d) ** 2 for d in n * np.array(x, dtype=object) - sums), ((n * np.array(x, dtype=object) - sums) / n).astype(float) @ vectors / np.sqrt(values)) for i, x in kept}, values / np.trace(centred.T @ centred / n)


def test_rows_match_a_dense_solver(spark):
    rng = np.random.default_rng(5)
    good = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 20)) * np.linspace(3, 0.5, 20) + 7)]
    good += [(1000 + i, good[0][1]) for i in range(200)]  # one very common vector
    bad = [(-1, None), (-2, []), (-3, [1.0] * 19 + [None]), (-4, [float("nan")] * 20), (-5, [float("inf")] + [0.0] * 19), (-6, [3e38] * 20), (-7, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*good, *bad, good[3]]], SCHEMA)
    found = whiten(table, 16).collect()
    want, explained = expected(good, 16)
    assert len(found) == 16 * (len(good) + 1)
    signs = {}
    for r in sorted(found, key=lambda r: -abs(want[r.vec_id][2][r.component - 1])):
        n, deviation, w = want[r.vec_id]
        sign = signs.setdefault(r.component, np.sign(r.whitened * w[r.component - 1]))
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened == pytest.approx(sign * w[r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0, 0.0], ""), (2, [1.0, 1.0, 0.0], ""), (3, [2.0, 1.0, 0.0], "")], SCHEMA)
    rows = whiten(table).collect()
    assert [(r.component, r.n, round(r.explained, 12)) for r in rows] == [(1, 3, 1.0)] * 3
    assert sorted(abs(r.whitened) for r in rows) == pytest.approx([0, 1.5**0.5, 1.5**0.5])
    assert whiten(table.limit(1)).collect() == [] and whiten(table.limit(0)).collect() == []


@pytest.mark.parametrize("values", [np.ones(12), np.repeat([5.0, 5.0 - 1e-9, 2.0], 5), np.geomspace(1e6, 1e-3, 30), np.r_[np.full(4, 3.0), np.zeros(8)]])
def test_equal_and_close_eigenvalues_have_orthogonal_vectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    for matrix in (turn * values @ turn.T, np.diag(values)):
        found, vectors = principal_components(matrix, 16)
        count = min(16, np.count_nonzero(values))
        np.testing.assert_allclose(found, np.sort(values)[::-1][:count], atol=1e-12 * values.max())
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * values.max())
