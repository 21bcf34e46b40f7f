import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import whitening


def symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "values",
    [[5.0], [3.0, 1.0], [9, 4, 4, 4, 1, 0.5], [1.0] * 8, list(np.geomspace(1e6, 1e-3, 40)), [7, 7 - 1e-9, 7 - 2e-9, 2, 0, 0, 0]],
)
def test_components_equal_a_full_decomposition(values):
    matrix = symmetric(values)
    found, axes = whitening.principal_components(matrix, 5)
    want = np.sort(values)[::-1][:5]
    want = want[want > 1e-9 * want[0]]
    assert np.allclose(found, want, rtol=1e-9, atol=1e-13 * want[0])
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * want[0])


def test_diagonal_and_empty_covariances():
    found, axes = whitening.principal_components(np.diag([1.0, 3.0, 2.0, 3.0]), 3)
    assert np.allclose(found, [3, 3, 2]) and np.allclose(axes.T @ axes, np.eye(3))
    assert len(whitening.principal_components(np.zeros((4, 4)), 3)[0]) == 0


def test_sturm_count():
    diagonal, beside, _ = whitening.tridiagonal(symmetric([1, 2, 3, 4, 5]))
    assert whitening.count_below(diagonal, beside, np.array([0.5, 1.5, 4.5, 9])).tolist() == [0, 1, 4, 5]


def whiten(frame, components=3):
    return whitening.whiten(frame, "vec_id", whitening.fixed_point("embedding", 64, 1_000_000), components)


def test_whitened_vectors_follow_their_definition(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 5)).astype(np.float32) * [3, 2, 1, 0.5, 0.1]
    odd = [None, [1.0, None, 2.0, 3.0, 4.0], [1.0, math.nan, 2.0, 3.0, 4.0], [1.0, math.inf, 2.0, 3.0, 4.0], [1e30, 1.0, 2.0, 3.0, 4.0], [], [1.0, 2.0]]
    copies = [base[0].tolist()] * 40
    rows = [(i, v) for i, v in enumerate([*base.tolist(), *copies, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("n", F.lit("x")).repartition(7)
    got = whiten(frame).collect()
    assert {r.vec_id for r in got} == set(range(100)) and len(got) == 300
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in [*base.tolist(), *copies]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for place in (1, 2, 3):
        rows = sorted((r for r in got if r.component == place), key=lambda r: r.vec_id)
        want = (n * x - sums) / n @ axes[:, -place] / math.sqrt(values[-place])
        found = np.array([r.whitened for r in rows])
        assert np.allclose(found, want * np.sign(want[0] * found[0]), atol=1e-9)
        assert np.allclose([r.explained for r in rows], values[-place] / values.sum())
    assert all(r.n == n and r.identity_error < 1e-10 for r in got)
    assert {r.vec_id: r.deviation for r in got} == {i: sum(int(n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []
    two = whiten(spark.createDataFrame([(None, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted(r.whitened for r in two) == pytest.approx([-1, 1]) and {r.component for r in two} == {1}
