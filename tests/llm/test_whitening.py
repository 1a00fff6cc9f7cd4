"""Whitening against exact integers, known eigenvectors and numpy on built vectors."""

import math

import numpy as np
import pytest

from claimforge.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, label int"


def orthogonal(size, rng):
    q = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (3 * np.eye(size) - q.T @ q) / 2
    return q


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], np.geomspace(1, 1e-8, 40), [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5 - 1e-12],
                                    [2, 1, 1, 1, 0, 0], [0, 0, 0]])
def test_eigenvectors_to_double_precision(values):
    values, rng = np.array(values, float), np.random.default_rng(3)
    q = orthogonal(len(values), rng)
    a = (q * values) @ q.T
    found, x = whitening.eigen(a)
    assert np.abs(found - values).max() < 1e-15 and np.abs(x.T @ x - np.eye(len(values))).max() < 1e-15
    assert np.abs(a @ x - x * found).max() < 1e-15
    if np.diff(values).max() < 0:  # each vector is fixed but for its sign
        gap = -np.diff(values).max()
        assert np.abs(np.abs(q.T @ x) - np.eye(len(values))).max() < max(1e-15, 1e-18 / gap if a.dtype.itemsize > 8 else 1e-16 / gap)


def test_components_of_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype("f4")
    vectors[:, 4] = 0.25  # no variance
    rows = [*vectors.tolist(), vectors[0].tolist()]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 1.0, 1.0, 1.0, 1.0], [1.0] * 4, [1e30] * 5]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate([*rows, *odd])], SCHEMA).repartition(4)
    out = whitening.components_table(df).collect()
    kept = np.array(rows)
    x = np.floor(64 * kept).astype(int) + 1_000_000
    n, covariance = len(x), np.cov(x.T, bias=True)
    assert len(out) == n * 4 and {r["vec_id"] for r in out} == set(range(n))
    white = np.zeros((n, 4))
    for r in out:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum(int(d) ** 2 for d in n * x[r["vec_id"]] - x.sum(axis=0))
        assert r["identity_error"] < 1e-9
    values, directions = np.linalg.eigh(covariance)
    projected = (x - x.mean(axis=0)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.abs(np.abs(white) - np.abs(projected)).max() < 1e-8
    shares = {r["component"]: r["explained"] for r in out}
    assert [shares[k + 1] for k in range(4)] == pytest.approx((values[:0:-1] / np.trace(covariance)).tolist())


def test_vectors_without_components(spark):
    for rows in [], [(1, [1.0, 2.0], "", 0)], [(i, [1.0, 2.0], "", 0) for i in range(5)], [(1, None, "", 0), (2, [], "", 0)]:
        assert whitening.components_table(spark.createDataFrame(rows, SCHEMA)).count() == 0
    model = whitening.fit(spark.createDataFrame([(i, [float(i), 2.0], "", 0) for i in range(5)], SCHEMA))
    left = whitening.whiten(spark.createDataFrame([(9, [2.0, 2.0], "", 0)], SCHEMA), model).collect()
    assert [(r["vec_id"], r["label"], r["deviation"], r["whitened"]) for r in left] == [(9, 0, 0, [0.0])]
