"""Whitened embeddings against a plain eigenvalue solver, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from perilmart.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x string").repartition(3)


def check(spark, vectors, components=16):
    found = whitening.whitened(frame(spark, vectors), components=components).collect()
    good = {i: np.floor(np.float32(v).astype(float) * 64).astype(int) + 1_000_000 for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.unique(np.array(list(good.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    values, columns = values[::-1], columns[:, ::-1]
    k = min(components, int((values > 1e-9 * values.sum()).sum()))
    assert len(found) == k * len(good) and {r.vec_id for r in found} == (set(good) if k else set())
    signs = {}
    for r in sorted(found, key=lambda r: -abs(r.whitened)):
        x, c = good[r.vec_id], r.component - 1
        expected = (x - sums / n) @ columns[:, c] / np.sqrt(values[c])
        sign = signs.setdefault(c, 1 if r.whitened * expected >= 0 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-7)
        assert r.n == n and r.deviation == sum(int(v) ** 2 for v in n * x - sums)
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    return k


def test_components_equal_a_plain_solver(spark):
    rng = np.random.default_rng(1)
    flat = rng.normal(size=(400, 60)).tolist()  # Eigenvalues close to each other.
    steep = (rng.normal(size=(300, 70)) * np.geomspace(30, 0.05, 70)).tolist()
    odd = [None, [], [1.0] * 59 + [None], [math.nan] * 60, [math.inf] + [0.0] * 59]
    assert check(spark, flat + odd + flat[:1] * 300) == 16
    assert check(spark, steep) == 16


def test_few_dimensions_and_vectors(spark):
    assert check(spark, [[0.0, 1.0, 3.0], [1.0, 1.0, 0.5], [1.0, 1.0, 0.5], [4.0, 1.0, -2.0], [1.0, 1.0, 9.0]]) == 2
    assert check(spark, [[1.0, 2.0]] * 3) == 0
    assert whitening.whitened(frame(spark, [])).count() == whitening.whitened(frame(spark, [None, []])).count() == 0
