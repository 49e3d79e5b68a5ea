"""Whitening of embeddings: principal components of equal variance.

Vectors are rounded to whole numbers, and each distinct one counts once, so
copies do not pull the components towards them. The leading eigenvectors of the
covariance matrix come from Chebyshev-filtered subspace iteration. Each pass
multiplies the centred vectors X with a narrow block Q, as X'(XQ), in the tasks
that hold the vectors. A recurrence of such passes forms a polynomial that stays
small on the unwanted eigenvalues and grows on the wanted ones. Then the block is
made orthonormal (QR) and turned to the eigenvectors within it (Rayleigh-Ritz),
until what is left over proves that they are good to rounding.

Only blocks of as many columns as ``3 * components`` reach the driver, added up
in a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.session import written

#: Steps between whole numbers for an entry of 1, and what is added to keep them positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries of this size or more count as not finite.
LARGEST = float(1 << 40)
#: Bytes of vectors that are packed into one value and worked on at once.
_PACKED = 1 << 21
#: Bytes of vectors that one task goes through in each pass.
_TASK = 1 << 23
_LONGEST_FILTER, _MOST_ROUNDS = 12, 60


def whole_vectors(rows: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps; rows whose vector is null, empty or not finite are left out."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    steps = F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return rows.filter((F.size(embedding) > 0) & finite).select(F.col(vec_id).cast("long").alias("vec_id"), steps.alias("x"))


def _matrix(column: pa.ListArray, d: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, d)


def _pack(d: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _matrix(batch.column(0), d), max(1, _PACKED // (8 * d))
            yield pa.RecordBatch.from_arrays([pa.array([x[i : i + rows].tobytes() for i in range(0, len(x), rows)], pa.binary())], ["x"])

    return run


def _summed(fit: DataFrame, d: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all packed vectors: by task, then in a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part(np.frombuffer(x, "int64").reshape(-1, d)) for batch in batches for x in batch.column(0).to_pylist())
        first = next(parts, None)
        if first is not None:
            total = sum(parts, start=first)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], ["total", "kind"])

    sums = fit.mapInArrow(run, "total binary, kind string").rdd.map(lambda r: np.frombuffer(r[0], r[1]))
    return sums.treeReduce(lambda a, b: a + b)


def principal_components(fit: DataFrame, d: int, n: int, sums: np.ndarray, components: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """(eigenvectors as columns, eigenvalues, trace) of the covariance of the packed vectors, by falling eigenvalue.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer.
    """
    centred = lambda x: (n * x - sums) / n
    size = min(d, 3 * components)
    times = lambda q: _summed(fit, d, lambda x: (lambda c: c.T @ (c @ q))(centred(x)).ravel()).reshape(d, q.shape[1]) / n
    trace = float(_summed(fit, d, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, size)))[0]
    before = np.inf
    for _ in range(_MOST_ROUNDS):
        vq = times(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        wanted = values[:components]
        wanted = wanted[wanted > 1e-12 * max(trace, 1e-300)]
        k = len(wanted)
        rest = np.linalg.norm(vq[:, :k] - q[:, :k] * wanted, axis=0).max(initial=0)
        # The error in a vector is what is left over, divided by the distance to the next eigenvalue.
        if size == d or rest <= 1e-14 * values[0] or (rest <= 1e-11 * values[0] and rest > before / 4):
            return q[:, :k], wanted, trace
        before, bound = rest, max(values[-1], 1e-12 * values[0])
        growth = lambda value: (lambda t: t + np.sqrt(max(t * t - 1, 0)))(max(2 * value / bound - 1, 1))
        # No longer than the smallest wanted part survives beside the largest in rounding.
        spread = np.log(max(growth(values[0]) / growth(values[max(k, 1) - 1]), 1 + 1e-9))
        degree = int(np.clip(np.log(1e8) / spread, 1, _LONGEST_FILTER))
        older, newer = q, 2 / bound * vq - q
        for _ in range(degree - 1):
            older, newer = newer, 2 * (2 / bound * times(newer) - newer) - older
        q = np.linalg.qr(newer / np.linalg.norm(newer, axis=0))[0]
    raise RuntimeError(f"components not certain after {_MOST_ROUNDS} rounds: {rest / values[0]:.1e} left over")


def _whiten(d: int, n: int, sums: np.ndarray, project: np.ndarray, explained: np.ndarray):
    k = project.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rows = max(1, _PACKED // (8 * d))
            for at in range(0, whole.num_rows, rows):
                batch = whole.slice(at, rows)
                away = n * _matrix(batch.column(1), d) - sums
                if float(np.abs(away).max(initial=0)) ** 2 * d < 2**63:
                    deviation = np.square(away).sum(axis=1).tolist()
                else:
                    exact = (sum(v * v for v in row) for row in away.tolist())
                    deviation = [v if v < 2**63 else None for v in exact]
                columns = [
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), k), pa.int64()),
                    pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), batch.num_rows)),
                    pa.array([v for v in deviation for _ in range(k)], pa.int64()),
                    pa.array((away / n @ project).ravel()),
                    pa.array(np.tile(explained, batch.num_rows)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    return run


def whitened(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 16) -> DataFrame:
    """One row for each vector and component, numbered from 1 by falling variance.

    ``n`` is the number of distinct vectors; ``deviation`` the exact squared
    distance of ``n`` times the vector from the sum of all, null beyond 64 bits;
    ``whitened`` the projection, of variance 1 over the distinct vectors;
    ``explained`` the component's share of all variance; ``identity_error`` how far
    the covariance of the projections is from the identity at most.

    Rows whose vector is null, empty, not finite, or not as long as most others
    have no result. Components without variance are left out: a table of equal
    vectors has none. An empty table gives an empty result.
    """
    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    steps = whole_vectors(rows, vec_id, embedding)
    lengths = steps.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = lengths["d"] if lengths else 1
    steps = steps.filter(F.size("x") == d)
    fit = written(steps.select("x").distinct().mapInArrow(_pack(d), "x binary"), "distinct-vectors")
    size = fit.agg(F.sum(F.length("x"))).first()[0] or 0
    fit = fit.coalesce(1 + size // _TASK)
    error = 0.0
    if lengths:
        n, *sums = (int(v) for v in _summed(fit, d, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])))
        sums = np.array(sums)
        vectors, values, trace = principal_components(fit, d, n, sums, components)
        project = vectors / np.sqrt(values)
        k = len(values)
        if k:
            covariance = _summed(fit, d, lambda x: (lambda w: w.T @ w)((n * x - sums) / n @ project).ravel()).reshape(k, k) / n
            error = float(np.abs(covariance - np.eye(k)).max())
    else:
        n, sums, project, values, trace = 0, np.zeros(d, "int64"), np.zeros((d, 0)), np.zeros(0), 1.0
    found = steps.mapInArrow(_whiten(d, n, sums, project, values / (trace or 1.0)), schema)
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 components of every embedding of a corpus folder."""
    return whitened(spark.read.parquet(f"{folder}/embeddings.parquet"))
