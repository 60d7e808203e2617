"""Whitening of embeddings: projection on the leading principal components, each scaled to variance 1.

The components come from Chebyshev-filtered subspace iteration.  The covariance
matrix is never formed.  Each pass over the stored vectors multiplies it by a
narrow block of directions; a polynomial of such products damps everything
outside the wanted end of the spectrum, and a Rayleigh-Ritz step on the
orthonormalised block then reads off eigenvalues and eigenvectors.  This repeats
until the residuals certify the wanted pairs.

Vectors are whole numbers, so their sums, and with them the centre, are exact in
any order.  Centring comes before every product.  Null vectors are left out;
shorter vectors count as ending in zeros; repeated rows count each time.
Directions without variance give no component, so a table of equal vectors, a
single one or none gives no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitprep.llm.matrix_blocks import store_blocks, unpacked
from transitprep.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GUARD = 16  # directions beyond the wanted ones; they set how far the damped part lies from those
LANCZOS_STEPS = 8
MAX_DEGREE = 12
MAX_ROUNDS = 60
# Residuals, relative to the largest eigenvalue: what to reach, and what to accept when rounding allows no more.
TARGET, ACCEPTED = 2e-15, 1e-12
NO_VARIANCE = 1e-11
# Sums of up to so many tasks go straight to the driver; a shuffle in every pass would take longer than the products.
DIRECT_SUMS = 64
OUTPUT = ("id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors (columns) of the covariance matrix by falling eigenvalue."""

    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whiten(vectors: DataFrame, k: int = 32) -> DataFrame:
    """Every vector of (id long, vector array<long>) on up to ``k`` components, one row for each.

    ``deviation`` is the squared distance from the centre times the squared
    number ``n`` of vectors, a whole number, or null where a long can't hold it.
    ``explained`` is the component's share of the variance and
    ``identity_error`` the largest deviation of the result's covariance from the
    identity matrix.
    """
    rows = vectors.filter("vector IS NOT NULL").select("id", F.lit(0).cast("long").alias("label"), "vector")
    blocks, width = store_blocks(rows, scratch_dir(vectors.sparkSession, "whitening"))
    # Each of the many passes has a task for every core, however many files hold the blocks.
    passes = blocks.select("matrix").coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
    stored = passes.rdd.map(lambda row: np.frombuffer(row[0], np.int64).reshape(-1, max(width, 1)))
    n, *total = _sum(stored.map(lambda x: np.array([len(x), *x.sum(0)])), np.zeros(max(width, 1) + 1, np.int64)).tolist()
    if n == 0 or width == 0:
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    total = np.array(total)
    found = _fit(stored, n, total, width, min(k, width))
    return blocks.mapInArrow(_projected(n, total, found), OUTPUT)


def _centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    return (n * x - total) / n


def _sum(parts: RDD, zero: np.ndarray) -> np.ndarray:
    """Sum of equally large arrays; tasks add up their own, then groups of many tasks, so the driver gets few."""
    return parts.treeAggregate(zero, np.add, np.add, depth=1 if parts.getNumPartitions() <= DIRECT_SUMS else 2)


def _fit(stored: RDD, n: int, total: np.ndarray, width: int, k: int) -> Components:
    def covariance_times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, total)
            return centred.T @ (centred @ block)

        return _sum(stored.map(product), np.zeros(block.shape)) / n

    total_variance = _sum(stored.map(lambda x: np.array([np.square(_centred(x, n, total)).sum()])), np.zeros(1))[0] / n
    vectors, variances = leading_eigenpairs(covariance_times, width, k)
    held = variances > NO_VARIANCE * max(variances[0], 0)
    vectors, variances = vectors[:, held], variances[held]
    error = 0.0
    if held.any():
        scaled = vectors / np.sqrt(variances)
        error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(variances))).max())
    return Components(vectors, variances, total_variance, error)


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, of a matrix without negative ones, and their unit eigenvectors.

    ``times`` multiplies the matrix by a block of columns.
    """
    draw = np.random.default_rng(0)
    size = min(width, k + GUARD)
    # A block as wide as the matrix needs no filter.
    low = 0.0 if size == width else _lower_bound(times, draw.standard_normal(width))
    block = np.linalg.qr(draw.standard_normal((width, size)))[0]
    best = np.inf
    for _ in range(MAX_ROUNDS):
        product = times(block)
        ritz = block.T @ product
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:k].max() / max(values[0], np.finfo(float).tiny)
        stuck = residual > best / 2
        if residual <= TARGET or size == width or (stuck and residual <= ACCEPTED):
            return block[:, :k], values[:k]
        best = min(best, residual)
        low = min(low, values[-1])
        block = np.linalg.qr(_filtered(times, block, low, values, k, residual))[0]
    raise ArithmeticError(f"the leading components were not certified in {MAX_ROUNDS} rounds; residual {best:.1e}")


def _lower_bound(times: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A bound below the spectrum from a few Lanczos steps: the smallest Ritz value less the last remainder."""
    vector, basis, diagonal, beside = start / np.linalg.norm(start), [], [], []
    for _ in range(min(LANCZOS_STEPS, len(start))):
        basis.append(vector)
        rest = times(vector[:, None])[:, 0]
        diagonal.append(vector @ rest)
        known = np.array(basis)
        rest = rest - known.T @ (known @ rest)
        beside.append(np.linalg.norm(rest))
        if beside[-1] <= ACCEPTED * max(diagonal):
            break
        vector = rest / beside[-1]
    inner = beside[:-1]
    return max(0.0, np.linalg.eigvalsh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))[0] - beside[-1])


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, values: np.ndarray, k: int,
              residual: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``: small from ``low`` to the last Ritz value, steep above it."""
    centre, half = (low + values[-1]) / 2, max((values[-1] - low) / 2, NO_VARIANCE * values[0])
    growth = np.arccosh(max((values[k - 1] - centre) / half, 1 + NO_VARIANCE))
    degree = int(np.clip(np.ceil(np.log(10 * residual / TARGET) / growth), 2, MAX_DEGREE))
    # The recurrence is scaled by its value at the largest eigenvalue, so it can't overflow.
    first = scale = half / (values[0] - centre)
    before, now = block, (times(block) - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - centre * now) * (2 * following / half) - scale * following * before
        scale = following
    return now / np.linalg.norm(now, axis=0)


def _projected(n: int, total: np.ndarray, found: Components):
    scaled = found.vectors / np.sqrt(found.variances)
    explained = found.variances / found.total_variance if len(found.variances) else found.variances
    k = len(found.variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, _, x = unpacked(**row)
                if k:
                    yield _rows(ids, n * x - total)

    def _rows(ids: np.ndarray, steps: np.ndarray) -> pa.RecordBatch:
        fits = np.square(steps.astype(float)).sum(1) < 2.0**62
        deviation = np.where(fits, np.square(np.where(fits[:, None], steps, 0)).sum(1), 0)
        return pa.RecordBatch.from_pydict({
            "id": np.repeat(ids, k),
            "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids)),
            "n": np.full(len(ids) * k, n),
            "deviation": pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
            "whitened": ((steps / n) @ scaled).ravel(),
            "explained": np.tile(explained, len(ids)),
            "identity_error": np.full(len(ids) * k, found.identity_error)})

    return projected
