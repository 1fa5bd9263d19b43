"""Compute the leading eigenpairs of a covariance matrix by contour integration (FEAST).

The contour integral of the resolvent around an interval projects onto that interval's eigenspace.
Quadrature reduces the integral to a few linear solves with complex shifts, and Rayleigh-Ritz
extracts the eigenpairs from the projected vectors. Sylvester's law of inertia gives each interval's
eigenvalue count in advance, which verifies that none is missed. Intervals are independent, so each
runs as a separate Spark task.
See Polizzi, "Density-Matrix-Based Algorithm for Solving Eigenvalue Problems" (2009).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelftrace.llm.corpus import map_batches

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error.
EIGENVALUE_TOLERANCE = 1e-11

_QUADRATURE_NODES = 8
_PAIRS_PER_INTERVAL = 8
_MAX_ITERATIONS = 30
_BISECTION_STEPS = 40

# Eigenvalues with a smaller relative gap than this stay in the same interval.
_MIN_GAP = 1e-4

# At this many radii from the center, the quadrature attenuates by a factor of several thousand.
_SUBSPACE_RADIUS_FACTOR = 1.5


class Interval(NamedTuple):
    low: float
    high: float
    count: int
    """Number of eigenvalues in the interval."""
    nearby: int
    """``count`` plus the neighboring eigenvalues that the quadrature only partly attenuates."""


class InertiaCounter:
    """Counts eigenvalues using the pivot signs of a similar tridiagonal matrix."""

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self.diagonal = []
        self.couplings = [0.0]
        while len(submatrix):
            self.diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self.couplings.append(reflector @ reflector)
            if self.couplings[-1] > np.finfo(float).tiny:
                # Apply a Householder reflection to zero the column below the subdiagonal.
                reflector[0] += np.copysign(np.sqrt(self.couplings[-1]), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    2 * reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T

    def above(self, shifts) -> np.ndarray:
        """Count the eigenvalues greater than each of ``shifts``."""
        shifts = np.asarray(shifts, float)
        counts = np.zeros(shifts.shape, int)
        pivots = np.ones(shifts.shape)
        for entry, coupling in zip(self.diagonal, self.couplings):
            pivots = entry - shifts - coupling / pivots
            pivots = np.where(np.abs(pivots) < 1e-150, -1e-150, pivots)
            counts += pivots > 0
        return counts

    def between(self, low: float, high: float) -> int:
        return int(self.above(low) - self.above(high))

    def intervals(self, count: int) -> Iterator[Interval]:
        """Yield narrow, descending intervals covering the top ``count`` eigenvalues and any ties.

        Assumes the matrix has unit trace. Boundaries are placed in gaps found by bisection.
        """
        ranks = np.arange(self.above(EIGENVALUE_TOLERANCE))
        lows = np.full(len(ranks), EIGENVALUE_TOLERANCE)
        highs = np.full(len(ranks), 2.0)
        for _ in range(_BISECTION_STEPS):
            midpoints = np.sqrt(lows * highs)
            is_above = self.above(midpoints) > ranks
            lows = np.where(is_above, midpoints, lows)
            highs = np.where(is_above, highs, midpoints)
        estimates = np.append(lows, EIGENVALUE_TOLERANCE)
        start = 0
        upper_bound = np.inf
        for stop in range(1, len(ranks) + 1):
            largest, smallest, next_value = estimates[[start, stop - 1, stop]]
            is_full = (
                stop >= min(count, start + _PAIRS_PER_INTERVAL)
                or next_value < largest / 2
            )
            if stop == len(ranks) or is_full and next_value < (1 - _MIN_GAP) * smallest:
                low = max((smallest + next_value) / 2, 0.9 * smallest)
                high = min(upper_bound, 1.1 * largest)
                margin = (_SUBSPACE_RADIUS_FACTOR - 1) * (high - low) / 2
                nearby = self.between(low - margin, high + margin)
                yield Interval(low, high, self.between(low, high), nearby)
                start, upper_bound = stop, low
                if stop >= count:
                    return


def _apply_spectral_projector(
    matrix: np.ndarray, interval: Interval, vectors: np.ndarray
) -> np.ndarray:
    """Project ``vectors`` onto the interval's eigenspace using Gauss-Legendre quadrature.

    Only the upper semicircle is integrated, since the lower one is its complex conjugate.
    """
    center = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    projected = np.zeros_like(vectors)
    for node, weight in zip(*np.polynomial.legendre.leggauss(_QUADRATURE_NODES)):
        offset = radius * np.exp(0.5j * np.pi * (node + 1))
        solution = np.linalg.solve(
            (center + offset) * np.eye(len(matrix)) - matrix, vectors
        )
        projected += weight / 2 * (offset * solution).real
    return projected


def compute_interval_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in ``interval`` and their unit eigenvectors as rows.

    Raises ArithmeticError unless the number of converged pairs matches the inertia count. After
    convergence, one extra iteration refines them from the tolerance to machine precision.
    """
    size = len(matrix)
    tolerance = 16 * np.finfo(float).eps * np.sqrt(size) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).normal(
        size=(size, min(size, interval.nearby + 2))
    )
    n_converged = 0
    for _ in range(_MAX_ITERATIONS):
        basis, singular_values, _ = np.linalg.svd(
            _apply_spectral_projector(matrix, interval, vectors), False
        )
        basis = basis[:, singular_values > 1e-8 * singular_values[0]]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        is_converged = (
            (interval.low < values)
            & (values <= interval.high)
            & (residuals <= tolerance)
        )
        if n_converged == is_converged.sum() == interval.count:
            return values[is_converged], vectors.T[is_converged]
        n_converged = is_converged.sum()
    raise ArithmeticError(f"{n_converged} eigenpairs have converged in {interval}")


def compute_leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` of the largest eigenvalues and their eigenvectors as rows.

    Negligible eigenvalues are omitted. The largest-magnitude entry of each vector is positive.
    """
    trace = np.trace(covariance)
    if trace == 0 or count < 1:
        return np.zeros(0), np.zeros((0, len(covariance)))
    inertia = InertiaCounter(covariance / trace)
    intervals = list(inertia.intervals(count))
    matrix = spark.sparkContext.broadcast(covariance / trace)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for interval_id in (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        ):
            values, vectors = compute_interval_eigenpairs(
                matrix.value, intervals[interval_id]
            )
            yield [values, list(vectors)]

    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    pairs = map_batches(
        interval_ids, solve_intervals, "value double, vector array<double>"
    ).toArrow()
    matrix.destroy()
    if len(pairs) != inertia.above(intervals[-1].low):
        raise ArithmeticError("an eigenvalue lies between the intervals")
    pairs = pairs.sort_by([("value", "descending")])[:count]
    vectors = np.stack(pairs["vector"].to_numpy())
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(1, keepdims=True), 1)
    return trace * pairs["value"].to_numpy(), vectors * np.sign(largest)
