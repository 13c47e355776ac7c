"""Compute the leading eigenpairs of a covariance matrix without a full eigendecomposition.

Householder reflections tridiagonalize the matrix, bisection on Sturm counts locates each requested
eigenvalue, and inverse iteration finds its eigenvector (Wilkinson, The Algebraic Eigenvalue
Problem).
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_MIN_PIVOT = 1e-200
_BISECTION_STEPS = 80
_INVERSE_ITERATIONS = 4
# Inverse iteration alone doesn't keep eigenvectors orthogonal when their eigenvalues differ by
# less than this fraction of the largest eigenvalue.
_CLUSTER_GAP = 1e-3


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues of a symmetric matrix, descending, and their eigenvectors.

    The eigenvectors are unit-length columns, signed so that the largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, off_diagonal, reflectors = tridiagonalize(matrix / scale)
    values = largest_eigenvalues(diagonal, off_diagonal, min(k, len(matrix)))
    vectors = eigenvectors(diagonal, off_diagonal, values)
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    dominant_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values * scale, vectors * np.sign(dominant_entries)


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce to tridiagonal form and return the diagonal, off-diagonal and Householder vectors.

    A Householder vector of length ``m`` acts on the last ``m`` coordinates.
    """
    work, reflectors = matrix.astype(float), []
    for start in range(1, len(work) - 1):
        reflector = work[start:, start - 1].copy()
        work[start, start - 1] = -math.copysign(math.hypot(*reflector), reflector[0])
        reflector[0] -= work[start, start - 1]
        reflector /= math.hypot(*reflector) or 1.0
        submatrix = work[start:, start:]
        product = submatrix @ reflector
        update = np.outer(reflector, product - (reflector @ product) * reflector)
        submatrix -= 2 * (update + update.T)
        reflectors.append(reflector)
    return work.diagonal(), work.diagonal(-1), reflectors


def count_eigenvalues_below(
    diagonal: np.ndarray, off_diagonal: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each bound by counting negative pivots (the Sturm count)."""
    pivots = np.ones(len(bounds))
    counts = np.zeros(len(bounds), int)
    for entry, off_diagonal_sq in zip(diagonal, [0.0, *off_diagonal**2]):
        pivots = entry - bounds - off_diagonal_sq / pivots
        pivots[np.abs(pivots) < _MIN_PIVOT] = -_MIN_PIVOT
        counts += pivots < 0
    return counts


def largest_eigenvalues(
    diagonal: np.ndarray, off_diagonal: np.ndarray, k: int
) -> np.ndarray:
    """Find the ``k`` largest eigenvalues of a tridiagonal matrix by vectorised bisection."""
    high = np.full(k, np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0))
    low = -high
    num_smaller = len(diagonal) - 1 - np.arange(k)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        is_too_high = count_eigenvalues_below(diagonal, off_diagonal, mid) > num_smaller
        low = np.where(is_too_high, low, mid)
        high = np.where(is_too_high, mid, high)
    return (low + high) / 2


def eigenvectors(
    diagonal: np.ndarray, off_diagonal: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute eigenvectors by inverse iteration, reorthogonalising within eigenvalue clusters.

    ``values`` must be in descending order. Repeated eigenvalues get slightly perturbed shifts, so
    that a previously computed eigenvector doesn't dominate the solution.
    """
    scale = max(np.abs(values).max(), 1.0)
    vectors = np.random.default_rng(0).standard_normal((len(diagonal), len(values)))
    cluster_start, shift = 0, math.inf
    for index, value in enumerate(values):
        if shift - value > _CLUSTER_GAP * scale:
            cluster_start = index
        shift = min(value, shift - 4 * _EPSILON * scale)
        cluster = vectors[:, cluster_start:index]
        vector = vectors[:, index]
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(
                (diagonal - shift).tolist(), off_diagonal.tolist(), vector.tolist()
            )
            for _ in range(2):
                vector -= cluster @ (vector @ cluster)
            vector /= math.hypot(*vector)
        vectors[:, index] = vector
    return vectors


def _solve_tridiagonal(
    diagonal: list[float], off_diagonal: list[float], rhs: list[float]
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting.

    Each row is stored as three coefficients starting at the pivot column, plus its right-hand side.
    """
    off_diagonal = [*off_diagonal, 0.0, 0.0]
    row, upper_rows = (diagonal[0], off_diagonal[0], 0.0, rhs[0]), []
    for next_row in zip(
        off_diagonal, [*diagonal[1:], 0.0], off_diagonal[1:], [*rhs[1:], 0.0]
    ):
        if abs(next_row[0]) > abs(row[0]):
            row, next_row = next_row, row
        pivot = math.copysign(max(abs(row[0]), _EPSILON), row[0])
        upper_rows.append((pivot, *row[1:]))
        upper1, upper2, value = (
            x - next_row[0] / pivot * y for x, y in zip(next_row[1:], row[1:])
        )
        row = (upper1, upper2, 0.0, value)
    solution = [0.0, 0.0]
    for pivot, upper1, upper2, value in reversed(upper_rows):
        solution.append((value - upper1 * solution[-1] - upper2 * solution[-2]) / pivot)
    return np.array(solution[:1:-1])
