"""Eigendecomposition of a scatter matrix via its Cholesky factor (Veselić and Hari, 1989).

If A = L L', then rotating the columns of L until they are orthogonal leaves L L' unchanged. The squared norms of those
columns are then the eigenvalues of A, and their directions its eigenvectors. Unlike methods that reduce A itself, this
finds small eigenvalues to full relative accuracy when the dimensions differ widely in scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Approximate bound, per dimension, on the relative residual that rounding leaves in a linearly dependent dimension.
_NOISE_TOLERANCE = 64 * _EPSILON
_MAX_SWEEPS = 100


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues of a positive semidefinite matrix in descending order, and their eigenvectors.

    The eigenvectors are unit-norm columns, each signed so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    vectors = columns[:, order] / norms[order]
    signs = [np.sign(vector[np.argmax(np.abs(vector))]) for vector in vectors.T]
    return norms[order] ** 2, vectors * signs


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor L with L L' = scatter and rank(scatter) columns. L is lower triangular in pivot row order.

    Each step pivots on the dimension with the largest residual. A residual is compared with that dimension's original
    diagonal entry, so a dimension is never treated as noise merely because its scale is small.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    residual = scatter.diagonal().copy()
    noise_floor = _NOISE_TOLERANCE * size * residual
    unpivoted = np.ones(size, bool)
    rank = 0
    while (eligible := unpivoted & (residual > noise_floor)).any():
        pivot = np.argmax(np.where(eligible, residual, 0))
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(unpivoted, column, 0) / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        unpivoted[pivot] = False
        rank += 1
    return factor[:, :rank]


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Apply one-sided Jacobi rotations to column pairs until a full sweep finds them all orthogonal."""
    columns = factor.T.copy()
    tolerance = _EPSILON * max(len(factor), 4)
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _rotate(columns, left, right, tolerance)
            for left, right in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(
        f"the columns are still not orthogonal after {_MAX_SWEEPS} sweeps"
    )


def _round_robin_pairs(num_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every column pair once, in round-robin batches of disjoint pairs that can be rotated together."""
    indices = np.arange(num_columns + num_columns % 2)
    half = len(indices) // 2
    for _ in range(len(indices) - 1):
        left, right = indices[:half], indices[half:][::-1]
        in_bounds = (left < num_columns) & (right < num_columns)
        yield left[in_bounds], right[in_bounds]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller rotation angle, and return the number of pairs rotated."""
    x, y = columns[left], columns[right]
    xx, yy, xy = (np.einsum("ij,ij->i", *pair) for pair in ((x, x), (y, y), (x, y)))
    to_rotate = np.abs(xy) > tolerance * np.sqrt(xx) * np.sqrt(yy)
    cotangent = (yy - xx)[to_rotate] / (2 * xy[to_rotate])
    tangent = (
        np.copysign(1, cotangent) / (np.abs(cotangent) + np.hypot(1, cotangent))
    )[:, None]
    cosine, x, y = 1 / np.hypot(1, tangent), x[to_rotate], y[to_rotate]
    columns[left[to_rotate]] = cosine * (x - tangent * y)
    columns[right[to_rotate]] = cosine * (y + tangent * x)
    return int(to_rotate.sum())
