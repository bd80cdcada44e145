"""Eigenvectors of a symmetric matrix, computed in single precision and refined to double.

The refinement needs only matrix products (Ogita and Aishima, "Iterative refinement for
symmetric eigenvalue decomposition", 2018). It cannot rotate vectors within a cluster of close
eigenvalues, so each cluster is shifted and solved as a separate subproblem (part II, 2019).
"""

import numpy as np

EPSILON = np.finfo(np.float64).eps
# Eigenvalues are well separated if their gap exceeds this multiple of the residual.
SEPARATION = 100
# Each iteration roughly doubles the number of correct digits, so three or four usually suffice.
MAX_STEPS = 12


def single_precision_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return the eigenvectors, as columns, of the matrix rounded to float32."""
    scaled = matrix / (np.abs(matrix).max() or 1.0)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)


def _clusters(values: np.ndarray, tolerance: float) -> np.ndarray:
    """Assign cluster ids to ascending values, splitting at each gap above ``tolerance``."""
    return np.cumsum(np.diff(values, prepend=values[0]) > tolerance)


def _compute_correction(
    matrix: np.ndarray, vectors: np.ndarray, separated: np.ndarray
) -> np.ndarray:
    """Compute ``E`` such that ``vectors @ (I + E)`` is closer to orthonormal eigenvectors."""
    gram_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = projected.diagonal() / (1 - gram_error.diagonal())
    return np.divide(
        projected + values * gram_error,
        values - values[:, None],
        gram_error / 2,
        where=separated,
    )


def _refine_eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Compute eigenvectors that diagonalize the matrix to within roughly ``tolerance``."""
    if np.linalg.norm(matrix) <= tolerance:
        return np.eye(len(matrix))
    vectors = single_precision_vectors(matrix)
    projected = vectors.T @ matrix @ vectors
    values = projected.diagonal() / np.square(vectors).sum(axis=0)
    max_residual = np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max()
    cluster_ids = _clusters(values, max(SEPARATION * max_residual, tolerance))
    for _ in range(MAX_STEPS):
        correction = _compute_correction(
            matrix, vectors, cluster_ids != cluster_ids[:, None]
        )
        vectors += vectors @ correction
        if np.linalg.norm(correction) ** 2 <= EPSILON:
            break
    for indices in np.split(
        np.arange(len(matrix)), np.flatnonzero(np.diff(cluster_ids)) + 1
    ):
        if 1 < len(indices) < len(matrix):
            basis = vectors[:, indices]
            vectors[:, indices] = basis @ _refine_eigenvectors(
                _shift_to_zero_trace(basis.T @ matrix @ basis), tolerance
            )
    return vectors


def _shift_to_zero_trace(matrix: np.ndarray) -> np.ndarray:
    """Symmetrize the matrix and shift it to zero trace. The shift preserves eigenvectors."""
    return (matrix + matrix.T) / 2 - np.eye(len(matrix)) * matrix.diagonal().mean()


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors (as columns, largest entry positive)."""
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scale = np.abs(matrix).max()
    scaled = matrix / scale
    vectors = _refine_eigenvectors(
        _shift_to_zero_trace(scaled), EPSILON * np.linalg.norm(scaled)
    )
    values = scale * np.einsum("ij,ij->j", vectors, scaled @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], vectors[:, descending_order]
