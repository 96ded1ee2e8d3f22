"""Matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric matrix.

Each matrix product costs one pass over the data, regardless of the number of vectors. All correction
equations are therefore solved together, at one pass per MINRES step. Only a few blocks of vectors
are held in memory. Based on Sleijpen and van der Vorst (1996) and Paige and Saunders (1975).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Number of blocks of Ritz vectors retained on restart, before the search space is expanded again.
_RESTART_BLOCKS = 3


class Eigenpairs(NamedTuple):
    """Descending `values`, unit `vectors` as columns, and their `residuals` A v - value * v."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def residual_tolerance(dimension: int) -> float:
    """Return the residual due to double-precision rounding, relative to the largest eigenvalue."""
    return 8 * np.finfo(np.float64).eps * np.sqrt(max(dimension, 16))


def find_largest_eigenpairs(
    matmat: LinearOperator,
    dimension: int,
    num_pairs: int,
    max_inner_steps: int = 8,
    most_iterations: int = 500,
    seed: int = 0,
) -> Eigenpairs:
    """Return the `num_pairs` largest eigenpairs, or all of them if there are fewer.

    Each vector's largest-magnitude entry is positive. A Ritz pair is locked once it and all larger
    pairs meet `residual_tolerance`; the search continues orthogonally to the locked vectors. Raises
    `ArithmeticError` if the pairs are not all locked within `most_iterations`. Early Ritz pairs are
    too inaccurate to justify precise corrections, so the number of MINRES steps starts at one and
    doubles up to `max_inner_steps`.
    """
    num_pairs = min(num_pairs, dimension)
    # Extra vectors keep a nearby eigenvalue from slowing convergence of the last requested pair.
    block_size = num_pairs + max(2, num_pairs // 4)
    locked = locked_products = np.empty((dimension, 0))
    norm_estimate = 0.0
    search_space = np.random.default_rng(seed).standard_normal((dimension, block_size))
    for iteration in range(most_iterations):
        basis = _orthonormalize_against(locked, search_space)
        values, vectors, residuals = _rayleigh_ritz(basis, matmat(basis))
        products = values * vectors + residuals
        residuals = _project_out(residuals, locked)
        norm_estimate = max(norm_estimate, np.abs(values).max())
        converged = (
            np.linalg.norm(residuals, axis=0)
            <= residual_tolerance(dimension) * norm_estimate
        )
        num_to_lock = min(int(np.cumprod(converged).sum()), num_pairs - locked.shape[1])
        locked = np.hstack([locked, vectors[:, :num_to_lock]])
        locked_products = np.hstack([locked_products, products[:, :num_to_lock]])
        if locked.shape[1] == num_pairs:
            return _normalize_signs(_rayleigh_ritz(locked, locked_products))
        active = slice(num_to_lock, num_to_lock + block_size - locked.shape[1])
        ritz = Eigenpairs(values[active], vectors[:, active], residuals[:, active])
        restart_vectors = vectors[
            :, num_to_lock : num_to_lock + _RESTART_BLOCKS * block_size
        ]
        inner_steps = min(2**iteration, max_inner_steps)
        search_space = np.hstack(
            [
                restart_vectors,
                _solve_correction_equation(matmat, locked, ritz, inner_steps),
            ]
        )
    raise ArithmeticError(
        f"Only {locked.shape[1]} of {num_pairs} eigenpairs have converged"
    )


def minres(
    matmat: LinearOperator, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system per column of `rhs`, to relative `tolerance`."""
    beta = np.linalg.norm(rhs, axis=0)
    residual_norm, threshold = beta, tolerance * beta
    lanczos = _safe_divide(rhs, beta)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = -1.0
    sine = 0.0
    delta_bar = 0.0
    epsilon = 0.0
    for _ in range(max_steps):
        product = matmat(lanczos)
        alpha = np.sum(lanczos * product, axis=0)
        product = product - alpha * lanczos - beta * prev_lanczos
        beta = np.linalg.norm(product, axis=0)

        # Update the QR factorization of the tridiagonal matrix with one Givens rotation per step.
        delta = cosine * delta_bar + sine * alpha
        gamma_bar = sine * delta_bar - cosine * alpha
        gamma = np.hypot(gamma_bar, beta)
        next_direction = _safe_divide(
            lanczos - epsilon * prev_direction - delta * direction, gamma
        )
        epsilon, delta_bar = sine * beta, -cosine * beta
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(beta, gamma)

        solution = solution + cosine * residual_norm * next_direction
        residual_norm = np.where(
            sine * residual_norm > threshold, sine * residual_norm, 0.0
        )
        if not residual_norm.any():
            break
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(product, beta)
    return solution


def _solve_correction_equation(
    matmat: LinearOperator, locked: np.ndarray, ritz: Eigenpairs, max_steps: int
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -r, where P projects out the locked and Ritz vectors.

    The shift is the Ritz value plus its residual norm, which steers unconverged pairs toward larger
    eigenvalues.
    """
    deflation_basis = np.hstack([locked, ritz.vectors])
    shifts = ritz.values + np.linalg.norm(ritz.residuals, axis=0)

    def apply_shifted_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmat(vectors) - shifts * vectors, deflation_basis)

    return minres(
        apply_shifted_operator,
        -_project_out(ritz.residuals, deflation_basis),
        max_steps,
        tolerance=0.01,
    )


def _rayleigh_ritz(basis: np.ndarray, products: np.ndarray) -> Eigenpairs:
    projected_matrix = basis.T @ products
    values, rotation = np.linalg.eigh((projected_matrix + projected_matrix.T) / 2)
    values, rotation = values[::-1], rotation[:, ::-1]
    vectors = basis @ rotation
    return Eigenpairs(values, vectors, products @ rotation - values * vectors)


def _orthonormalize_against(locked: np.ndarray, search_space: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.hstack([locked, search_space]))[0][:, locked.shape[1] :]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _normalize_signs(pairs: Eigenpairs) -> Eigenpairs:
    columns = np.arange(len(pairs.values))
    signs = np.sign(pairs.vectors[np.abs(pairs.vectors).argmax(axis=0), columns])
    return Eigenpairs(pairs.values, pairs.vectors * signs, pairs.residuals * signs)
