"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product requires a full
pass over the data on the cluster, so all requested eigenpairs are updated together. The driver holds only a few
blocks of vectors, regardless of the row count.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Residuals below this fraction of the largest eigenvalue are within the rounding error of the matrix products.
DOUBLE_PRECISION = 256 * np.finfo(np.float64).eps
# Number of blocks of leading Ritz vectors retained on restart.
RESTART_BLOCKS = 3
# A loose tolerance is enough because a correction only needs to give an approximate search direction.
CORRECTION_TOLERANCE = 0.01


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and the outer iteration count."""

    values: np.ndarray
    vectors: np.ndarray
    rounds: int


def leading_eigenpairs(
    matmul: Product,
    dimension: int,
    num_pairs: int,
    inner_steps: int,
    max_rounds: int,
    seed: int,
) -> Eigenpairs:
    """Compute the top ``num_pairs`` eigenpairs, counting multiplicity, to a relative residual of ``DOUBLE_PRECISION``.

    Each iteration expands the search subspace with the correction vectors and extracts its Ritz pairs. Converged
    leading pairs are locked: they are excluded from the search, and later directions are orthogonalized against them.
    """
    rng = np.random.default_rng(seed)
    basis = products = np.empty((dimension, 0))
    directions, num_locked, max_eigenvalue = (
        rng.normal(size=(dimension, num_pairs)),
        0,
        0.0,
    )
    for iteration in range(1, max_rounds + 1):
        new_vectors = _orthonormalize_directions(directions, basis)
        if not new_vectors.size:
            new_vectors = _orthonormalize_directions(
                rng.normal(size=directions.shape), basis
            )
        basis, products = np.hstack([basis, new_vectors]), np.hstack(
            [products, matmul(new_vectors)]
        )
        ritz_values, basis[:, num_locked:], products[:, num_locked:] = _rayleigh_ritz(
            basis[:, num_locked:], products[:, num_locked:]
        )
        residuals = _project_out(
            basis[:, :num_locked],
            products[:, num_locked:] - basis[:, num_locked:] * ritz_values,
        )
        max_eigenvalue = max(max_eigenvalue, ritz_values[0])
        num_converged = int(
            np.cumprod(
                np.linalg.norm(residuals, axis=0) <= DOUBLE_PRECISION * max_eigenvalue
            ).sum()
        )
        num_locked += num_converged
        if num_locked >= num_pairs:
            ritz_values, ritz_vectors, _ = _rayleigh_ritz(
                basis[:, :num_locked], products[:, :num_locked]
            )
            return Eigenpairs(
                ritz_values[:num_pairs], ritz_vectors[:, :num_pairs], iteration
            )
        basis, products = (
            matrix[:, : num_locked + RESTART_BLOCKS * num_pairs]
            for matrix in (basis, products)
        )
        active = slice(num_converged, num_converged + num_pairs)
        directions = _solve_correction_equations(
            matmul, basis, ritz_values[active], residuals[:, active], inner_steps
        )
    raise ArithmeticError(
        f"only {num_locked} of {num_pairs} eigenpairs converged in {max_rounds} rounds"
    )


def minres(
    matmul: Product, rhs: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric linear system for each column of ``rhs`` using MINRES (Paige and Saunders, 1975).

    Stops after ``max_steps`` matrix products, or once every column's relative residual is at most ``tolerance``.
    """
    residual = np.linalg.norm(rhs, axis=0)
    threshold = tolerance * residual
    lanczos = _safe_divide(rhs, residual)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = 1.0
    prev_cosine = 1.0
    sine = 0.0
    prev_sine = 0.0
    beta = 0.0
    for _ in range(max_steps):
        product = matmul(lanczos)
        alpha = (lanczos * product).sum(axis=0)
        product = product - alpha * lanczos - beta * prev_lanczos
        next_beta = np.linalg.norm(product, axis=0)

        # Apply the last two Givens rotations to the new tridiagonal column, then zero its subdiagonal with a third.
        diagonal = cosine * alpha - prev_cosine * sine * beta
        superdiagonal = sine * alpha + prev_cosine * cosine * beta
        pivot = np.hypot(diagonal, next_beta)
        prev_direction, direction = direction, _safe_divide(
            lanczos - superdiagonal * direction - prev_sine * beta * prev_direction,
            pivot,
        )
        prev_cosine = cosine
        cosine = _safe_divide(diagonal, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)

        solution = solution + cosine * residual * direction
        residual = -sine * residual
        prev_lanczos = lanczos
        lanczos = _safe_divide(product, next_beta)
        beta = next_beta
        if (np.abs(residual) <= threshold).all():
            break
    return solution


def _solve_correction_equations(
    matmul: Product,
    basis: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Solve ``P (A - shift) P t = -r`` for each Ritz pair, where P projects onto the basis's orthogonal complement."""
    # Adding the residual norm biases an inaccurate Ritz value towards larger eigenvalues rather than the nearest.
    shifts = ritz_values + np.linalg.norm(residuals, axis=0)

    def apply_projected_operator(block: np.ndarray) -> np.ndarray:
        block = _project_out(basis, block)
        return _project_out(basis, matmul(block) - shifts * block)

    return minres(
        apply_projected_operator,
        -_project_out(basis, residuals),
        max_steps,
        CORRECTION_TOLERANCE,
    )


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a subspace's Ritz values in descending order, its Ritz vectors ``V``, and the products ``A @ V``."""
    projected = basis.T @ products
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize_directions(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``directions`` against ``basis``, dropping linearly dependent directions."""
    unit_directions = _safe_divide(directions, np.linalg.norm(directions, axis=0))
    left_vectors, singular_values, _ = np.linalg.svd(
        _project_out(basis, unit_directions), full_matrices=False
    )
    return np.linalg.qr(_project_out(basis, left_vectors[:, singular_values > 1e-8])).Q


def _project_out(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the divisor is 0, as happens for columns that are already solved."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
