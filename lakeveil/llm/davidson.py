"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements block Jacobi-Davidson (Sleijpen and van der Vorst, 1996). Each matrix product requires a
full table scan, so every step batches a block of vectors into a single product.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Multiplies the matrix by a block of column vectors.
LinearOperator = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(np.float64).eps
# Extra vectors per block, so a nearby eigenvalue can't slow or displace the last requested one.
_GUARD_VECTORS = 4
# A vector is linearly independent if more than this fraction of it lies outside the search space.
_LINEAR_DEPENDENCE_TOL = 1e-7


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and the residual norm bound."""

    values: np.ndarray
    vectors: np.ndarray
    tolerance: float


def compute_top_eigenpairs(
    matmat: LinearOperator,
    dim: int,
    k: int,
    inner_steps: int = 4,
    max_blocks: int = 8,
    max_iterations: int = 500,
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of a positive semidefinite matrix to double precision.

    Each iteration extracts Ritz pairs from the search space (Rayleigh-Ritz), locks the leading
    pairs whose residuals have converged to rounding error, and expands the space with a correction
    for each remaining active pair. When the space reaches ``max_blocks`` blocks, the solver
    restarts with the leading half.
    """
    k = min(k, dim)
    block_size = k + _GUARD_VECTORS
    eigenvalues = np.empty(0)
    locked = np.empty((dim, 0))
    basis = _orthonormalize_against(
        np.random.default_rng(0).standard_normal((dim, block_size)), locked
    )
    a_basis = matmat(basis)
    for _ in range(max_iterations):
        ritz_values, basis, a_basis = _rayleigh_ritz(
            basis, _project_out(a_basis, locked)
        )
        tolerance = (
            16 * _EPSILON * np.sqrt(dim) * np.abs([*eigenvalues, *ritz_values]).max()
        )
        ritz_values, basis, a_basis = _refine_ritz_vectors(
            ritz_values, basis, a_basis, tolerance
        )
        residuals = a_basis - basis * ritz_values
        is_unconverged = np.linalg.norm(residuals, axis=0) > tolerance
        num_converged = min(np.argmax([*is_unconverged, True]), k - len(eigenvalues))
        eigenvalues = np.append(eigenvalues, ritz_values[:num_converged])
        locked = np.hstack([locked, basis[:, :num_converged]])
        if len(eigenvalues) == k:
            order = np.argsort(-eigenvalues, kind="stable")
            return Eigenpairs(eigenvalues[order], locked[:, order], tolerance)

        active = slice(num_converged, num_converged + block_size - len(eigenvalues))
        deflation_basis = np.hstack([locked, basis[:, active]])
        corrections = _solve_correction_equation(
            matmat,
            deflation_basis,
            ritz_values[active],
            residuals[:, active],
            inner_steps,
        )
        needs_restart = basis.shape[1] - num_converged >= max_blocks * block_size
        retained = slice(
            num_converged,
            (
                num_converged + max(max_blocks // 2, 1) * block_size
                if needs_restart
                else None
            ),
        )
        basis = basis[:, retained]
        a_basis = a_basis[:, retained]
        new_vectors = _compute_expansion_vectors(
            corrections, residuals[:, active], np.hstack([locked, basis])
        )
        if needs_restart or not new_vectors.size:
            # Recompute A @ basis to discard the rounding error accumulated over the rotations.
            basis = _orthonormalize_against(np.hstack([basis, new_vectors]), locked)
            a_basis = matmat(basis)
        else:
            basis = np.hstack([basis, new_vectors])
            a_basis = np.hstack([a_basis, matmat(new_vectors)])
    raise ArithmeticError(f"Only {len(eigenvalues)} of {k} eigenpairs converged.")


def minres(matmat: LinearOperator, rhs: np.ndarray, num_steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each ``rhs`` column after ``num_steps`` Lanczos steps.

    Each column may have its own symmetric, possibly indefinite matrix (Paige and Saunders).
    """
    phi = np.linalg.norm(rhs, axis=0)
    v = _safe_divide(rhs, phi)
    solution = prev_v = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(phi)
    cosine = prev_cosine = np.ones_like(phi)
    for _ in range(num_steps):
        w = matmat(v)
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v - beta * prev_v
        next_beta = np.linalg.norm(w, axis=0)

        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix.
        epsilon = prev_sine * beta
        delta = cosine * prev_cosine * beta + sine * alpha
        gamma_bar = cosine * alpha - sine * prev_cosine * beta
        gamma = np.hypot(gamma_bar, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(next_beta, gamma)

        next_direction = _safe_divide(
            v - delta * direction - epsilon * prev_direction, gamma
        )
        prev_direction = direction
        direction = next_direction
        solution = solution + cosine * phi * direction
        phi = -sine * phi
        prev_v = v
        v = _safe_divide(w, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(basis: np.ndarray, a_basis: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, the Ritz vectors V, and A @ V."""
    projected = basis.T @ a_basis
    ritz_values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return ritz_values[::-1], basis @ rotation[:, ::-1], a_basis @ rotation[:, ::-1]


def _refine_ritz_vectors(
    ritz_values: np.ndarray, basis: np.ndarray, a_basis: np.ndarray, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Rotate the basis so that converged eigenvectors of the leading Ritz value come first.

    With repeated eigenvalues, Rayleigh-Ritz alone would keep mixing them with unconverged vectors.
    """
    _, residual_norms, rotation = np.linalg.svd(
        a_basis - ritz_values[0] * basis, full_matrices=False
    )
    converged = rotation[residual_norms <= tolerance].T
    unconverged = rotation[residual_norms > tolerance].T
    leading = (
        np.full(converged.shape[1], ritz_values[0]),
        basis @ converged,
        a_basis @ converged,
    )
    return tuple(
        map(
            np.hstack,
            zip(leading, _rayleigh_ritz(basis @ unconverged, a_basis @ unconverged)),
        )
    )


def _solve_correction_equation(
    matmat: LinearOperator,
    deflation_basis: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    num_steps: int,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -residual, where P projects out ``deflation_basis``.

    Each shift is the Ritz value plus its residual norm. The offset biases a poor approximation
    toward the top of the spectrum and vanishes on convergence.
    """
    shifts = ritz_values + np.linalg.norm(residuals, axis=0)

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, deflation_basis)
        return _project_out(matmat(vectors) - shifts * vectors, deflation_basis)

    return minres(
        apply_projected_operator, -_project_out(residuals, deflation_basis), num_steps
    )


def _compute_expansion_vectors(
    corrections: np.ndarray, residuals: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return orthonormal vectors that extend ``basis`` in the directions of the corrections.

    Falls back to the residual when a correction already lies in the span of ``basis``, which
    happens when an eigenvalue's multiplicity exceeds the block size.
    """
    orthogonal_norms = np.linalg.norm(_project_out(corrections, basis), axis=0)
    is_independent = orthogonal_norms > _LINEAR_DEPENDENCE_TOL * np.linalg.norm(
        corrections, axis=0
    )
    return _orthonormalize_against(
        np.where(is_independent, corrections, residuals), basis
    )


def _orthonormalize_against(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``vectors`` against an orthonormal ``basis``, dropping dependent directions."""
    vectors = _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
    directions, singular_values, _ = np.linalg.svd(
        _project_out(vectors, basis), full_matrices=False
    )
    return np.linalg.qr(
        _project_out(directions[:, singular_values > _LINEAR_DEPENDENCE_TOL], basis)
    )[0]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
