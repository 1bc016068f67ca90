"""PCA routines that run within a task, on all or part of one group of vectors."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from oddspend.functions.vectors import TOLERANCE

# Takes a factor F and a count k; returns the top k eigenvalues of F.T @ F and their eigenvectors as rows.
Solver = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


class Moments(NamedTuple):
    """Sufficient statistics for fitting PCA. A group's partial moments can be merged losslessly.

    The correlation matrix is stored as a factor F such that F.T @ F equals it. For a group with fewer
    vectors than dimensions, the factor is much smaller than the full matrix.
    """

    size: int
    means: np.ndarray
    deviations: np.ndarray
    factor: np.ndarray

    @property
    def correlations(self) -> np.ndarray:
        return self.factor.T @ self.factor


class Model(NamedTuple):
    """A group's scaler and leading principal components."""

    means: np.ndarray
    deviations: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PCA coordinates and reconstruction error (mean squared residual of its z-scores).

        Unlike a BLAS product, `einsum` computes every row the same way, so equal vectors get identical results.
        """
        scores = z_scores(vectors, self.means, self.deviations)
        coordinates = np.einsum("nd,kd->nk", scores, self.components)
        scores -= np.einsum("nk,kd->nd", coordinates, self.components)
        return coordinates, snapped(
            np.einsum("nd,nd->n", scores, scores) / scores.shape[1]
        )


def compute_moments(vectors: np.ndarray) -> Moments:
    """Compute the moments of one or more vectors."""
    # Scaling by a power of two preserves precision and prevents sums from overflowing, even for the largest values.
    scale = 0.25 / 2 ** len(vectors).bit_length()
    cov_factor = vectors * scale
    # Shift by the first vector so a constant dimension has a standard deviation of exactly 0.
    origin = cov_factor[0].copy()
    cov_factor -= origin
    shifted_mean = cov_factor.sum(axis=0) / len(vectors)
    cov_factor -= shifted_mean
    cov_factor *= len(vectors) ** -0.5
    return _moments_from_covariance_factor(
        len(vectors), origin + shifted_mean, cov_factor, scale
    )


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two sets of vectors by combining their within-set and between-set covariance."""
    size = left.size + right.size
    left_weight = left.size / size
    right_weight = right.size / size
    half_mean_diff = right.means / 2 - left.means / 2
    cov_factor = np.vstack(
        [
            left.factor * (left.deviations / 2 * np.sqrt(left_weight)),
            right.factor * (right.deviations / 2 * np.sqrt(right_weight)),
            half_mean_diff * np.sqrt(left_weight * right_weight),
        ]
    )
    merged = _moments_from_covariance_factor(
        size, left.means / 2 + half_mean_diff * right_weight, cov_factor, scale=0.5
    )
    return compact(merged) if len(cov_factor) > 2 * len(half_mean_diff) else merged


def compact(moments: Moments) -> Moments:
    """Return equivalent moments whose factor has at most one row per dimension, regardless of the vector count."""
    if len(moments.factor) <= len(moments.means):
        return moments
    variances, axes = compute_all_components(moments)
    return moments._replace(
        factor=np.sqrt(variances)[:, None] * axes * (moments.deviations > 0)
    )


def compute_all_components(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return all explained variances in descending order, and the matching unit-length principal axes as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlations)
    return np.maximum(eigenvalues[::-1], 0), eigenvectors.T[::-1]


def compute_eigenvalues(moments: Moments) -> np.ndarray:
    """Return the explained variances in descending order. Trailing zeros may be omitted."""
    return np.maximum(np.linalg.eigvalsh(_smaller_gram_matrix(moments.factor))[::-1], 0)


def exact_solver(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute principal components by full eigendecomposition. Zero-variance components are returned as zeros."""
    eigenvalues, eigenvectors = np.linalg.eigh(_smaller_gram_matrix(factor))
    num_retained = min(count, np.count_nonzero(eigenvalues >= TOLERANCE))
    eigenvalues = eigenvalues[::-1][:num_retained]
    eigenvectors = eigenvectors.T[::-1][:num_retained]
    if len(factor) < factor.shape[1]:
        eigenvectors = eigenvectors @ factor / np.sqrt(eigenvalues)[:, None]
    variances = np.zeros(count)
    components = np.zeros((count, factor.shape[1]))
    variances[:num_retained], components[:num_retained] = eigenvalues, eigenvectors
    # Make each component's largest loading positive so signs do not depend on row order.
    largest_loadings = components[
        np.arange(count), np.abs(components).round(8).argmax(axis=1)
    ]
    return variances, components * np.sign(largest_loadings)[:, None]


def randomized_solver(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the principal components by subspace iteration (Halko, Martinsson and Tropp, 2011).

    The cost is linear in the number of dimensions, which makes it worthwhile at a few hundred or more.
    """
    subspace_dim = min(count + 10, *factor.shape)
    basis = np.random.default_rng(0).standard_normal((factor.shape[1], subspace_dim))
    for _ in range(4):
        basis = np.linalg.qr(factor.T @ (factor @ basis)).Q
    variances, components = exact_solver(factor @ basis, count)
    return variances, components @ basis.T


def z_scores(
    vectors: np.ndarray, means: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Standardise the vectors using the given means and standard deviations. Constant dimensions are divided by 1."""
    # Halve both operands so the subtraction cannot overflow.
    return (vectors / 2 - means / 2) / _scaling_divisors(deviations) * 2


def quantiles(values: np.ndarray, levels: Sequence[float] | float) -> np.ndarray:
    """Compute linearly interpolated quantiles. Equivalent to `np.quantile`, whose overhead dominates on small groups."""
    return np.interp(
        np.multiply(levels, len(values) - 1), np.arange(len(values)), np.sort(values)
    )


def snapped(values: np.ndarray) -> np.ndarray:
    """Replace values within `TOLERANCE` of zero with zero to remove floating-point noise."""
    return np.where(np.abs(values) < TOLERANCE, 0.0, values)


def _moments_from_covariance_factor(
    size: int, means: np.ndarray, cov_factor: np.ndarray, scale: float
) -> Moments:
    """Build moments from means and a covariance factor that have both been multiplied by `scale`.

    The factor is normalised in place, first by each column's maximum absolute value so squaring cannot overflow.
    """
    max_abs = np.abs(cov_factor).max(axis=0)
    cov_factor /= _scaling_divisors(max_abs)
    norms = np.sqrt(np.einsum("nd,nd->d", cov_factor, cov_factor))
    cov_factor /= _scaling_divisors(norms)
    return Moments(size, means / scale, max_abs * norms / scale, cov_factor)


def _scaling_divisors(deviations: np.ndarray) -> np.ndarray:
    return np.where(deviations > 0, deviations, 1.0)


def _smaller_gram_matrix(factor: np.ndarray) -> np.ndarray:
    return factor @ factor.T if len(factor) < factor.shape[1] else factor.T @ factor
