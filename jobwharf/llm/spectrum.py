"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Each update solves the secular equation after deflation (Bunch, Nielsen and Sorensen, 1978). To preserve orthogonality,
eigenvectors are derived from the update vector for which the computed roots are exact (Gu and Eisenstat, 1994).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# The roots converge in under ten iterations. This limit suffices even if every iteration falls back to bisection.
_MAX_STEPS = 200


class ScatterFactor(NamedTuple):
    """The count, mean and scatter of a set of vectors. ``rows`` is the R factor, with at most one row per dimension."""

    count: int
    mean: np.ndarray
    rows: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> ScatterFactor:
        return cls(0, np.zeros(dim), np.zeros((0, dim)))

    def extended(self, vectors: np.ndarray) -> ScatterFactor:
        mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
        total = self.count + len(vectors)
        mean_delta = mean - self.mean
        centred = np.vstack(
            [
                self.rows,
                vectors - mean,
                mean_delta * np.sqrt(self.count * len(vectors) / total),
            ]
        )
        return ScatterFactor(
            total,
            self.mean + mean_delta * (len(vectors) / total),
            np.linalg.qr(centred, mode="r"),
        )


@dataclass
class Spectrum:
    """The count, mean and scatter eigenpairs of a set of vectors: ascending ``values``, one ``axes`` column each."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def add(self, block: ScatterFactor) -> None:
        """Add a block of vectors using at most ``dim + 1`` rank-one updates, regardless of block size."""
        self._absorb(*block)

    def merge(self, other: Spectrum) -> None:
        """Merge another spectrum into this one, one eigenpair at a time."""
        self._absorb(other.count, other.mean, (other.axes * np.sqrt(other.values)).T)

    def _absorb(self, count: int, mean: np.ndarray, centred: np.ndarray) -> None:
        total = self.count + count
        mean_delta = mean - self.mean
        for vector in (*centred, mean_delta * np.sqrt(self.count * count / total)):
            self.values, self.axes = rank_one_update(self.values, self.axes, vector)
        self.count, self.mean = total, self.mean + mean_delta * (count / total)


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending eigenvalues and eigenvectors of ``eigvecs @ diag(eigvals) @ eigvecs.T + outer(vector, vector)``."""
    if not vector @ vector:
        return eigvals, eigvecs
    scale = max(eigvals[-1], vector @ vector)
    poles, eigvecs, projections = (
        eigvals / scale,
        eigvecs.copy(),
        vector @ eigvecs / np.sqrt(scale),
    )
    active = _deflate(poles, eigvecs, projections)
    if active.size:
        roots, distances = _solve_secular_equation(
            poles[active], projections[active] ** 2
        )
        eigvecs[:, active] = eigvecs[:, active] @ _compute_eigenvectors(
            poles[active], projections[active], distances
        )
        poles[active] = roots
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, eigvecs[:, order]


def _deflate(
    poles: np.ndarray, eigvecs: np.ndarray, projections: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update. Their eigenvalues are all distinct.

    Eigenvectors orthogonal to the update vector are unchanged. For repeated eigenvalues, an in-place Householder
    reflection leaves only one eigenvector with a nonzero projection.
    """
    tolerance = 8 * _EPSILON
    nonzero = np.flatnonzero(
        np.abs(projections) * np.linalg.norm(projections) > tolerance
    )
    cluster_ends = (
        np.flatnonzero(np.diff(poles[nonzero], append=np.inf) > tolerance) + 1
    )
    cluster_sizes = np.diff(cluster_ends, prepend=0)
    for end, size in zip(
        cluster_ends[cluster_sizes > 1], cluster_sizes[cluster_sizes > 1]
    ):
        cluster = nonzero[end - size : end]
        normal = projections[cluster]
        projections[cluster[-1]] = -np.copysign(np.linalg.norm(normal), normal[-1])
        normal[-1] -= projections[cluster[-1]]
        eigvecs[:, cluster] -= np.outer(
            eigvecs[:, cluster] @ normal, normal * (2 / (normal @ normal))
        )
    return nonzero[cluster_ends - 1]


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root of ``1 + sum(weights / (poles - x))`` above each pole, and one row of ``poles - root`` per root.

    Roots are stored as offsets from the nearest pole to avoid catastrophic cancellation in the distances. Each
    iteration solves an approximation using the two adjacent poles, and bisects if the result is outside the bracket.
    """
    num_poles = len(poles)
    gaps = np.append(np.diff(poles), 2 * weights.sum())
    in_upper_half = (
        1 + (weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1) < 0
    )
    in_upper_half[-1] = False
    origins = poles[np.arange(num_poles) + in_upper_half]
    left_pole = np.where(in_upper_half, -gaps, 0)
    right_pole = np.where(in_upper_half, 0, gaps)
    shifted_poles = poles - origins[:, None]
    is_left = np.tri(num_poles)

    low = left_pole
    high = right_pole
    offsets = (left_pole + right_pole) / 2
    for _ in range(_MAX_STEPS):
        distances = shifted_poles - offsets[:, None]
        terms = weights / distances
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / distances
        left = (slopes * is_left).sum(axis=1) * (left_pole - offsets) ** 2
        right = (slopes * (1 - is_left)).sum(axis=1) * (right_pole - offsets) ** 2
        constant = (
            residual - left / (left_pole - offsets) - right / (right_pole - offsets)
        )
        guess = _quadratic_root(
            constant,
            constant * (left_pole + right_pole) + left + right,
            left * right_pole + right * left_pole,
        )
        offsets = np.where(
            converged,
            offsets,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
        )
    return origins + offsets, distances


def _quadratic_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the root of ``a x^2 - b x + c`` where the slope is negative, avoiding catastrophic cancellation."""
    sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            b > 0, 2 * c / (b + sqrt_discriminant), (b - sqrt_discriminant) / (2 * a)
        )


def _compute_eigenvectors(
    poles: np.ndarray, projections: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    pole_diffs = poles - poles[:, None] + np.eye(len(poles))
    exact_projections = np.copysign(
        np.sqrt(np.abs(np.prod(distances / pole_diffs, axis=0))), projections
    )
    eigvecs = (exact_projections / distances).T
    return eigvecs / np.linalg.norm(eigvecs, axis=0)
