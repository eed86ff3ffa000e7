"""Bounding cones that give upper bounds on inner products with vectors (Ram and Gray, 2012).

A cone stores an axis, a half-angle (the largest angle between the axis and any member vector), and
the minimum and maximum member norm. The angle between a query and any member is at least the angle
between the query and the axis, minus the half-angle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_PRODUCTS_PER_CHUNK = 2**21
_KMEANS_ITERATIONS = 8
# Allows for rounding error in arccos near 1 and in the inner products compared against a bound.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cones:
    """Bounding cones, one per row of ``table``: half-angle, minimum norm, maximum norm and axis."""

    table: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray, count: int) -> Cones:
        """Cover all vectors with at most ``count`` cones, using farthest-first initialization."""
        norms, unit_vectors = normalize_vectors(vectors)
        seeds = [0]
        max_similarity = unit_vectors @ unit_vectors[0]
        while len(seeds) < count and max_similarity.min() < 1 - _TOLERANCE:
            seeds.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, unit_vectors @ unit_vectors[seeds[-1]]
            )
        axes = fit_axes(unit_vectors, unit_vectors[seeds])
        assignments = nearest_axes(unit_vectors, axes)

        def summarize_cone(cone: int) -> list[float]:
            mask = assignments == cone
            half_angle = (
                np.arccos(np.clip((unit_vectors[mask] @ axes[cone]).min(), -1, 1))
                + _TOLERANCE
            )
            return [half_angle, norms[mask].min(), norms[mask].max(), *axes[cone]]

        return cls(np.array(list(map(summarize_cone, np.unique(assignments)))))

    @classmethod
    def load(cls, values: np.ndarray, width: int) -> Cones:
        """Load cones from flattened, concatenated tables for vectors of dimension ``width``."""
        return cls(values.reshape(-1, 3 + width))

    def typical(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's inner product with each cone's axis, scaled to its max norm."""
        return (unit_vectors @ self.table[:, 3:].T) * self.table[:, 2]

    def highest(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on each unit vector's inner product with each cone's members."""
        half_angles, min_norms, max_norms = self.table[:, :3].T
        angles = np.arccos(np.clip(unit_vectors @ self.table[:, 3:].T, -1, 1))
        cosines = np.cos(np.maximum(angles - half_angles, 0)) + _TOLERANCE
        return cosines * np.where(cosines > 0, max_norms, min_norms)


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2 norms and unit vectors, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (max_abs * norms)[:, 0], scaled / norms


def fit_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Run spherical k-means from the given axes. Axes of empty clusters are left unchanged."""
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_axes(unit_vectors, axes)
        sums = np.stack(
            [np.bincount(assignments, column, len(axes)) for column in unit_vectors.T],
            axis=1,
        )
        axes = normalize_vectors(np.where(sums.any(axis=1, keepdims=True), sums, axes))[
            1
        ]
    return axes


def nearest_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the index of the axis with the smallest angle to each unit vector."""
    return np.concatenate(
        [
            (unit_vectors[chunk] @ axes.T).argmax(axis=1)
            for chunk in chunk_slices(unit_vectors, axes)
        ]
    )


def chunk_slices(rows: np.ndarray, other_rows: np.ndarray) -> list[slice]:
    """Split ``rows`` into slices to limit the memory used by products with ``other_rows``."""
    chunk_size = max(1, _MAX_PRODUCTS_PER_CHUNK // len(other_rows))
    return [
        slice(start, start + chunk_size) for start in range(0, len(rows), chunk_size)
    ]
