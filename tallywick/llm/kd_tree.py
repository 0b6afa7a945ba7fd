"""An array-backed balanced kd-tree, with helpers for searching its leaves with batches of queries."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Each search wave multiplies the total number of leaves visited per query by this factor.
_WAVE_GROWTH = 4
# Upper bound on the rounding error of a distance computed from dot products, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KdTree:
    """Node ``n`` routes a point to child ``2n`` or ``2n + 1`` by comparing ``point[axes[n]]`` with ``cuts[n]``.

    The root is node 1. Row ``k`` of ``leaves`` holds the indices of the points in leaf k, padded with -1.
    """

    axes: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> "KdTree":
        """Build ``depth`` levels by splitting at the median of the highest-variance axis.

        Equal points may end up on both sides of a split.
        """
        axes = np.zeros(2**depth, np.int64)
        cuts = np.zeros(2**depth)
        nodes = [np.arange(len(points))]
        for node in range(1, 2**depth):
            indices = nodes[node - 1]
            if len(indices):
                axes[node] = points[indices].var(axis=0).argmax()
                indices = indices[
                    np.argsort(points[indices, axes[node]], kind="stable")
                ]
                cuts[node] = points[indices[len(indices) // 2], axes[node]]
            nodes += np.split(indices, [len(indices) // 2])
        leaves = np.full((2**depth, -(-len(points) // 2**depth)), -1)
        for row, indices in zip(leaves, nodes[2**depth - 1 :], strict=True):
            row[: len(indices)] = indices
        return cls(axes, cuts, leaves)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
        return nodes - len(self.leaves)


def squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    distances = np.zeros((len(points), len(low)))
    for coords, lower, upper in zip(points.T[:, :, None], low.T, high.T, strict=True):
        distances += np.square(coords - np.clip(coords, lower, upper))
    return distances


def iter_leaves_nearest_first(
    distances: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(leaf, query indices)`` in search order, given the query-by-leaf matrix of ``distances``.

    Each query visits every leaf once: the nearest first, then the rest in waves of increasing size and distance.
    A leaf is yielded at most once per wave, with all of that wave's queries batched together.
    """
    ranks = np.argsort(np.argsort(distances, axis=1, kind="stable"), axis=1).T
    start, end = 0, 1
    while start < len(ranks):
        in_wave = (start <= ranks) & (ranks < end)
        yield from (
            (leaf, np.flatnonzero(in_wave[leaf]))
            for leaf in np.flatnonzero(in_wave.any(axis=1))
        )
        start, end = end, _WAVE_GROWTH * end


def find_pairs_within_radius(
    queries: np.ndarray, sq_radii: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of all pairs within the query's squared radius, using a matrix product.

    Rounding may cause false positives just outside the radius, but never false negatives.
    """
    queries, points = queries - points[0], points - points[0]
    query_sq_norms, point_sq_norms = (
        (1 - _ROUNDING_TOLERANCE) * np.einsum("pm,pm->p", x, x)
        for x in (queries, points)
    )
    is_within = (
        point_sq_norms - queries @ (2 * points.T)
        <= (sq_radii - query_sq_norms)[:, None]
    )
    return np.divmod(np.flatnonzero(is_within), len(points))
