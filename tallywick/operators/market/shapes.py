"""K-means clustering of candle shapes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    hypot,
)

from tallywick.sources.scratch import snapshot

GRID_STEPS = 64
RESTARTS = 8
MAX_ITERATIONS = 100


def _k_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization. Return the inertia and up to ``n_clusters`` centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, 0] - centroids[:, :1]) ** 2 + (
            points[:, 1] - centroids[:, 1:]
        ) ** 2

    centroids = rng.choice(points, size=1, p=weights / weights.sum())
    while (
        len(centroids) < n_clusters
        and (
            sampling_weights := weights * squared_distances(centroids).min(axis=0)
        ).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=0)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        prev_centroids, centroids = (
            centroids,
            member_weights @ points / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=0), centroids


def _fit_shape_centroids(
    shapes: DataFrame, n_clusters: int, seed: int
) -> list[list[float]]:
    """Fit centroids to binned shapes. Shapes lie in the unit square, so a fixed grid bounds the data collected."""
    cell_id = floor(col("open_pos") * GRID_STEPS) * (GRID_STEPS + 1) + floor(
        col("close_pos") * GRID_STEPS
    )
    cell_stats = shapes.groupBy(cell_id).agg(
        count("*"), avg("open_pos"), avg("close_pos")
    )
    grid = np.array(sorted(cell_stats.collect()))
    if not len(grid):
        return [[0.5, 0.5]]
    rng = np.random.default_rng(seed)
    results = (
        _k_means(grid[:, 2:].round(9), grid[:, 1], n_clusters, rng)
        for _ in range(RESTARTS)
    )
    return sorted(min(results, key=lambda result: result[0])[1].tolist())


def cluster_shapes(candles: DataFrame, n_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Assign each non-flat candle the index of its nearest shape centroid, as ``cluster``.

    A shape is the candle's open and close, normalized between its low (0) and its high (1).
    """
    normalized = candles.filter("high > low").selectExpr(
        "symbol",
        "start",
        "(open - low) / (high - low) AS open_pos",
        "(close - low) / (high - low) AS close_pos",
    )
    shapes = snapshot(normalized).rows
    centroids = _fit_shape_centroids(shapes, n_clusters, seed)
    distances = array(
        *(hypot(col("open_pos") - x, col("close_pos") - y) for x, y in centroids)
    )
    return shapes.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
