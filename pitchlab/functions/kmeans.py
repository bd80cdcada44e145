"""Per-row k-means: fit one small model per row, vectorized across each Arrow batch.

MLlib fits one model per job, which does not scale to millions of requests that each
need their own model.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Only guards against an infinite loop; a few dozen points converge much sooner.
MAX_ITERATIONS = 1_000


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, :, None] - centroids[:, None]).sum(axis=3)


def _init_centroids(
    points: np.ndarray, mask: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run k-means++ with shared random draws, so identical sets get identical centroids."""
    set_idx = np.arange(len(points))
    centroids = points[:, :0]
    weights = mask.astype(float)
    for draw in np.random.default_rng(seed).random(k):
        cum_weights = weights.cumsum(axis=1)
        sampled_idx = (cum_weights > draw * cum_weights[:, -1:]).argmax(axis=1)
        centroids = np.concatenate(
            [centroids, points[set_idx, sampled_idx][:, None]], axis=1
        )
        weights = _squared_distances(points, centroids).min(axis=2) * mask
    return centroids


def _fit(points: np.ndarray, mask: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Run Lloyd's algorithm to convergence on sets with more than k distinct points."""
    labels = _squared_distances(points, _init_centroids(points, mask, k, seed)).argmin(
        axis=2
    )
    active = np.arange(len(points))
    for _ in range(MAX_ITERATIONS):
        if not len(active):
            return labels
        active_labels = labels[active]
        active_points = points[active]
        active_mask = mask[active]
        membership = (active_labels[:, :, None] == np.arange(k)) & active_mask[
            :, :, None
        ]
        sizes = membership.sum(axis=1)
        sums = (membership[..., None] * active_points[:, :, None]).sum(axis=1)
        distances = _squared_distances(
            active_points, sums / np.maximum(sizes, 1)[..., None]
        )
        costs = (
            np.take_along_axis(distances, active_labels[:, :, None], axis=2)[:, :, 0]
            * active_mask
        )
        # Reinitialize empty clusters at the point farthest from its assigned centroid.
        farthest = active_points[np.arange(len(active)), costs.argmax(axis=1)][:, None]
        distances = np.where(
            sizes[:, None] == 0, _squared_distances(active_points, farthest), distances
        )
        reassigned = distances.min(axis=2) < costs * (1 - 1e-12)
        labels[active] = np.where(reassigned, distances.argmin(axis=2), active_labels)
        active = active[reassigned.any(axis=1)]
    raise RuntimeError(f"k-means has not converged after {MAX_ITERATIONS} iterations")


def cluster_point_sets(
    point_sets: pd.Series, dimensions: int, max_points: int, k: int, seed: int
) -> pd.Series:
    """Return cluster labels for each set, given the flattened coordinates of its sorted points."""
    sizes = point_sets.map(len).to_numpy(dtype=int) // dimensions
    mask = np.arange(max_points) < sizes[:, None]
    points = np.zeros((len(sizes), max_points, dimensions))
    points[mask] = np.concatenate([[], *point_sets]).reshape(-1, dimensions)

    is_distinct = mask.copy()
    is_distinct[:, 1:] &= (points[:, 1:] != points[:, :-1]).any(axis=2)
    labels = is_distinct.cumsum(axis=1) - 1
    needs_fit = is_distinct.sum(axis=1) > k
    labels[needs_fit] = _fit(points[needs_fit], mask[needs_fit], k, seed)
    return pd.Series(
        [row[:size] for row, size in zip(labels, sizes, strict=True)], dtype=object
    )


def kmeans_labels(
    points: Column, dimensions: int, max_points: int, k: int, seed: int
) -> Column:
    """Return zero-based cluster labels for a sorted array of at most ``max_points`` points.

    Identical points share a cluster. With at most k distinct points, each gets its own cluster;
    otherwise there are k non-empty clusters, with every point assigned to its nearest centroid.
    """

    @F.pandas_udf("array<bigint>")
    def labels(point_sets: pd.Series) -> pd.Series:
        return cluster_point_sets(point_sets, dimensions, max_points, k, seed)

    return labels(F.flatten(points))
