"""Invariant assertions shared across tests."""

import numpy as np


def assert_is_kmeans(points, labels):
    """Assert that equal points share one of up to five clusters and each is nearest its own centroid."""
    labels = np.array(labels)
    rounded = [tuple(point) for point in points.round(9)]
    assert len(set(zip(rounded, labels, strict=True))) == len(set(rounded))
    assert len(set(labels)) == min(5, len(set(rounded)))
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    for point, label in zip(points, labels, strict=True):
        distances = {
            cluster: np.square(point - centroid).sum()
            for cluster, centroid in centroids.items()
        }
        assert distances[label] <= min(distances.values()) + 1e-6
