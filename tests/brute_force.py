"""Brute-force NumPy reference implementations that the tests compare against."""

from typing import NamedTuple

import numpy as np

NORMS = {"manhattan": 1, "euclidean": 2}


class Clustering(NamedTuple):
    labels: np.ndarray
    distances: np.ndarray
    centroids: np.ndarray
    rounds: int
    converged: bool


def distances(points, others, metric="manhattan") -> np.ndarray:
    blocks = np.array_split(np.asarray(points), 1 + len(points) * len(others) // 5_000)
    return np.vstack(
        [
            np.linalg.norm(block[:, None] - np.asarray(others), NORMS[metric], axis=2)
            for block in blocks
        ]
    )


def assign(points, centroids, metric="manhattan") -> tuple[np.ndarray, np.ndarray]:
    dist_matrix = distances(points, centroids, metric)
    labels = np.array(
        [min(np.flatnonzero(row <= row.min() + 1e-9)) for row in dist_matrix]
    )
    return labels, dist_matrix[range(len(dist_matrix)), labels]


def kmeans(points, initial_centroids, metric="manhattan", update=np.mean) -> Clustering:
    points, updated = np.asarray(points, dtype=float), np.asarray(
        initial_centroids, dtype=float
    )
    for iteration in range(1, 101):
        centroids = updated
        labels, dists = assign(points, centroids, metric)
        updated = np.array(
            [
                update(points[labels == i], 0) if i in labels else old
                for i, old in enumerate(updated)
            ]
        )
        converged = bool(np.abs(updated - centroids).max() <= 0.001)
        if converged:
            break
    return Clustering(labels, dists, centroids, iteration, converged)


def best_kmeans_inertia(points, num_clusters: int, num_restarts: int = 40) -> float:
    """Return the lowest inertia over `num_restarts` standard k-means++ fits."""
    rng = np.random.default_rng(0)
    points = np.asarray(points)
    best_inertia = np.inf
    for _ in range(num_restarts):
        initial_centroids = [rng.choice(points)]
        while len(initial_centroids) < num_clusters:
            weights = distances(points, initial_centroids, "euclidean").min(axis=1) ** 2
            initial_centroids.append(rng.choice(points, p=weights / weights.sum()))
        best_inertia = min(
            best_inertia,
            np.square(kmeans(points, initial_centroids, "euclidean").distances).sum(),
        )
    return best_inertia


def neighbours(
    points, count: int, metric: str, queries=None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's nearest neighbours, breaking ties by index."""
    dist_matrix = distances(points if queries is None else queries, points, metric)
    if queries is None:
        np.fill_diagonal(dist_matrix, np.inf)
    indices = np.argsort(dist_matrix, axis=1, kind="stable")[
        :, : min(count, len(points) - 1)
    ]
    return indices, np.take_along_axis(dist_matrix, indices, axis=1)


def local_outlier_factors(points, count: int = 30, queries=None) -> np.ndarray:
    indices, dists = neighbours(points, count, "euclidean")
    k_distance = dists[:, -1]
    density = 1 / (1e-10 + np.maximum(dists, k_distance[indices]).mean(axis=1))
    if queries is not None:
        indices, dists = neighbours(points, count, "euclidean", queries)
    return density[indices].mean(axis=1) * (
        1e-10 + np.maximum(dists, k_distance[indices]).mean(axis=1)
    )


def predict_ridge(training: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Predict all coordinates from the non-NaN ones in `vector` by ridge regression with an unpenalised intercept."""
    observed = ~np.isnan(vector)
    design = np.column_stack([np.ones(len(training)), training[:, observed]])
    penalty = np.eye(design.shape[1])[1:]
    targets = np.vstack([training, np.zeros((len(penalty), training.shape[1]))])
    return (
        np.r_[1, vector[observed]]
        @ np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
