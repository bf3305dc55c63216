"""Euclidean k-means with automatic initialisation, fitted for a range of cluster counts at once.

Initialisation follows scalable k-means++ (Bahmani et al., VLDB 2012). A few scans sample a few hundred
well-spread candidate centroids (landmarks), and one more weights each by its number of assigned points.
Each model is initialised from the best of several k-means++ runs on the weighted landmarks. All models
are then refined on the full dataset in shared scans, so a sweep needs about as many scans as a single fit.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.errors import TooFewPointsError
from isoclime.functions.vectors import EUCLIDEAN, as_matrix, distance_matrix
from isoclime.operators import kmeans
from isoclime.operators.centroids import Centroids
from isoclime.operators.kmeans import Fit, StopRule
from isoclime.operators.starts import CLUSTERS, SEED, uniform_hash
from isoclime.session import cached, create_small_dataframe

CLUSTER_COUNTS = range(1, 15)

CANDIDATE_SCANS = 3
CANDIDATES_PER_SCAN = 80
INIT_ATTEMPTS = 8

# Euclidean fits always converge, but with many clusters they can exceed the default iteration limit.
STOP_RULE = StopRule(max_rounds=300)


def sweep_cluster_counts(
    points: DataFrame, cluster_counts: Iterable[int] = CLUSTER_COUNTS, seed: int = SEED
) -> dict[int, Fit]:
    """Fit one model per cluster count, skipping counts above the number of distinct points."""
    k_values = sorted(set(cluster_counts))
    with cached(points.select("features")) as features:
        landmarks = _sample_candidates(features, k_values[-1], seed)
        if not len(landmarks):
            return {}
        landmark_step = kmeans.step(features, Centroids.of(landmarks), EUCLIDEAN)
        means = landmark_step.after.vectors
        weights = landmark_step.members
        initial_centroids = {
            k: _select_initial_centroids(
                means, weights, k, np.random.default_rng([seed, k])
            )
            for k in k_values
            if k < len(landmarks)
        }
        if len(landmarks) in k_values:
            initial_centroids[len(landmarks)] = landmark_step.before
        return kmeans.fit_many(
            features, initial_centroids, metric=EUCLIDEAN, stop=STOP_RULE
        )


def finalize_fit(points: DataFrame, fits: Mapping[int, Fit], clusters: int) -> Fit:
    """Run one fit from a sweep to convergence, reseeding any empty cluster from the farthest point."""
    if clusters not in fits:
        raise TooFewPointsError(
            f"{clusters} clusters need at least as many distinct points"
        )
    fit = fits[clusters]
    if not fit.converged:
        fit = kmeans.fit(points, fit.last.after, EUCLIDEAN, STOP_RULE)
    for _ in range(clusters):
        if fit.last.members.all():
            break
        vectors = fit.centroids.vectors.copy()
        farthest = fit.label(points).orderBy(F.desc("distance"), "features").first()
        vectors[fit.last.members.argmin()] = farthest.features
        fit = kmeans.fit(points, fit.centroids.moved_to(vectors), EUCLIDEAN, STOP_RULE)
    return fit


def fit_euclidean(points: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> Fit:
    """Fit standard k-means with automatic, reproducible initialisation."""
    return finalize_fit(
        points, sweep_cluster_counts(points, [clusters], seed), clusters
    )


def elbow_curve(spark: SparkSession, fits: Mapping[int, Fit]) -> DataFrame:
    """Return (k, inertia, converged) for each fit in a sweep."""
    rows = ((k, fit.last.inertia, fit.converged) for k, fit in fits.items())
    return create_small_dataframe(
        spark, rows, "k int, inertia double, converged boolean"
    )


def elbow(inertias: Mapping[int, float]) -> int:
    """Return the cluster count where the inertia curve lies furthest below the line between its endpoints.

    The curve uses a log scale. Otherwise the first splits, which always give the largest absolute
    reductions, would mask a later one that still halves the inertia.
    """
    k_values = sorted(inertias)
    curve = np.log([max(inertias[k], np.finfo(float).tiny) for k in k_values])
    line = np.interp(k_values, [k_values[0], k_values[-1]], curve[[0, -1]])
    return k_values[int(np.argmax(line - curve))]


def _sample_candidates(points: DataFrame, min_candidates: int, seed: int) -> np.ndarray:
    """Sample distinct points over several scans, weighted by squared distance to the nearest existing candidate.

    Returns at least `min_candidates` points unless the data has fewer distinct points.
    """
    candidates, scans = [], 0
    while scans < CANDIDATE_SCANS or len(candidates) < min_candidates:
        hashed = points.withColumn(
            "ticket", -F.log(uniform_hash(f"{seed}/{scans}", "features"))
        )
        scored = hashed.mapInArrow(
            partial(_top_candidates_per_batch, np.array(candidates)),
            "features array<double>, priority double",
        )
        sampled = (
            scored.distinct()
            .orderBy(F.desc("priority"))
            .limit(CANDIDATES_PER_SCAN)
            .collect()
        )
        if not sampled:
            break
        candidates += [row.features for row in sampled]
        scans += 1
    return np.array(candidates)


def _top_candidates_per_batch(
    landmarks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's highest-priority candidates. Identical points share a hash and are deduplicated."""
    for batch in batches:
        points = as_matrix(batch["features"])
        distances = (
            distance_matrix(landmarks, points, EUCLIDEAN).min(axis=0)
            if len(landmarks)
            else 1.0
        )
        priorities, rows = np.unique(
            np.square(distances) / batch["ticket"].to_numpy(), return_index=True
        )
        top_indices = np.flatnonzero(priorities)[-CANDIDATES_PER_SCAN:]
        yield pa.record_batch(
            {
                "features": batch["features"].take(rows[top_indices]),
                "priority": priorities[top_indices],
            }
        )


def _select_initial_centroids(
    landmarks: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> Centroids:
    origin = landmarks.mean(axis=0)
    centred = landmarks - origin
    attempts = [
        _refine_centres(
            centred, weights, _init_kmeans_plus_plus(centred, weights, clusters, rng)
        )
        for _ in range(INIT_ATTEMPTS)
    ]
    _, centres = min(attempts, key=lambda attempt: attempt[0])
    return Centroids.of(centres + origin)


def _squared_distances(centres: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    norms = np.square(centres).sum(axis=1)[:, None] + np.square(landmarks).sum(axis=1)
    return np.maximum(norms - 2 * centres @ landmarks.T, 0)


def _init_kmeans_plus_plus(
    landmarks: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: each new centre is the best of a few candidates sampled by weighted squared distance."""
    selected = [rng.choice(len(landmarks), p=weights / weights.sum())]
    sq_distances = _squared_distances(landmarks[selected], landmarks)[0]
    while len(selected) < clusters:
        candidates = np.argsort(
            weights * sq_distances / rng.exponential(size=len(sq_distances))
        )[-4:]
        candidate_sq_distances = np.minimum(
            sq_distances, _squared_distances(landmarks[candidates], landmarks)
        )
        best = (candidate_sq_distances @ weights).argmin()
        selected.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
    return landmarks[selected]


def _refine_centres(
    landmarks: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations on the landmarks until the inertia stops decreasing."""
    inertia = np.inf
    while True:
        sq_distances = _squared_distances(centres, landmarks)
        previous_inertia = inertia
        inertia = float(sq_distances.min(axis=0) @ weights)
        if not inertia < previous_inertia:
            return inertia, centres
        member_weights = (
            sq_distances.argmin(axis=0) == np.arange(len(centres))[:, None]
        ) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        centres = np.where(
            cluster_weights > 0,
            member_weights @ landmarks / np.maximum(cluster_weights, 1),
            centres,
        )
