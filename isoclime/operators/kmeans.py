"""K-means from given initial centroids, for one model or many at once.

Each iteration assigns every point to its nearest centroid and updates each centroid to the mean of
its cluster; an empty cluster keeps its centroid. A fit has converged when no coordinate shifts by
more than the tolerance. The last update is used only for the convergence check: the final centroids
are the input to the last iteration.

The default combines Manhattan assignment with mean updates. Unlike Euclidean k-means, this is not
guaranteed to converge, so the number of iterations is always capped. MLlib supports neither this
distance nor user-supplied initial centroids.

Each iteration is one scan of the cached points, shared by all active models. Tasks return only
per-cluster sums, so the points are never shuffled and skewed cluster sizes don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.errors import require_choice
from isoclime.functions.vectors import (
    MANHATTAN,
    METRICS,
    as_matrix,
    find_nearest_centroids,
)
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.grouping import BatchAggregator
from isoclime.operators.medians import cluster_medians
from isoclime.session import cached


@dataclass(frozen=True, eq=False)
class Step:
    """The result of one iteration. Member counts and distance sums are per cluster, relative to `before`."""

    before: Centroids
    after: Centroids
    members: np.ndarray
    distance_sums: np.ndarray
    inertia: float

    @property
    def shifts(self) -> np.ndarray:
        return self.before.shifts_to(self.after)

    @property
    def cost(self) -> float:
        """The sum of point-to-centroid distances. `inertia` is the sum of their squares."""
        return float(self.distance_sums.sum())


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria: no coordinate shifts by more than `tolerance`, or `max_rounds` is reached."""

    tolerance: float = 0.001
    max_rounds: int = 100

    def __post_init__(self):
        if self.max_rounds < 1 or self.tolerance < 0:
            raise ValueError(
                "max_rounds must be at least 1 and tolerance must not be negative"
            )

    def converged(self, before: Centroids, after: Centroids) -> bool:
        return bool(before.shifts_to(after).max() <= self.tolerance)


@dataclass(frozen=True)
class Fit:
    """A fitted model and its iteration history."""

    steps: tuple[Step, ...]
    converged: bool
    metric: str

    @property
    def rounds(self) -> int:
        return len(self.steps)

    @property
    def last(self) -> Step:
        """The last iteration, whose member counts, cost and inertia describe the final clusters."""
        return self.steps[-1]

    @property
    def centroids(self) -> Centroids:
        return self.last.before

    def label(self, points: DataFrame) -> DataFrame:
        """Add `cluster_id` and `distance` columns, plus the fit's `rounds` and `converged`."""
        labelled = assign_clusters(points, self.centroids, self.metric)
        return labelled.withColumns(
            {"rounds": F.lit(self.rounds), "converged": F.lit(self.converged)}
        )


def fit(
    points: DataFrame,
    start: Centroids,
    metric: str = MANHATTAN,
    stop: StopRule = StopRule(),
    on_step: Callable[[Step], None] | None = None,
) -> Fit:
    """Fit one model. `on_step` is called after each iteration, for example to save its result."""
    return fit_many(points, {0: start}, metric=metric, stop=stop, on_step=on_step)[0]


def fit_many(
    points: DataFrame,
    initial_models: Mapping[Hashable, Centroids],
    by: str | None = None,
    metric: str = MANHATTAN,
    stop: StopRule = StopRule(),
    on_step: Callable[[Step], None] | None = None,
) -> dict[Hashable, Fit]:
    """Fit independent models in shared scans.

    Each model is trained on all points or, with `by`, on the rows where that column equals the model's key.
    """
    with cached(_select_fit_columns(points, by)) as features_df:
        aggregator = BatchAggregator(features_df)
        return _iterate(
            initial_models,
            lambda models: _compute_mean_steps(aggregator, models, by, metric),
            metric,
            stop,
            on_step,
        )


def fit_medians(
    points: DataFrame, start: Centroids, stop: StopRule = StopRule()
) -> Fit:
    """Fit k-medians using exact coordinate-wise medians, which minimise Manhattan distance."""
    with cached(_select_fit_columns(points)) as features_df:
        return _iterate(
            {0: start},
            lambda models: {0: _compute_median_step(features_df, models[0])},
            MANHATTAN,
            stop,
        )[0]


def step_many(
    points: DataFrame, models: Mapping[Hashable, Centroids], metric: str = MANHATTAN
) -> dict[Hashable, Step]:
    """Run one iteration of each model in a single scan. This also scores the input centroids."""
    return (
        _compute_mean_steps(
            BatchAggregator(_select_fit_columns(points)), models, None, metric
        )
        if models
        else {}
    )


def step(points: DataFrame, centroids: Centroids, metric: str = MANHATTAN) -> Step:
    return step_many(points, {0: centroids}, metric)[0]


def _select_fit_columns(points: DataFrame, by: str | None = None) -> DataFrame:
    return points.select("features") if by is None else points.select("features", by)


def _iterate(
    initial_models: Mapping[Hashable, Centroids],
    compute_steps: Callable[[Mapping[Hashable, Centroids]], dict[Hashable, Step]],
    metric: str,
    stop: StopRule,
    on_step: Callable[[Step], None] | None = None,
) -> dict[Hashable, Fit]:
    history = {name: [] for name in initial_models}
    active_models, fits = dict(initial_models), {}
    while active_models:
        for name, step_result in compute_steps(active_models).items():
            history[name].append(step_result)
            if on_step:
                on_step(step_result)
            converged = stop.converged(step_result.before, step_result.after)
            if converged or len(history[name]) >= stop.max_rounds:
                fits[name] = Fit(tuple(history[name]), converged, metric)
                del active_models[name]
            else:
                active_models[name] = step_result.after
    return {name: fits[name] for name in initial_models}


def _cluster_sums(points: np.ndarray, centroids: np.ndarray, metric: str) -> np.ndarray:
    """Return one row per cluster: its point count and the sums of distances, squared distances and vectors."""
    if points.shape[1] != centroids.shape[1]:
        raise ValueError(
            f"points have {points.shape[1]} values but centroids have {centroids.shape[1]}"
        )
    labels, distances = find_nearest_centroids(centroids, points, metric)
    if np.isnan(distances).any():
        raise ValueError("points must hold only finite values")
    weight_columns = [
        None,
        distances,
        np.square(distances),
        *np.ascontiguousarray(points.T),
    ]
    return np.column_stack(
        [np.bincount(labels, weights, len(centroids)) for weights in weight_columns]
    )


def _compute_mean_steps(
    aggregator: BatchAggregator,
    models: Mapping[Hashable, Centroids],
    by: str | None,
    metric: str,
) -> dict[Hashable, Step]:
    require_choice("metric", metric, METRICS)
    vectors = {name: model.vectors for name, model in models.items()}

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["features"])
        model_keys = None if by is None else batch[by].to_numpy(zero_copy_only=False)
        return np.vstack(
            [
                _cluster_sums(
                    points if by is None else points[model_keys == name],
                    centroids,
                    metric,
                )
                for name, centroids in vectors.items()
            ]
        )

    num_clusters, num_features = np.vstack(list(vectors.values())).shape
    sums = aggregator.sum(aggregate_batch, (num_clusters, 3 + num_features))
    offsets = np.cumsum([len(model) for model in models.values()])
    return {
        name: _build_step_from_sums(model, part)
        for (name, model), part in zip(models.items(), np.split(sums, offsets))
    }


def _build_step_from_sums(before: Centroids, sums: np.ndarray) -> Step:
    counts = sums[:, :1]
    means = np.where(counts > 0, sums[:, 3:] / np.maximum(counts, 1), before.vectors)
    return Step(
        before,
        before.moved_to(means),
        counts.ravel().astype(np.int64),
        sums[:, 1],
        float(sums[:, 2].sum()),
    )


def _compute_median_step(points: DataFrame, before: Centroids) -> Step:
    medians, sums = cluster_medians(points, before.vectors)
    return Step(
        before,
        before.moved_to(medians),
        sums[:, 0].astype(np.int64),
        sums[:, 1],
        float(sums[:, 2].sum()),
    )
