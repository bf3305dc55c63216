"""Centroid models and nearest-centroid cluster assignment.

A model is a small set of vectors whose size doesn't grow with the data. It is embedded in the plan as a
literal, so assignment is a projection of built-in expressions: no join, no shuffle, and it works on streams.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.functions.values import all_finite, with_pushdown_barrier
from isoclime.functions.vectors import (
    MANHATTAN,
    TIE_TOLERANCE,
    array_literal,
    distance,
    total,
)
from isoclime.operators.profiles import partial_profiles
from isoclime.schemas import MEASURES, MONTHS
from isoclime.session import create_small_dataframe

MAX_CENTROIDS = 100_000

# For larger models, inlined distance expressions cost more planning time than they save at runtime.
_MAX_INLINED_VALUES = 1_024


@dataclass(frozen=True, eq=False)
class Centroids:
    """Cluster ids in ascending order, with one row of `vectors` per id."""

    ids: tuple[int, ...]
    vectors: np.ndarray

    def __post_init__(self):
        if (
            not self.ids
            or self.vectors.ndim != 2
            or not np.isfinite(self.vectors).all()
        ):
            raise ValueError(
                "a model needs at least one centroid, and equally long vectors of finite values"
            )

    @classmethod
    def of(
        cls, vectors: Mapping[int, Sequence[float]] | Sequence[Sequence[float]]
    ) -> Centroids:
        """Build centroids from a mapping of id to vector, or from a list of vectors numbered from 0."""
        by_id = vectors if isinstance(vectors, Mapping) else dict(enumerate(vectors))
        ids = tuple(sorted(by_id))
        return cls(
            ids, np.array([by_id[cluster_id] for cluster_id in ids], dtype=float)
        )

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    def moved_to(self, vectors: np.ndarray) -> Centroids:
        return Centroids(self.ids, vectors)

    def shifts_to(self, other: Centroids) -> np.ndarray:
        """Return the largest absolute coordinate change for each centroid."""
        return np.abs(other.vectors - self.vectors).max(axis=1)

    def as_dict(self) -> dict[int, list[float]]:
        return dict(zip(self.ids, self.vectors.tolist()))

    def as_points(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.as_dict().items(), "cluster_id long, features array<double>"
        )


def collect_models(
    centroids: DataFrame, model_key: Column
) -> dict[Hashable, Centroids]:
    """Turn rows of (cluster_id, temperature, humidity) into one model per value of `model`."""
    rows = (
        centroids.select(model_key, "cluster_id", F.concat(*MEASURES))
        .limit(MAX_CENTROIDS + 1)
        .collect()
    )
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(
            f"more than {MAX_CENTROIDS} centroids: this looks like a table of stations, not of models"
        )
    vectors = defaultdict(dict)
    for name, cluster_id, vector in rows:
        vectors[name][cluster_id] = vector
    return {name: Centroids.of(vectors[name]) for name in sorted(vectors)}


def collect_centroids(centroids: DataFrame) -> Centroids:
    """The one model in a table of (cluster_id, temperature, humidity)."""
    return collect_models(centroids, F.lit(0)).get(0) or Centroids.of({})


def assign_clusters(
    points: DataFrame,
    centroids: Centroids,
    metric: str = MANHATTAN,
    runner_up: bool = False,
) -> DataFrame:
    """Add the nearest `cluster_id` and the `distance` to it. Ties go to the lowest id.

    With `runner_up`, also add `second_id` and `second_distance` by applying the same rule to the other clusters.
    """
    labelled = _assign_nearest_centroid(points, centroids, centroids.vectors, metric)
    if runner_up:
        other_distances = {
            cluster_id: F.when(
                F.col("cluster_id") != cluster_id, F.col("distances")[position]
            )
            for position, cluster_id in enumerate(centroids.ids)
        }
        labelled = with_argmin(
            labelled, other_distances, "second_id", "second_distance"
        )
    return labelled.drop("distances")


def assign_clusters_by_model(
    points: DataFrame,
    by: str,
    models: Mapping[Hashable, Centroids],
    metric: str = MANHATTAN,
) -> DataFrame:
    """Assign clusters like `assign_clusters`, using column `by` to select each point's model."""
    first_model = next(iter(models.values()))
    if any(model.ids != first_model.ids for model in models.values()):
        raise ValueError("the models must all have the same cluster ids")
    vectors = array_literal(np.stack([model.vectors for model in models.values()]))
    with_model = points.withColumn(
        "own_model", F.map_from_arrays(F.lit(list(models)), vectors)[F.col(by)]
    )
    centroids = [f"own_model[{position}]" for position in range(len(first_model))]
    return _assign_nearest_centroid(with_model, first_model, centroids, metric).drop(
        "own_model", "distances"
    )


def assign_partial(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Return (station, months, cluster_id, distance) for profiles with missing months.

    The Manhattan distance over the available months is scaled up to a full year.
    """
    partial = partial_profiles(profiles).select(
        "station",
        (MONTHS - F.size("absent_months")).alias("months"),
        F.concat(*MEASURES).alias("features"),
    )

    def compute_scaled_distance(centroid: Column) -> Column:
        abs_diffs = F.array_compact(
            F.zip_with("features", centroid, lambda x, y: F.abs(x - y))
        )
        return total(abs_diffs) * MONTHS / F.col("months")

    with_distances = partial.withColumn(
        "distances",
        F.transform(array_literal(centroids.vectors), compute_scaled_distance),
    )
    distances = {
        cluster_id: F.col("distances")[position]
        for position, cluster_id in enumerate(centroids.ids)
    }
    return with_argmin(with_distances, distances).select(
        "station", "months", "cluster_id", "distance"
    )


def cluster_means(labelled: DataFrame, num_features: int) -> DataFrame:
    """Return (cluster_id, features, members) with the element-wise mean of each non-empty cluster."""
    means = F.array(
        *(F.avg(F.col("features")[position]) for position in range(num_features))
    )
    return labelled.groupBy("cluster_id").agg(
        means.alias("features"), F.count("*").alias("members")
    )


def with_argmin(
    df: DataFrame,
    distances: Mapping[int, Column],
    id_col: str = "cluster_id",
    value_col: str = "distance",
) -> DataFrame:
    """Add the first id within tie tolerance of the minimum, its distance, and the full `distances` array.

    Null distances are skipped.
    """
    # Referencing each distance twice makes Spark's codegen extract it into a separate method, which keeps
    # the generated methods short enough for the JVM to optimise.
    tie_limit = F.least(*distances.values(), F.lit(math.inf)) + TIE_TOLERANCE
    with_distances = df.withColumns(
        {"distances": F.array(*distances.values()), "tie_limit": tie_limit}
    )
    branches = (
        f"WHEN distances[{i}] <= tie_limit THEN ({cluster_id:d}L AS id, distances[{i}] AS value)"
        for i, cluster_id in enumerate(distances)
    )
    with_nearest = with_distances.withColumn(
        "chosen", F.expr(f"CASE {' '.join(branches)} END")
    ).drop(id_col, value_col)
    result_cols = with_pushdown_barrier(
        F.col("chosen.id").alias(id_col), F.col("chosen.value").alias(value_col)
    )
    return with_nearest.select("*", result_cols).drop("tie_limit", "chosen")


def _assign_nearest_centroid(
    points: DataFrame, model: Centroids, centroids: Sequence, metric: str
) -> DataFrame:
    num_features = model.width
    inline = model.vectors.size <= _MAX_INLINED_VALUES
    is_valid = (F.array_size("features") == num_features) & all_finite(
        F.col("features")
    )
    validation_error = F.raise_error(
        f"every point must hold {num_features} finite values"
    )
    validated = points.withColumn(
        "checked", F.when(is_valid, F.col("features")).otherwise(validation_error)
    )
    distances = [
        distance("checked", centroid, num_features, metric, inline)
        for centroid in centroids
    ]
    return with_argmin(validated, dict(zip(model.ids, distances))).drop("checked")
