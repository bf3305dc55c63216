"""Scaling, PCA and imputation: models that need only the feature means and the scatter matrix.

Spark aggregates the points into those moments. The rest is linear algebra on a matrix with one row
per feature, and the result is applied to the points with built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import array_literal, as_matrix, dot
from isoclime.operators.centroids import Centroids
from isoclime.operators.grouping import BatchAggregator
from isoclime.operators.profiles import partial_profiles, to_points
from isoclime.schemas import MEASURES, MONTHS
from isoclime.session import create_small_dataframe


@dataclass(frozen=True, eq=False)
class FeatureStatistics:
    """The number of points, and each feature's mean and population standard deviation."""

    count: int
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, points: DataFrame) -> FeatureStatistics:
        values = points.select(F.posexplode("features").alias("coordinate", "value"))
        # Rounding error must not give a constant feature a non-zero variance, which scaling would amplify.
        is_constant = F.min("value") == F.max("value")
        rows = values.groupBy("coordinate").agg(
            F.count("*").alias("points"),
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("deviation"),
        )
        rows = sorted(rows.collect())
        count = rows[0].points if rows else 0
        return cls(
            count,
            np.array([row.mean for row in rows]),
            np.array([row.deviation for row in rows]),
        )

    def centred(self, features: Column) -> Column:
        return F.zip_with(
            features, array_literal(self.means), lambda value, mean: value - mean
        )


def standardize(points: DataFrame, centroids: Centroids) -> tuple[DataFrame, Centroids]:
    """Convert points and centroids to z-scores using the points' statistics. Constant features become 0."""
    stats = FeatureStatistics.of(points)
    if not stats.count:
        return points, centroids
    scales = np.divide(
        1,
        stats.deviations,
        out=np.zeros_like(stats.deviations),
        where=stats.deviations > 0,
    )
    scaled = F.zip_with(
        stats.centred(F.col("features")),
        array_literal(scales),
        lambda value, scale: value * scale,
    )
    return points.withColumn("features", scaled), centroids.moved_to(
        (centroids.vectors - stats.means) * scales
    )


def scatter_matrix(points: DataFrame, means: np.ndarray) -> np.ndarray:
    """Return the sum of the outer products of the centred points."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        centred = as_matrix(batch["features"]) - means
        return centred.T @ centred

    return BatchAggregator(points.select("features")).sum(
        aggregate_batch, (len(means), len(means))
    )


def project_onto_principal_components(points: DataFrame) -> DataFrame:
    """Add projections `x` and `y` onto the first two principal components, and their explained variance ratios.

    Each component's sign is chosen so that its largest-magnitude weight is positive. Fewer than three
    points cannot span a plane, so they produce an empty DataFrame.
    """
    stats = FeatureStatistics.of(points)
    if stats.count < 3:
        return points.limit(0).withColumns(
            dict.fromkeys(("x", "y", "x_share", "y_share"), F.lit(0.0))
        )
    scatter = scatter_matrix(points, stats.means)
    variances, components = np.linalg.eigh(scatter)
    projections, variance_ratios = {}, {}
    for axis, variance, component in zip("xy", variances[::-1], components.T[::-1]):
        signed_component = component * np.sign(component[np.abs(component).argmax()])
        projections[axis] = dot(
            stats.centred(F.col("features")), array_literal(signed_component)
        )
        ratio = (
            float(max(variance, 0) / scatter.trace()) if scatter.trace() > 0 else None
        )
        variance_ratios[f"{axis}_share"] = F.lit(ratio).cast("double")
    return points.withColumns(projections | variance_ratios)


def fill_missing_months(profiles: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Predict (station, month, temperature, humidity) for the absent months of partial profiles.

    Each set of absent months has its own ridge regression on the months that are present, trained
    on the complete profiles. All of them are solved from one scatter matrix.
    """
    complete_df = to_points(profiles)
    partial_df = partial_profiles(profiles)
    stats = FeatureStatistics.of(complete_df)
    models = []
    if stats.count:
        scatter = scatter_matrix(complete_df, stats.means)
        # There are at most 4094 combinations of missing months, which bounds this collect and the broadcast below.
        for (absent_months,) in partial_df.select("absent_months").distinct().collect():
            models += _fit_ridge_models(absent_months, stats.means, scatter, penalty)
    model_type = "struct<mean: double, weights: array<double>>"
    schema = "absent_months array<int>, month int, " + ", ".join(
        f"{name} {model_type}" for name in MEASURES
    )
    models_df = F.broadcast(
        create_small_dataframe(profiles.sparkSession, models, schema)
    )

    centred = F.transform(
        stats.centred(F.concat(*MEASURES)), lambda value: F.coalesce(value, F.lit(0.0))
    )
    observed_df = partial_df.select("station", "absent_months", centred.alias("known"))
    predictions = [
        (F.col(name)["mean"] + dot(F.col("known"), F.col(name)["weights"])).alias(name)
        for name in MEASURES
    ]
    return observed_df.join(models_df, "absent_months").select(
        "station", "month", *predictions
    )


def _fit_ridge_models(
    absent_months: list[int], means: np.ndarray, scatter: np.ndarray, penalty: float
) -> list[tuple]:
    """Return the training mean and the weights for the centred known values, per missing month and measure."""
    known = np.flatnonzero(~np.isin(np.arange(len(means)) % MONTHS + 1, absent_months))
    weights = np.zeros_like(scatter)
    weights[known] = np.linalg.solve(
        scatter[np.ix_(known, known)] + penalty * np.eye(len(known)), scatter[known]
    )
    feature_models = [
        {"mean": mean, "weights": column} for mean, column in zip(means, weights.T)
    ]
    return [
        (absent_months, month, *feature_models[month - 1 :: MONTHS])
        for month in absent_months
    ]
