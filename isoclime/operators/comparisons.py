"""Sensitivity of the climate clusters to the distance metric, monthly statistic and profile kind."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import METRICS
from isoclime.operators import evaluation, kmeans
from isoclime.operators.centroids import (
    Centroids,
    assign_clusters,
    assign_clusters_by_model,
)
from isoclime.operators.profiles import annual_profiles, monthly_profiles, to_points
from isoclime.operators.statistics import (
    STATISTICS,
    all_monthly_stats,
    calendar_month_means,
    pool,
)
from isoclime.schemas import ANNUAL, MONTHLY
from isoclime.session import cached, run_concurrently, materialise


def compare_metrics(points: DataFrame, initial_centroids: Centroids) -> DataFrame:
    """Return station counts per pair of Manhattan and Euclidean clusters, with the adjusted Rand index."""
    with cached(points.select("features")) as features:
        fits = run_concurrently(
            points.sparkSession,
            *(
                partial(kmeans.fit, features, initial_centroids, metric)
                for metric in METRICS
            ),
        )
    labels = points.select("features")
    for fit in fits:
        labels = assign_clusters(labels, fit.centroids, fit.metric).withColumnRenamed(
            "cluster_id", f"{fit.metric}_cluster"
        )
    return evaluation.agreement(labels, "manhattan_cluster", "euclidean_cluster")


def compare_statistics(
    valid_readings: DataFrame, initial_centroids: Centroids
) -> DataFrame:
    """Return each station's cluster under each monthly statistic, and whether they all `agree`."""
    points = materialise(
        to_points(
            monthly_profiles(
                all_monthly_stats(valid_readings), ["station", "statistic"]
            )
        )
    )
    fits = kmeans.fit_many(
        points, dict.fromkeys(STATISTICS, initial_centroids), by="statistic"
    )
    labels = assign_clusters_by_model(
        points,
        "statistic",
        {statistic: fit.centroids for statistic, fit in fits.items()},
    )
    cluster_cols = {
        f"{name}_cluster": F.when(F.col("statistic") == name, F.col("cluster_id"))
        for name in STATISTICS
    }
    stations = labels.groupBy("station").agg(
        *(F.max(value).alias(name) for name, value in cluster_cols.items())
    )
    return stations.withColumn(
        "agree", F.least(*cluster_cols) == F.greatest(*cluster_cols)
    )


def compare_profile_kinds(
    valid_readings: DataFrame, monthly_init: Centroids, annual_init: Centroids
) -> DataFrame:
    """Return the distribution of each monthly cluster's stations across the clusters of long-run means."""
    monthly_means = materialise(calendar_month_means(valid_readings))

    def fit_and_assign(
        kind: str, profiles: DataFrame, initial_centroids: Centroids
    ) -> DataFrame:
        points = materialise(to_points(profiles, kind))
        labels = assign_clusters(
            points, kmeans.fit(points, initial_centroids).centroids
        )
        return labels.select("station", F.col("cluster_id").alias(f"{kind}_cluster"))

    monthly, annual = run_concurrently(
        valid_readings.sparkSession,
        partial(
            fit_and_assign,
            MONTHLY,
            monthly_profiles(pool(monthly_means, ["station", "month"]), month="month"),
            monthly_init,
        ),
        partial(
            fit_and_assign,
            ANNUAL,
            annual_profiles(pool(monthly_means, ["station", "year"])),
            annual_init,
        ),
    )
    return evaluation.overlap_shares(
        monthly.join(annual, "station"), "monthly_cluster", "annual_cluster"
    )
