"""Climate trends and cluster stability across calendar years.

All functions take the output of `calendar_month_means`, so the readings are scanned once regardless of
the number of years. A station's year is *complete* if it has readings in all 12 months.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoclime.functions.values import all_finite
from isoclime.functions.vectors import array_literal
from isoclime.operators import kmeans
from isoclime.operators.centroids import (
    Centroids,
    assign_clusters,
    assign_clusters_by_model,
)
from isoclime.operators.profiles import monthly_profiles, to_features, to_points
from isoclime.operators.statistics import pool
from isoclime.schemas import MEASURES, MONTHS
from isoclime.session import materialise

MIN_TREND_YEARS = 3

# Identifies the baseline fit, which holds out no year; no timestamp has this year.
_NO_YEAR_SENTINEL = -1_000_000


def yearly_cluster_transitions(
    monthly_means: DataFrame, centroids: Centroids
) -> DataFrame:
    """Return each complete year's cluster alongside that of the station's previous complete year."""
    profiles = monthly_profiles(
        monthly_means.repartition("station"), ["station", "year"], "month"
    )
    labels = assign_clusters(to_points(profiles), centroids).drop("features")
    station_window = Window.partitionBy("station").orderBy("year")
    with_previous = labels.withColumns(
        {
            "previous_year": F.lag("year").over(station_window),
            "previous_cluster": F.lag("cluster_id").over(station_window),
        }
    )
    return with_previous.withColumn(
        "moved", (F.col("previous_cluster") != F.col("cluster_id")).eqNullSafe(True)
    )


def leave_one_year_out_stability(
    monthly_means: DataFrame, initial_centroids: Centroids
) -> DataFrame:
    """Measure each station's cluster stability by refitting with each year held out, using shared scans.

    `fits` counts the refits in which the station still has 12 months, and `agreeing` counts those that
    assign it the same `cluster_id` as the baseline fit on all years.
    """
    monthly_means = materialise(monthly_means)
    held_out_years = [
        _NO_YEAR_SENTINEL,
        *sorted(row.year for row in monthly_means.select("year").distinct().collect()),
    ]
    # Repartition by station once so that all the aggregations and the join share a single shuffle.
    monthly_means = monthly_means.repartition("station")
    baseline = to_points(
        monthly_profiles(pool(monthly_means, ["station", "month"]), month="month")
    )
    overrides = to_features(
        monthly_profiles(
            _leave_one_year_out_means(monthly_means), ["station", "year"], "month"
        )
    )
    overrides_by_year = overrides.groupBy("station").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "features"))).alias(
            "changes"
        )
    )

    folds = baseline.join(overrides_by_year, "station").withColumn(
        "left_out", F.explode(F.lit(held_out_years))
    )
    fold_features = F.zip_with(
        F.col("changes")[F.col("left_out")],
        "features",
        lambda new, old: F.coalesce(new, old),
    )
    points = folds.select(
        "station", "left_out", F.coalesce(fold_features, "features").alias("features")
    )
    points = materialise(points).filter(all_finite(F.col("features")))

    fits = kmeans.fit_many(
        points, dict.fromkeys(held_out_years, initial_centroids), by="left_out"
    )
    labels = assign_clusters_by_model(
        points, "left_out", {year: fit.centroids for year, fit in fits.items()}
    )
    is_baseline = F.col("left_out") == _NO_YEAR_SENTINEL
    cluster_id = F.col("cluster_id")
    stations = labels.groupBy("station").agg(
        F.max(F.when(is_baseline, cluster_id)).alias("cluster_id"),
        F.collect_list(F.when(~is_baseline, cluster_id)).alias("one_per_year"),
    )
    return stations.select(
        "station",
        "cluster_id",
        F.size("one_per_year").alias("fits"),
        F.size(
            F.filter(
                "one_per_year", lambda fold_cluster_id: fold_cluster_id == cluster_id
            )
        ).alias("agreeing"),
    )


def _leave_one_year_out_means(monthly_means: DataFrame) -> DataFrame:
    """For each calendar month, return that month's weighted means over all other years, or NaN if there are none."""

    def sum_other_years(value: Column) -> Column:
        # Sum earlier and later years separately: subtracting a huge outlier from the total causes catastrophic cancellation.
        windows = (
            Window.partitionBy("station", "month").orderBy(order)
            for order in (F.asc("year"), F.desc("year"))
        )
        earlier, later = (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for window in windows
        )
        return F.coalesce(earlier + later, earlier, later)

    reading_count = F.col("readings")
    means = {
        name: F.try_divide(
            sum_other_years(F.col(name) * reading_count), sum_other_years(reading_count)
        )
        for name in MEASURES
    }
    return monthly_means.withColumns(
        {name: F.coalesce(mean, F.lit(math.nan)) for name, mean in means.items()}
    )


def trends(
    monthly_means: DataFrame,
    initial_centroids: Centroids,
    min_years: int = MIN_TREND_YEARS,
) -> DataFrame:
    """Return each measure's mean yearly slope per cluster, over stations with at least `min_years` complete years."""
    monthly_means = materialise(monthly_means)
    points = materialise(
        to_points(
            monthly_profiles(pool(monthly_means, ["station", "month"]), month="month")
        )
    )
    labels = (
        kmeans.fit(points, initial_centroids)
        .label(points)
        .select("station", "cluster_id")
    )

    complete_years = pool(monthly_means, ["station", "year"]).filter(
        F.col("parts") == MONTHS
    )
    slopes = complete_years.groupBy("station").agg(
        F.count("*").alias("years"),
        *(F.regr_slope(name, "year").alias(name) for name in MEASURES),
    )
    return (
        slopes.filter(F.col("years") >= min_years)
        .join(labels, "station")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("stations"),
            *(F.avg(name).alias(f"{name}_slope") for name in MEASURES),
        )
    )


def backtest(
    monthly_means: DataFrame, initial_centroids: Centroids, first_test_year: int
) -> DataFrame:
    """Fit on the years before `first_test_year` and evaluate monthly predictions on the remaining years.

    A *case* is one calendar month of a clustered station. Returns the mean absolute errors per
    cluster and `predictor`: the station's own profile, its cluster's centroid, and the
    network's mean profile.
    """
    monthly_means = materialise(monthly_means)
    train_df = monthly_means.filter(F.col("year") < first_test_year)
    test_df = monthly_means.filter(F.col("year") >= first_test_year)
    points = materialise(
        to_points(monthly_profiles(pool(train_df, ["station", "month"]), month="month"))
    )
    last_step = kmeans.fit(points, initial_centroids).last
    centroids = F.map_from_arrays(
        array_literal(np.array(initial_centroids.ids)),
        array_literal(last_step.before.vectors),
    )
    profiles = {
        "station": F.col("features"),
        "cluster": centroids[F.col("cluster_id")],
        "network": array_literal(
            last_step.members
            @ last_step.after.vectors
            / max(last_step.members.sum(), 1)
        ),
    }

    def compute_absolute_errors(profile: Column) -> list[Column]:
        predicted = {
            name: profile[index * MONTHS + F.col("month") - 1]
            for index, name in enumerate(MEASURES)
        }
        return [
            F.abs(F.col(name) - value).alias(name) for name, value in predicted.items()
        ]

    error_structs = F.array(
        *(
            F.struct(F.lit(name).alias("predictor"), *compute_absolute_errors(profile))
            for name, profile in profiles.items()
        )
    )
    errors = test_df.join(assign_clusters(points, last_step.before), "station").select(
        "cluster_id", F.inline(error_structs)
    )
    return errors.groupBy("predictor", "cluster_id").agg(
        F.count("*").alias("cases"),
        *(F.avg(name).alias(f"{name}_error") for name in MEASURES),
    )
