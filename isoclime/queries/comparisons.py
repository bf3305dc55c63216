"""Queries that evaluate climate clusters, compare clustering methods and track clusters across years."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.operators import comparisons, evaluation, kmeans, reports, years
from isoclime.operators.starts import default_presets
from isoclime.operators.statistics import calendar_month_means
from isoclime.plans.analysis import explain_climates
from isoclime.queries.inputs import catalogue_points, presets, usable_readings
from isoclime.schemas import ANNUAL
from isoclime.sources.folders import new_work_folder


def cluster_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each cluster's size, temperature, seasonality, compactness, and nearest and farthest stations."""
    points = catalogue_points(spark, tables)
    fit = kmeans.fit(points, presets(spark, tables))
    return reports.cluster_summary(fit.label(points), fit.centroids)


def cluster_silhouette(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's silhouette score, comparing its own cluster with the next nearest."""
    points = catalogue_points(spark, tables)
    return evaluation.silhouettes(
        kmeans.fit(points, presets(spark, tables)).label(points)
    )


def compare_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate the catalogue's cluster assignments under Manhattan and Euclidean distance."""
    return comparisons.compare_metrics(
        catalogue_points(spark, tables), presets(spark, tables)
    )


def compare_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each station's cluster assignment across mean, median, minimum and maximum profiles."""
    return comparisons.compare_statistics(
        usable_readings(spark, tables), presets(spark, tables)
    )


def compare_monthly_annual(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-tabulate clusters of monthly profiles and of long-term means to show the effect of seasonality."""
    return comparisons.compare_profile_kinds(
        usable_readings(spark, tables), presets(spark, tables), default_presets(ANNUAL)
    )


def cluster_stability(spark: SparkSession, tables: str) -> DataFrame:
    """Find stations whose cluster assignment depends on a single year, using leave-one-year-out refits."""
    return years.leave_one_year_out_stability(
        calendar_month_means(usable_readings(spark, tables)), presets(spark, tables)
    )


def yearly_cluster_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's cluster assignment per year and flag transitions between clusters."""
    return years.yearly_cluster_transitions(
        calendar_month_means(usable_readings(spark, tables)), presets(spark, tables)
    )


def cluster_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each cluster's temperature and humidity trends from its stations' yearly means."""
    return years.trends(
        calendar_month_means(usable_readings(spark, tables)), presets(spark, tables)
    )


def backtest_climates(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on years before 2021 and score centroids, station profiles and the network mean as predictors of later months."""
    return years.backtest(
        calendar_month_means(usable_readings(spark, tables)),
        presets(spark, tables),
        2021,
    )


def cluster_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Explain the fitted clusters with a few threshold rules and report the stations they misclassify."""
    output_path = new_work_folder(spark, "rules").path
    return explain_climates(
        catalogue_points(spark, tables), presets(spark, tables), output_path
    )
