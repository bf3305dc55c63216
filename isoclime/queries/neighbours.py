"""Queries for nearest-neighbour search and outlier detection on stations."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.operators import neighbours, outliers
from isoclime.operators.profiles import monthly_mean_points
from isoclime.plans import stages
from isoclime.plans.analysis import screen_profiles
from isoclime.queries.inputs import catalogue_points, presets
from isoclime.schemas import MONTHLY
from isoclime.session import run_concurrently
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import load_table


def similar_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Find each catalogued station's ten nearest neighbours by climate profile."""
    return neighbours.find_similar_stations(catalogue_points(spark, tables))


def similar_stations_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each station's ten nearest neighbours, trading a little recall for far fewer comparisons."""
    return neighbours.find_similar_stations(
        catalogue_points(spark, tables), exact=False
    )


def climate_analogues(spark: SparkSession, tables: str) -> DataFrame:
    """For each station with observations, find the catalogued station with the most similar climate."""
    observed_points = monthly_mean_points(load_table(spark, tables, "observations"))
    return neighbours.find_analogues(observed_points, catalogue_points(spark, tables))


def lof_outliers(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Detect outliers in monthly profile files by Local Outlier Factor (LOF), flagging the top 5%."""
    scores, _ = _screen_outliers(spark, tables, exact=True, strict=strict)
    return scores


def lof_outliers_approx(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Detect outliers as in `lof_outliers`, using approximate nearest neighbours."""
    scores, _ = _screen_outliers(spark, tables, exact=False, strict=strict)
    return scores


def outlier_view(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Return the outlier plot data: each profile line's 24 features with its score and label."""
    _, plot_data = _screen_outliers(spark, tables, exact=True, strict=strict)
    return plot_data


def outlier_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and LOF score range for inliers and for outliers."""
    return outliers.outlier_counts(lof_outliers(spark, tables))


def lof_new_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Score the profile lines of uncatalogued stations against the catalogue and flag outliers."""
    lines = load_table(spark, tables, "profile_lines")
    catalogue = load_table(spark, tables, "station_profiles")
    model, new_points = run_concurrently(
        spark,
        lambda: outliers.OutlierModel(catalogue_points(spark, tables)),
        lambda: stages.parse_profile_points(
            lines, MONTHLY, new_work_folder(spark, "quarantine"), excluded=catalogue
        ),
    )
    return model.score_new(new_points)


def cluster_without_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Fit clusters on inliers only, then label every station, including outliers."""
    return outliers.cluster_without_outliers(
        catalogue_points(spark, tables), presets(spark, tables)
    )


def _screen_outliers(
    spark: SparkSession, tables: str, exact: bool, strict: bool
) -> tuple[DataFrame, DataFrame]:
    lines = load_table(spark, tables, "profile_lines")
    excluded = load_table(spark, tables, "excluded_stations")
    output_path = new_work_folder(spark, "outliers").path
    return screen_profiles(
        lines, output_path, excluded=excluded, exact=exact, strict=strict
    )
