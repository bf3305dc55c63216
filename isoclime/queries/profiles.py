"""Queries that build and reshape climate profiles and impute their missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.operators import linear, profiles
from isoclime.operators.statistics import period_stats
from isoclime.queries.inputs import catalogue_points, usable_readings
from isoclime.schemas import MEASURES, MONTHLY
from isoclime.sources.folders import new_work_folder
from isoclime.sources.keyed_text import filter_by_kind, parse_profile_lines
from isoclime.sources.lines import accepted
from isoclime.sources.tables import load_table, save_table


def monthly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Save each station's January-to-December means as a profile table, with nulls for missing months."""
    station_profiles = profiles.monthly_profiles(
        period_stats(usable_readings(spark, tables))
    )
    saved_profiles = save_table(
        station_profiles, new_work_folder(spark, "profiles").path
    )
    monthly_rows = profiles.explode_slots(
        saved_profiles.withColumn("complete", profiles.is_complete())
    )
    return monthly_rows.select("station", "month", *MEASURES, "complete")


def exclude_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Save the catalogue without the excluded stations and return the remaining station IDs."""
    catalogue = load_table(spark, tables, "station_profiles")
    excluded = load_table(spark, tables, "excluded_stations")
    filtered_profiles = profiles.exclude_stations(catalogue, excluded)
    return save_table(
        filtered_profiles, new_work_folder(spark, "kept-profiles").path
    ).select("station")


def profile_to_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Return the catalogue in wide format, with 24 named columns in place of the two arrays."""
    return profiles.to_wide(load_table(spark, tables, "station_profiles"))


def to_features(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the clustering feature vectors to one row per position: temperatures at 0 to 11, then humidities."""
    return catalogue_points(spark, tables).select(
        "station", F.posexplode("features").alias("position", "value")
    )


def merge_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert newer monthly profiles into the catalogue, save the result and return one row per station and month."""
    updates = accepted(
        parse_profile_lines(
            filter_by_kind(load_table(spark, tables, "profile_lines"), MONTHLY)
        )
    )
    merged = profiles.upsert_profiles(
        load_table(spark, tables, "station_profiles"), updates
    )
    saved_profiles = save_table(merged, new_work_folder(spark, "merged-profiles").path)
    monthly_rows = profiles.explode_slots(
        saved_profiles.withColumns(
            {name: profiles.finite_slots(name) for name in MEASURES}
        )
    )
    return monthly_rows.select("station", "month", "status", *MEASURES)


def profile_components(spark: SparkSession, tables: str) -> DataFrame:
    """Project the station profiles onto their first two principal components."""
    return linear.project_onto_principal_components(
        catalogue_points(spark, tables)
    ).drop("features")


def fill_missing_months(spark: SparkSession, tables: str) -> DataFrame:
    """Impute the missing months of incomplete profiles using a model fitted on the complete ones."""
    return linear.fill_missing_months(load_table(spark, tables, "station_profiles"))
