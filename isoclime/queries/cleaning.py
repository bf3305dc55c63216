"""Queries that clean the archive and the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.plans import cleaning
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import load_table


def screen_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine out-of-range values and sensor spikes, and report monthly means of the remaining readings."""
    return cleaning.screen_archive(
        load_table(spark, tables, "observations"),
        new_work_folder(spark, "screened").path,
    )


def unify_station_names(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite the archive with canonical station names so that spelling variants share one profile."""
    return cleaning.unify_names(
        load_table(spark, tables, "observations"),
        new_work_folder(spark, "unified").path,
    )


def merge_duplicate_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Merge catalogue stations with near-duplicate profiles so that each site is counted once in clustering."""
    return cleaning.merge_catalogue(
        load_table(spark, tables, "station_profiles"),
        new_work_folder(spark, "sites").path,
    )
