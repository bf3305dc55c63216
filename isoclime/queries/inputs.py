"""Input loaders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.operators.centroids import Centroids, collect_centroids
from isoclime.operators.profiles import to_points
from isoclime.operators.readings import drop_missing
from isoclime.sources.folders import Folder
from isoclime.sources.lines import unpack_lines
from isoclime.sources.tables import load_table


def usable_readings(spark: SparkSession, tables: str) -> DataFrame:
    return drop_missing(load_table(spark, tables, "observations"))


def catalogue_points(spark: SparkSession, tables: str) -> DataFrame:
    """Load the catalogue's complete profiles as feature vectors."""
    return to_points(load_table(spark, tables, "station_profiles"))


def presets(spark: SparkSession, tables: str) -> Centroids:
    return collect_centroids(load_table(spark, tables, "preset_centroids"))


def unpack_raw_files(tables: str, work_dir: Folder) -> str:
    """Write the archived raw lines unchanged to a directory of CSV files and return its path."""
    path = (work_dir / "raw").path
    unpack_lines(load_table(work_dir.spark, tables, "observation_lines"), path)
    return path
