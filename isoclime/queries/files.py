"""Queries that read, validate and write the text formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime import schemas
from isoclime.functions.values import DAY_FIRST
from isoclime.operators.profiles import explode_slots
from isoclime.operators.reports import model_scores
from isoclime.plans import stages
from isoclime.plans.archive import IncrementalFileLoader
from isoclime.queries.inputs import presets, unpack_raw_files
from isoclime.schemas import ANNUAL, KINDS, MEASURES
from isoclime.session import run_concurrently
from isoclime.sources import keyed_text
from isoclime.sources.folders import new_work_folder
from isoclime.sources.lines import accepted, read_lines, rejected_lines
from isoclime.sources.models import (
    model_folder,
    read_model_lines,
    parse_saved_centroids,
)
from isoclime.sources.observations import is_valid_line, parse_observation_lines
from isoclime.sources.tables import load_table, save_table


def read_observations(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Parse valid and missing-value raw lines into typed readings, mapping the missing-value marker to null."""
    parsed = parse_observation_lines(load_table(spark, tables, "observation_lines"))
    return accepted(parsed, strict).select("line_id", *schemas.READING.names)


def read_observations_day_first(spark: SparkSession, tables: str) -> DataFrame:
    """Recover readings whose timestamps were exported in day-first format."""
    parsed = parse_observation_lines(
        load_table(spark, tables, "observation_lines"), DAY_FIRST
    )
    return parsed.filter(is_valid_line()).select("line_id", *schemas.READING.names)


def quarantine_observation_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine every raw line that would fail a strict run, with its rejection reason, for later repair."""
    malformed = rejected_lines(
        parse_observation_lines(load_table(spark, tables, "observation_lines"))
    )
    return save_table(malformed, new_work_folder(spark, "quarantine").path)


def load_observation_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load valid files into a readings table and return a load report covering every file.

    All files are submitted twice to simulate a duplicate delivery; the report shows that loading is idempotent.
    """
    lines = load_table(spark, tables, "observation_lines")
    loader = IncrementalFileLoader(new_work_folder(spark, "readings"))
    loader.load(lines)
    return loader.load(lines)


def read_period_stats(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Parse the valid lines of monthly and yearly statistics files into typed records."""
    parsed = keyed_text.parse_period_lines(load_table(spark, tables, "period_lines"))
    return accepted(parsed, strict).select(
        "line_id", "kind", *schemas.PERIOD_STATISTIC.names
    )


def read_profiles(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Parse the valid lines of monthly and annual profile files into one row per slot."""
    profiles = accepted(
        keyed_text.parse_profile_lines(load_table(spark, tables, "profile_lines")),
        strict,
    )
    return explode_slots(profiles, "slot").select(
        "line_id", "slot", "kind", "station", *MEASURES
    )


def read_centroids(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Return the saved centroids of every model, one row per slot."""
    centroids = parse_saved_centroids(
        load_table(spark, tables, "centroid_lines"), strict
    )
    return explode_slots(centroids, "slot").select(
        "model", "cluster_id", "slot", "kind", *MEASURES
    )


def write_period_stats(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Aggregate raw CSV files into files of monthly and yearly means."""
    work_folder = new_work_folder(spark, "period-stats")
    paths = stages.make_period_stats(
        read_lines(spark, unpack_raw_files(tables, work_folder)),
        work_folder.path,
        strict=strict,
    )
    statistics_dfs = [
        keyed_text.read_period_stats(spark, path, kind, strict=True).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, statistics_dfs)


def write_profiles(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Write a profile file from monthly statistics files and return one row per station and month."""
    lines = load_table(spark, tables, "period_lines")
    path = stages.make_profiles(
        lines, new_work_folder(spark, "profiles").path, strict=strict
    )
    return explode_slots(keyed_text.read_profiles(spark, path, strict=True))


def write_annual_profiles(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Aggregate yearly statistics files into a file of long-term means per station."""
    lines = load_table(spark, tables, "period_lines")
    path = stages.make_profiles(
        lines, new_work_folder(spark, "annual-profiles").path, ANNUAL, strict
    )
    return explode_slots(
        keyed_text.read_profiles(spark, path, ANNUAL, strict=True)
    ).select("station", *MEASURES)


def write_centroids(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Run one k-means iteration for each saved model on the profile files of its kind and save the new centroids."""
    work_folder = new_work_folder(spark, "centroids")
    input_dfs = load_table(spark, tables, "centroid_lines"), load_table(
        spark, tables, "profile_lines"
    )

    def update_models(kind: str) -> DataFrame:
        steps = stages.update_saved_models(
            *input_dfs, (work_folder / kind).path, kind, strict
        )
        paths = {
            model: model_folder(work_folder / kind / stages.CENTROIDS, model).path
            for model in steps
        }
        saved_centroids = parse_saved_centroids(
            keyed_text.filter_by_kind(read_model_lines(spark, paths), kind), strict=True
        )
        return saved_centroids.join(model_scores(spark, steps), ["model", "cluster_id"])

    centroids = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(update_models, kind) for kind in KINDS)),
    )
    member_count = F.col("stations").alias("members")
    return explode_slots(centroids, "slot").select(
        "model", "cluster_id", "slot", *MEASURES, member_count
    )


def write_members(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Assign monthly profiles to the preset centroids and write each cluster's list of stations."""
    lines = load_table(spark, tables, "profile_lines")
    path = stages.make_members(
        lines,
        presets(spark, tables),
        new_work_folder(spark, "members").path,
        strict=strict,
    )
    return keyed_text.read_members(spark, path, strict=True)
