"""Queries that replay a full table through a streaming job, stopping and restarting it mid-stream."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.operators.profiles import explode_slots, to_profiles
from isoclime.queries.inputs import presets
from isoclime.schemas import MEASURES
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import load_table
from isoclime.streaming.feed import LatestReadingsJob, MonthlyWindowJob, RecordAlertJob
from isoclime.streaming.kmeans import OnlineKMeans
from isoclime.streaming.readings import (
    LineIngestJob,
    MonthlyStatisticsJob,
    StationLabelsJob,
    StationMeansJob,
)
from isoclime.streaming.replay import replay_lines, replay_table


def stream_ingest_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest raw CSV files into a clean readings table as they arrive, quarantining malformed lines."""
    job = LineIngestJob(new_work_folder(spark, "ingest"))
    return replay_lines(job, load_table(spark, tables, "observation_lines"))


def stream_monthly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Update each station's monthly mean, minimum and maximum as readings arrive."""
    job = MonthlyStatisticsJob(new_work_folder(spark, "live-statistics"))
    return replay_table(job, load_table(spark, tables, "observations"))


def stream_station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Update each station's mean of yearly means as readings arrive."""
    job = StationMeansJob(new_work_folder(spark, "live-means"))
    return replay_table(job, load_table(spark, tables, "observations"))


def stream_assign_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each station a climate cluster once its profile is complete, and update it as readings arrive."""
    job = StationLabelsJob(
        new_work_folder(spark, "live-labels"), presets(spark, tables)
    )
    return replay_table(job, load_table(spark, tables, "observations"))


def stream_month_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute calendar-month means from the feed, closing each window one week after month end."""
    job = MonthlyWindowJob(new_work_folder(spark, "live-windows"))
    return replay_table(job, load_table(spark, tables, "observation_feed"))


def stream_feed_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest readings from a feed that contains duplicates, corrections and deletes."""
    job = LatestReadingsJob(new_work_folder(spark, "live-readings"))
    return replay_table(job, load_table(spark, tables, "observation_feed"))


def stream_record_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit an alert when an incoming reading is outside its station's historical range for that month."""
    job = RecordAlertJob(
        new_work_folder(spark, "alerts"), load_table(spark, tables, "observations")
    )
    return replay_table(job, load_table(spark, tables, "observation_feed"))


def stream_kmeans(spark: SparkSession, tables: str) -> DataFrame:
    """Run online k-means from the preset centroids and return the final model, one row per cluster and month."""
    job = OnlineKMeans(new_work_folder(spark, "live-centroids"), presets(spark, tables))
    model = replay_table(
        job, load_table(spark, tables, "station_profiles"), deliveries=4
    )
    return explode_slots(to_profiles(model)).select(
        "cluster_id", "month", *MEASURES, "members"
    )
