"""Streaming jobs on raw lines and typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime import schemas
from isoclime.functions.values import YEAR_FIRST
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.profiles import month_slots, to_points
from isoclime.operators.readings import drop_missing, with_month
from isoclime.operators.statistics import (
    MONTHLY_SUMMARY,
    long_run_means,
    monthly_summary,
    period_stats,
)
from isoclime.schemas import ANNUAL
from isoclime.session import cached
from isoclime.sources.batch_tables import AppendTable, KeyedTable
from isoclime.sources.folders import Folder
from isoclime.sources.lines import rejected_lines
from isoclime.sources.observations import is_valid_line, parse_observation_lines
from isoclime.streaming.job import AggregateJob, StreamJob

# Number of hash buckets for tables looked up by station. Existing tables depend on this value.
NUM_STATION_BUCKETS = 16


class LineIngestJob(StreamJob):
    """Appends the valid lines of incoming CSV files to `readings` and the malformed ones to `quarantine`."""

    def __init__(self, folder: Folder, time_format: str = YEAR_FIRST):
        super().__init__(folder)
        self.time_format = time_format
        self.readings = AppendTable(folder / "readings", schemas.READING)
        self.quarantine = AppendTable(
            folder / "quarantine", "file_name string, line string, reason string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_observation_lines(stream_df, self.time_format)
        quarantine_columns = {
            name: F.when(F.col("reason").isNotNull(), F.col(name))
            for name in ("file_name", "line")
        }
        return parsed_df.withColumns(quarantine_columns)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            self.readings.append(batch_df.filter(is_valid_line()), batch)
            self.quarantine.append(rejected_lines(batch_df), batch)

    def result(self) -> DataFrame:
        return self.readings.read()


class MonthlyStatisticsJob(AggregateJob):
    """Maintains the count, mean, minimum and maximum for each station and month of the year."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = KeyedTable(
            folder / "statistics", MONTHLY_SUMMARY, ["station", "month"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return monthly_summary(drop_missing(stream_df))


class StationMeansJob(AggregateJob):
    """Maintains each station's mean of yearly means.

    Spark cannot chain two aggregations in update mode. The stream therefore maintains the yearly means,
    and each batch recomputes the long-run means of the stations it changed, reading only their buckets.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        bucket = F.pmod(F.hash("station"), F.lit(NUM_STATION_BUCKETS))
        self.table = KeyedTable(
            folder / "yearly",
            schemas.PERIOD_STATISTIC,
            ["station", "period"],
            part=bucket,
        )
        schema = "station string, temperature double, humidity double, years int"
        self.profiles = KeyedTable(folder / "profiles", schema, ["station"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return period_stats(drop_missing(stream_df), ANNUAL)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        super().store(batch_df, batch)
        changed_stations_df = self.table.changes.read_batches([batch]).select("station")
        self.profiles.upsert(
            long_run_means(self.table.read(matching=changed_stations_df)), batch
        )

    def result(self) -> DataFrame:
        return self.profiles.read()


class StationLabelsJob(AggregateJob):
    """Assigns a station to a cluster once it has readings in all 12 months, and updates the label as more arrive."""

    def __init__(self, folder: Folder, centroids: Centroids):
        super().__init__(folder)
        self.centroids = centroids
        schema = "station string, readings long, cluster_id long, distance double"
        self.table = KeyedTable(folder / "labels", schema, ["station"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        means = month_slots(
            lambda measure, in_month: F.avg(F.when(in_month, F.col(measure))), "month"
        )
        profiles_df = (
            with_month(drop_missing(stream_df))
            .groupBy("station")
            .agg(F.count("*").alias("readings"), *means)
        )
        return assign_clusters(to_points(profiles_df), self.centroids)
