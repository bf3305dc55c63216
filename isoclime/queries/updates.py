"""Queries that apply the change feed to the archive, its statistics and its climate clusters."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.operators.feed import apply_messages, get_latest_messages
from isoclime.operators.profiles import monthly_mean_points
from isoclime.plans.archive import MonthlyStatisticsStore, merge_feed
from isoclime.plans.refits import ClimateModelStore
from isoclime.queries.inputs import presets
from isoclime.session import materialise
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import load_table


def merge_observation_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes with the archive and write the result."""
    return merge_feed(
        *_load_archive_and_feed(spark, tables), new_work_folder(spark, "merge").path
    )


def refresh_monthly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Store the archive's monthly statistics, then incrementally refresh the months affected by the feed."""
    archive, feed = _load_archive_and_feed(spark, tables)
    stats_store = MonthlyStatisticsStore(new_work_folder(spark, "statistics"))
    stats_store.build(archive)
    stats_store.refresh(archive, feed)
    return stats_store.table.read()


def recluster_warm_start(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the archive, apply the feed, refit with a warm start, and flag stations that changed cluster."""
    archive, feed = _load_archive_and_feed(spark, tables)
    model_store = ClimateModelStore(new_work_folder(spark, "climates"))
    model_store.fit(monthly_mean_points(archive), presets(spark, tables))
    merged = apply_messages(archive, materialise(get_latest_messages(feed)))
    return model_store.fit(monthly_mean_points(merged))


def _load_archive_and_feed(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables, "observations"), load_table(
        spark, tables, "observation_feed"
    )
