"""Queries that clean and summarise the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from isoclime.operators import readings, statistics
from isoclime.queries.inputs import usable_readings
from isoclime.schemas import ANNUAL, MEASURES, MONTHLY
from isoclime.sources.tables import load_table


def drop_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the usable readings with their month of the year and calendar year."""
    return readings.with_year(readings.with_month(usable_readings(spark, tables)))


def with_month(spark: SparkSession, tables: str) -> DataFrame:
    """Return the usable readings with their month of the year as `period`."""
    return readings.with_month(usable_readings(spark, tables), "period")


def with_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the usable readings with their calendar year as `period`."""
    return readings.with_year(usable_readings(spark, tables), "period")


def monthly_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean temperature and humidity per station and month of the year."""
    return _aggregate_monthly(spark, tables, "mean")


def monthly_median(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact median temperature and humidity per station and month of the year."""
    return _aggregate_monthly(spark, tables, "median")


def monthly_min(spark: SparkSession, tables: str) -> DataFrame:
    """Compute minimum temperature and humidity per station and month of the year."""
    return _aggregate_monthly(spark, tables, "min")


def monthly_max(spark: SparkSession, tables: str) -> DataFrame:
    """Compute maximum temperature and humidity per station and month of the year."""
    return _aggregate_monthly(spark, tables, "max")


def monthly_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's minimum and maximum per station and month of the year in a single scan."""
    min_max_columns = [
        f"{statistic}_{measure}" for measure in MEASURES for statistic in ("min", "max")
    ]
    return statistics.monthly_summary(usable_readings(spark, tables)).select(
        "station", "month", *min_max_columns
    )


def monthly_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate monthly medians within a small rank error, using a single scan and fixed memory per group."""
    return statistics.approximate_monthly_medians(usable_readings(spark, tables))


def yearly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean temperature and humidity per station and calendar year."""
    return statistics.period_stats(
        usable_readings(spark, tables), ANNUAL
    ).withColumnRenamed("period", "year")


def station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's long-term climate as the unweighted mean of its yearly means."""
    return statistics.long_run_means(yearly_means(spark, tables))


def monthly_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each calendar month's deviation from the station's baseline for that month of the year."""
    return statistics.monthly_anomalies(usable_readings(spark, tables))


def station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report per station how many readings cleaning drops and whether the rest suffice for monthly clustering."""
    return readings.station_coverage(load_table(spark, tables, "observations"))


def repeated_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much duplicate readings bias each monthly mean, since none of the statistics deduplicate."""
    return readings.summarise_duplicate_readings(usable_readings(spark, tables))


def _aggregate_monthly(spark: SparkSession, tables: str, statistic: str) -> DataFrame:
    monthly_stats = statistics.period_stats(
        usable_readings(spark, tables), MONTHLY, statistic
    )
    return monthly_stats.withColumnRenamed("period", "month")
