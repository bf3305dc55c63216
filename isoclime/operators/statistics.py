"""Statistics of usable readings per station and period.

Each measure is aggregated independently and all readings have equal weight. Spark performs partial
aggregation before the shuffle, so skew towards one station does not cause a bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isoclime.errors import require_choice
from isoclime.operators.quantiles import exact_quantiles
from isoclime.operators.readings import period_column, with_month, with_year
from isoclime.schemas import MEASURES, MONTHLY
from isoclime.session import materialise

STATISTICS = ("mean", "median", "min", "max")
_MERGEABLE = {"mean": F.avg, "min": F.min, "max": F.max}

MONTHLY_SUMMARY = "station string, month int, readings long, " + ", ".join(
    f"{statistic}_{measure} double" for measure in MEASURES for statistic in _MERGEABLE
)


def summarise(
    readings: DataFrame, keys: Sequence[str], statistic: str = "mean"
) -> DataFrame:
    """Group by `keys` and return the statistic for each measure, plus the `readings` count."""
    if require_choice("statistic", statistic, STATISTICS) == "median":
        return exact_quantiles(readings, keys, MEASURES, 0.5).withColumnRenamed(
            "count", "readings"
        )
    agg_exprs = [_MERGEABLE[statistic](measure).alias(measure) for measure in MEASURES]
    return readings.groupBy(*keys).agg(*agg_exprs, F.count("*").alias("readings"))


def period_stats(
    readings: DataFrame, kind: str = MONTHLY, statistic: str = "mean"
) -> DataFrame:
    """(station, period, temperature, humidity, readings) per month of the year or per calendar year."""
    return summarise(
        readings.withColumn("period", period_column(kind)),
        ["station", "period"],
        statistic,
    )


def monthly_summary(readings: DataFrame) -> DataFrame:
    """Compute count, mean, min and max per station and month of the year. Supports streaming DataFrames."""
    agg_exprs = [
        agg_func(measure).alias(f"{statistic}_{measure}")
        for measure in MEASURES
        for statistic, agg_func in _MERGEABLE.items()
    ]
    return (
        with_month(readings)
        .groupBy("station", "month")
        .agg(F.count("*").alias("readings"), *agg_exprs)
    )


def all_monthly_stats(readings: DataFrame) -> DataFrame:
    """(statistic, station, period, temperature, humidity) for all four statistics, in two scans."""
    summary = materialise(
        monthly_summary(readings).withColumnsRenamed(
            {"month": "period", "readings": "count"}
        )
    )
    stat_structs = [
        F.struct(
            F.lit(name).alias("statistic"),
            *(F.col(f"{name}_{measure}").alias(measure) for measure in MEASURES),
        )
        for name in _MERGEABLE
    ]
    mergeable = summary.select("station", "period", F.inline(F.array(*stat_structs)))
    medians = exact_quantiles(
        with_month(readings, "period"),
        ["station", "period"],
        MEASURES,
        0.5,
        sizes=summary,
    )
    return mergeable.unionByName(
        medians.drop("count").withColumn("statistic", F.lit("median"))
    )


def approximate_monthly_medians(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate monthly medians in one scan using mergeable sketches, with relative rank error at most `rank_error`."""
    medians = [
        F.percentile_approx(measure, 0.5, round(1 / rank_error)).alias(measure)
        for measure in MEASURES
    ]
    return (
        with_month(readings)
        .groupBy("station", "month")
        .agg(*medians, F.count("*").alias("readings"))
    )


def long_run_means(yearly_means: DataFrame) -> DataFrame:
    """Average each station's yearly means, giving sparse and complete years equal weight."""
    means = [F.avg(measure).alias(measure) for measure in MEASURES]
    return yearly_means.groupBy("station").agg(
        *means, F.count("*").cast("int").alias("years")
    )


def calendar_month_means(readings: DataFrame) -> DataFrame:
    """Compute means per station, year and month, the base grain that `pool` rolls up."""
    return summarise(with_year(with_month(readings)), ["station", "year", "month"])


def pool(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up means to `keys`, weighted by reading count. `parts` is the number of input rows per group."""
    weighted_means = [
        (F.sum(F.col(name) * F.col("readings")) / F.sum("readings")).alias(name)
        for name in MEASURES
    ]
    return means.groupBy(*keys).agg(
        *weighted_means,
        F.sum("readings").alias("readings"),
        F.count("*").alias("parts"),
    )


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """Compute each calendar month's deviation from the station's mean for that month across all years."""
    month_window = Window.partitionBy("station", "month")
    reading_count = F.col("readings")
    anomalies = [
        (
            F.col(name)
            - F.sum(F.col(name) * reading_count).over(month_window)
            / F.sum(reading_count).over(month_window)
        ).alias(f"{name}_anomaly")
        for name in MEASURES
    ]
    return calendar_month_means(readings).select(
        "station", "year", "month", reading_count, *anomalies
    )
