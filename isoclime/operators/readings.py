"""Clean readings, derive period columns and report on data quality."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.errors import require_choice
from isoclime.functions.values import finite_or_null, is_finite
from isoclime.operators.grouping import estimate_key_counts, skew_aware_join
from isoclime.schemas import KINDS, MEASURES, MONTHLY, MONTHS
from isoclime.session import shuffle_partitions

# Hash aggregation by timestamp uses about 400 bytes per reading, so this many readings need about 100 MB per task.
GROUPED_PER_TASK = 250_000

_CALENDAR_MONTH = ["station", "calendar_month"]


def is_usable() -> Column:
    """Check that a reading has a station, a timestamp and two finite measures. Ranges are not validated."""
    has_keys = F.col("station").isNotNull() & F.col("ts").isNotNull()
    return has_keys & is_finite(F.col("temperature")) & is_finite(F.col("humidity"))


def drop_missing(readings: DataFrame) -> DataFrame:
    """Keep only usable readings. One invalid measure drops the whole row; duplicates are preserved."""
    return readings.filter(is_usable())


def period_column(kind: str) -> Column:
    """Return a reading's month of the year (all years pooled) or its calendar year, depending on `kind`."""
    return (
        F.month("ts")
        if require_choice("kind", kind, KINDS) == MONTHLY
        else F.year("ts")
    )


def with_month(readings: DataFrame, name: str = "month") -> DataFrame:
    return readings.withColumn(name, F.month("ts"))


def with_year(readings: DataFrame, name: str = "year") -> DataFrame:
    return readings.withColumn(name, F.year("ts"))


def station_coverage(readings: DataFrame) -> DataFrame:
    """Summarise raw readings per station: missing-value counts and the time coverage of usable readings.

    Grouping by year first, with months in a bitmask, counts years and months without a distinct aggregate.
    """
    usable_ts = F.when(is_usable(), F.col("ts"))
    station_readings = readings.filter(F.col("station").isNotNull()).withColumn(
        "ts", usable_ts
    )
    yearly_stats = station_readings.groupBy("station", F.year("ts").alias("year")).agg(
        F.count("*").alias("readings"),
        *(
            F.count_if(finite_or_null(F.col(name)).isNull()).alias(f"no_{name}")
            for name in MEASURES
        ),
        F.count("ts").alias("usable"),
        F.bit_or(F.expr("shiftleft(1, month(ts))")).alias("month_bits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    coverage = yearly_stats.groupBy("station").agg(
        *(
            F.sum(name).alias(name)
            for name in ("readings", "no_temperature", "no_humidity", "usable")
        ),
        F.coalesce(F.bit_count(F.bit_or("month_bits")), F.lit(0)).alias("months"),
        F.count("year").cast("int").alias("years"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return coverage.withColumn("clusterable", F.col("months") == MONTHS)


def summarise_duplicate_readings(usable_df: DataFrame) -> DataFrame:
    """Report the station-months with duplicate timestamps and the resulting bias in their means.

    The bias is the mean over all readings minus the mean of per-timestamp means. A conflict is a timestamp
    whose readings differ. The input is scanned once up front to size the partitions.
    """
    bias_cols = [
        (F.sum(name) / F.sum("copies") - F.avg(F.col(name) / F.col("copies"))).alias(
            f"{name}_bias"
        )
        for name in MEASURES
    ]
    by_station_month = with_month(_aggregate_by_timestamp(usable_df)).groupBy(
        "station", "month"
    )
    return by_station_month.agg(
        F.sum("copies").alias("readings"),
        F.count("*").alias("moments"),
        F.count_if("conflict").alias("conflicts"),
        *bias_cols,
    ).filter(F.col("readings") > F.col("moments"))


def _aggregate_by_timestamp(usable_df: DataFrame) -> DataFrame:
    """Return the row count (`copies`), a `conflict` flag and each measure's sum per station and timestamp.

    Duplicates are rare, so map-side aggregation would hold a whole input split in memory for no benefit.
    Rows are instead repartitioned by calendar month, which also keeps the later shuffle of monthly sums small.
    Only skewed months too large for one task, e.g. from a stuck clock, are aggregated before the shuffle.
    """
    keyed_df = usable_df.withColumn("calendar_month", F.trunc("ts", "month"))
    key_counts = estimate_key_counts(keyed_df, _CALENDAR_MONTH)
    total_rows, max_group_size = (
        key_counts.agg(F.sum("rows"), F.max("rows")).fillna(0).first()
    )
    if total_rows <= GROUPED_PER_TASK:
        return _combine_copies(usable_df, ["station"])

    num_partitions = max(
        shuffle_partitions(usable_df.sparkSession), ceil(total_rows / GROUPED_PER_TASK)
    )
    if max_group_size <= GROUPED_PER_TASK:
        return _combine_copies(
            keyed_df.repartition(num_partitions, *_CALENDAR_MONTH), _CALENDAR_MONTH
        )

    skewed_keys = key_counts.filter(F.col("rows") > GROUPED_PER_TASK).select(
        *_CALENDAR_MONTH
    )
    non_skewed_df, skewed_df = (
        skew_aware_join(keyed_df, skewed_keys, _CALENDAR_MONTH, how)
        for how in ("left_anti", "left_semi")
    )
    aggregated_df = _combine_copies(
        non_skewed_df.repartition(num_partitions, *_CALENDAR_MONTH), _CALENDAR_MONTH
    )
    return aggregated_df.unionByName(_combine_copies(skewed_df, ["station"]))


def _combine_copies(readings: DataFrame, keys: list[str]) -> DataFrame:
    has_conflict = (F.min("temperature") != F.max("temperature")) | (
        F.min("humidity") != F.max("humidity")
    )
    aggregated_df = readings.groupBy(*keys, "ts").agg(
        F.count("*").alias("copies"),
        has_conflict.alias("conflict"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )
    return aggregated_df.drop("calendar_month")
