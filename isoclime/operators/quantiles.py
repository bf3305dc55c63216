"""Exact quantiles for groups of any size.

A quantile lies at the zero-based rank `fraction * (n - 1)` and is linearly interpolated between the two
nearest values. For the median of an even count, that is the mean of the middle two.

Group sizes are computed first. Small groups are sorted within an aggregate. Large groups are never
shuffled to a single task: their quantiles are found by iteratively refining a distributed histogram.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoclime.functions.values import is_finite
from isoclime.operators.grouping import group_with_hash, skew_aware_join
from isoclime.session import materialise

SMALL_GROUP_ROWS = 250_000
HISTOGRAM_BINS = 2_048


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fraction: float,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each group's keys, the quantile of each of `columns` under its original name, and `count`.

    Values must be finite. Pass precomputed `sizes` (the keys and `count`) to avoid a scan.
    """
    group_key = F.struct(*keys).alias("group")
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    large_groups = materialise(
        sizes.filter(F.col("count") > SMALL_GROUP_ROWS).select(group_key)
    )
    if large_groups.isEmpty():
        return sorted_quantiles(rows, keys, columns, fraction)

    keyed_df = rows.select(group_key, *keys, *columns)
    small_group_quantiles = sorted_quantiles(
        skew_aware_join(keyed_df, large_groups, ["group"], "left_anti"),
        keys,
        columns,
        fraction,
    )

    large_group_counts = count_values(
        skew_aware_join(keyed_df, large_groups, ["group"], "left_semi"),
        ["group"],
        columns,
    )
    return small_group_quantiles.unionByName(
        _histogram_column_quantiles(materialise(large_group_counts), columns, fraction)
    )


def count_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each value per group and column, as (keys, column, value, weight).

    Sensor values have low cardinality, so the result is far smaller than the input but sufficient for exact quantiles.
    """
    unpivoted_df = rows.unpivot(list(keys), list(columns), "column", "value")
    return unpivoted_df.groupBy(*keys, "column", "value").agg(
        F.count("*").alias("weight")
    )


def quantiles_from_counts(
    value_counts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fraction: float,
) -> DataFrame:
    """Compute `exact_quantiles` from materialised `count_values` output, for inputs too expensive to scan twice."""
    group_key = F.struct(*keys).alias("group")
    large_groups = materialise(
        value_counts.groupBy(*keys)
        .count()
        .filter(F.col("count") > SMALL_GROUP_ROWS)
        .select(group_key)
    )
    if large_groups.isEmpty():
        return _weighted_quantiles(value_counts, keys, columns, fraction)

    keyed_df = value_counts.select(group_key, *keys, "column", "value", "weight")
    small_group_quantiles = _weighted_quantiles(
        skew_aware_join(keyed_df, large_groups, ["group"], "left_anti"),
        keys,
        columns,
        fraction,
    )
    large_group_counts = materialise(
        skew_aware_join(keyed_df, large_groups, ["group"], "left_semi").drop(*keys)
    )
    return small_group_quantiles.unionByName(
        _histogram_column_quantiles(large_group_counts, columns, fraction)
    )


def bounded_quantiles(
    df: DataFrame, keys: Sequence[str], fraction: float, max_group_size: int
) -> DataFrame:
    """Return the keys and the quantile of `value` for a materialised DataFrame with a known maximum group size."""
    if max_group_size <= SMALL_GROUP_ROWS:
        return sorted_quantiles(df, keys, ["value"], fraction)
    return histogram_quantiles(df.withColumn("weight", F.lit(1)), keys, fraction)


def sorted_quantiles(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], fraction: float
) -> DataFrame:
    """Compute quantiles by sorting each group. Groups must have at most `SMALL_GROUP_ROWS` rows."""
    sorted_arrays = [F.sort_array(F.collect_list(name)).alias(name) for name in columns]
    aggregated_df = group_with_hash(rows, keys).agg(
        *sorted_arrays, F.count("*").alias("count")
    )
    lower_rank, upper_rank = (rank.cast("int") for rank in _bounding_ranks(fraction))
    quantile_cols = [
        _interpolate(F.get(name, lower_rank), F.get(name, upper_rank), fraction).alias(
            name
        )
        for name in columns
    ]
    return aggregated_df.select(*keys, *quantile_cols, "count")


def histogram_quantiles(
    df: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Compute quantiles of (keys, value, weight) without shuffling the values. Keys must not be null.

    Each target rank is tracked by an interval that contains it. Each pass bins the interval's values
    and keeps the bin containing the rank, until one value remains. A pass shrinks the interval by a factor
    of the bin count and limits it to one binary exponent, so any input converges in a few passes.
    """
    agg_exprs = [
        F.sum("weight").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    group_stats = df.groupBy(*keys).agg(*agg_exprs).withColumnRenamed("inside", "count")
    has_finite_bounds = is_finite(F.col("low")) & is_finite(F.col("high"))
    group_stats = group_stats.filter(
        F.assert_true(has_finite_bounds, "quantiles need finite values").isNull()
    )
    target_rank = F.explode(
        F.array_distinct(F.array(*_bounding_ranks(fraction)))
    ).alias("rank")
    intervals = materialise(
        group_stats.select("*", target_rank, F.lit(0).cast("long").alias("skipped"))
    )

    interval_keys = [*keys, "count", "rank", "skipped"]
    is_unresolved = F.col("low") < F.col("high")
    cumulative_weight = F.sum("inside").over(
        Window.partitionBy(*keys, "rank").orderBy("low")
    )
    while not intervals.filter(is_unresolved).isEmpty():
        in_range_df = skew_aware_join(df, intervals.filter(is_unresolved), keys).filter(
            "value BETWEEN low AND high"
        )
        bins = in_range_df.groupBy(*interval_keys, *_bin_keys()).agg(*agg_exprs)
        bins = bins.withColumn(
            "skipped", F.col("skipped") + cumulative_weight - F.col("inside")
        )
        target_bins = bins.filter("rank >= skipped AND rank < skipped + inside").select(
            *interval_keys, "low", "high"
        )
        intervals = materialise(
            intervals.filter(~is_unresolved).unionByName(target_bins)
        )

    quantile = _interpolate(F.min("low"), F.max("low"), fraction)
    return (
        intervals.groupBy(*keys, "count")
        .agg(quantile.alias("value"))
        .select(*keys, "value", "count")
    )


def _bin_keys() -> list[Column]:
    """Return the grouping keys that assign values between `low` and `high` to histogram bins."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # The difference of two finite doubles can overflow; halving them first prevents that.
    scale = F.when(high - low < math.inf, 1.0).otherwise(0.5)
    normalised = (value * scale - low * scale) / (high * scale - low * scale)
    return [
        F.floor(normalised * HISTOGRAM_BINS),
        F.signum(value),
        F.floor(F.log2(F.abs(value))),
    ]


def _histogram_column_quantiles(
    value_counts: DataFrame, columns: Sequence[str], fraction: float
) -> DataFrame:
    quantiles_df = histogram_quantiles(value_counts, ["group", "column"], fraction)
    pivot_cols = [
        F.max(F.when(F.col("column") == name, F.col("value"))).alias(name)
        for name in columns
    ]
    return (
        quantiles_df.groupBy("group")
        .agg(*pivot_cols, F.max("count").alias("count"))
        .select("group.*", *columns, "count")
    )


def _weighted_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fraction: float,
) -> DataFrame:
    # Use the hash as the first partition key so the window sort compares numbers instead of strings.
    hashed_df = value_counts.withColumn("key_hash", F.xxhash64(*keys)).repartition(
        "key_hash"
    )
    window = Window.partitionBy("key_hash", *keys, "column").orderBy("value")
    frame_ends = {"so_far": Window.currentRow, "count": Window.unboundedFollowing}
    ranked_df = hashed_df.withColumns(
        {
            name: F.sum("weight").over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, end in frame_ends.items()
        }
    )

    def get_value_at_rank(rank: Column, name: str) -> Column:
        return F.min(
            F.when((F.col("column") == name) & (F.col("so_far") > rank), F.col("value"))
        )

    quantile_cols = [
        _interpolate(
            *(get_value_at_rank(rank, name) for rank in _bounding_ranks(fraction)),
            fraction,
        ).alias(name)
        for name in columns
    ]
    return (
        ranked_df.groupBy("key_hash", *keys, "count")
        .agg(*quantile_cols)
        .select(*keys, *columns, "count")
    )


def _quantile_position(fraction: float) -> Column:
    return (F.col("count") - 1) * fraction


def _bounding_ranks(fraction: float) -> tuple[Column, Column]:
    return F.floor(_quantile_position(fraction)), F.ceil(_quantile_position(fraction))


def _interpolate(lower: Column, upper: Column, fraction: float) -> Column:
    weight = _quantile_position(fraction) % 1
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
