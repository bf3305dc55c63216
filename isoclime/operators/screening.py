"""Flag invalid readings and outliers, and normalise variant spellings of station names."""

import unicodedata
from collections.abc import Callable
from functools import reduce
from math import ceil
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from isoclime.functions.vectors import TIE_TOLERANCE
from isoclime.operators import quantiles
from isoclime.operators.grouping import skew_aware_join, with_group_aggregates
from isoclime.operators.readings import is_usable, with_month
from isoclime.schemas import MEASURES
from isoclime.session import materialise, shuffle_partitions

KEPT = "kept"
UNUSABLE = "unusable"
IMPOSSIBLE = "impossible"
SPIKE = "spike"
POSSIBLE = {"temperature": (-90, 60), "humidity": (0, 100)}

# A spike is more than this many median absolute deviations (MAD) from its group's median. The MAD is floored at 1.
SPIKE_DEVIATIONS = 10
LEAST_GROUP = 10

# Approximate limit on readings sorted per task (about 100 MB), so that larger datasets don't spill to disk.
READINGS_PER_TASK = 1_000_000

_GROUP = ["station", "month"]


def screen(readings: DataFrame) -> DataFrame:
    """Add a `reason` column that classifies each reading as unusable, impossible, spike or kept.

    Spikes are detected among the valid readings of each station and month of the year, if there are
    enough of them. Small groups are shuffled once and evaluated within their partition. For large
    groups, only the value counts are shuffled. Unusable and impossible readings also skip the shuffle
    and are read in the same scan as the large groups.
    """
    is_in_range = reduce(
        and_, (F.col(name).between(*bounds) for name, bounds in POSSIBLE.items())
    )
    invalid_reason = F.when(~is_usable().eqNullSafe(True), UNUSABLE).when(
        ~is_in_range, IMPOSSIBLE
    )
    keyed_df = with_month(readings)
    is_valid = is_usable() & is_in_range

    large_groups, total_rows = _find_large_groups(keyed_df, is_valid)
    num_partitions = max(
        shuffle_partitions(readings.sparkSession), ceil(total_rows / READINGS_PER_TASK)
    )
    shuffled_df = _with_sorted_medians(
        skew_aware_join(keyed_df.filter(is_valid), large_groups, _GROUP, "left_anti"),
        num_partitions,
    )
    if large_groups.isEmpty():
        unshuffled_df = readings.filter(invalid_reason.isNotNull())
    else:
        flagged_df = skew_aware_join(
            keyed_df,
            large_groups.withColumn("in_large_group", F.lit(True)),
            _GROUP,
            "left",
        )
        group_stats = _compute_large_group_medians(
            flagged_df.filter(is_valid & F.col("in_large_group"))
        )
        unshuffled_df = skew_aware_join(
            flagged_df.filter(invalid_reason.isNotNull() | F.col("in_large_group")),
            group_stats,
            _GROUP,
            "left",
        )
    combined_df = shuffled_df.unionByName(unshuffled_df, allowMissingColumns=True)

    def is_spike(name: str) -> Column:
        threshold = SPIKE_DEVIATIONS * F.greatest(F.col("deviation")[name], F.lit(1.0))
        return _abs_deviation_from_median(name) - threshold > TIE_TOLERANCE

    reason = invalid_reason.when(reduce(or_, map(is_spike, MEASURES)), SPIKE).otherwise(
        KEPT
    )
    return combined_df.select(*readings.columns, reason.alias("reason"))


def screening_report(screened_df: DataFrame) -> DataFrame:
    """Return rejected and kept counts and the means of kept readings, per station and month with usable readings."""
    reason = F.col("reason")
    reason_by_column = {"impossible": IMPOSSIBLE, "spikes": SPIKE, "kept": KEPT}
    by_station_month = with_month(screened_df.filter(reason != UNUSABLE)).groupBy(
        *_GROUP
    )
    return by_station_month.agg(
        *(
            F.count_if(reason == value).alias(name)
            for name, value in reason_by_column.items()
        ),
        *(F.avg(F.when(reason == KEPT, F.col(name))).alias(name) for name in MEASURES),
    )


def canonical_names(readings: DataFrame) -> DataFrame:
    """Return (station, canonical, readings) for every spelling of a station's name.

    Spellings match if they are equal after Unicode NFC normalisation, trimming spaces and
    lowercasing. The canonical spelling is the most frequent one, with ties broken by byte order.
    """

    def normalise_names(names: pa.Array) -> pa.Array:
        normalised = [
            unicodedata.normalize("NFC", name).strip(" ").lower()
            for name in names.to_pylist()
        ]
        return pa.array(normalised, pa.string())

    # Spark has no built-in Unicode normalisation. Aggregate first so the UDF processes each distinct name only once.
    spellings = (
        readings.dropna(subset="station")
        .groupBy("station")
        .agg(F.count("*").alias("readings"))
    )
    spellings = materialise(
        spellings.withColumn(
            "folded", F.arrow_udf(normalise_names, "string")("station")
        )
    )
    sort_key = F.struct(-F.col("readings"), "station")
    ranked_df = with_group_aggregates(
        spellings, ["folded"], "station", best=(F.min, sort_key)
    )
    return ranked_df.select(
        "station", F.col("best.station").alias("canonical"), "readings"
    )


def rename_stations(readings: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Rename stations using materialised `canonical_names` output. Only the few names that change are joined."""
    changed_names = name_mapping.filter(F.col("station") != F.col("canonical")).select(
        "station", "canonical"
    )
    renamed_df = skew_aware_join(
        readings, changed_names, ["station"], "left"
    ).withColumn("station", F.coalesce("canonical", "station"))
    return renamed_df.select(*readings.columns)


def _abs_deviation_from_median(name: str) -> Column:
    return F.abs(F.col(name) - F.col("median")[name])


def _find_large_groups(readings: DataFrame, is_valid: Column) -> tuple[DataFrame, int]:
    """Return the materialised keys of groups with too many valid rows for a task, and the total row count, in one scan."""
    observation = Observation()
    # Invalid readings are counted in a single group with null keys.
    group_sizes = readings.groupBy(
        *(F.when(is_valid, F.col(key)).alias(key) for key in _GROUP)
    ).count()
    group_sizes = group_sizes.observe(
        observation, F.sum("count").alias("readings")
    ).dropna()
    large_groups = materialise(
        group_sizes.filter(F.col("count") > quantiles.SMALL_GROUP_ROWS).select(*_GROUP)
    )
    return large_groups, observation.get["readings"] or 0


def _with_sorted_medians(readings: DataFrame, num_partitions: int) -> DataFrame:
    """Add `median` and `deviation` (MAD) for groups that fit in a task. The median is null below `LEAST_GROUP` rows."""
    # A leading hash key lets the window sort numbers instead of strings. Adding it after the repartition avoids shuffling it.
    hashed_df = readings.repartition(num_partitions, *_GROUP).withColumn(
        "key_hash", F.xxhash64(*_GROUP)
    )
    window = Window.partitionBy("key_hash", *_GROUP)

    def compute_medians(value_fn: Callable[[str], Column]) -> Column:
        return F.struct(
            *(F.median(value_fn(name)).over(window).alias(name) for name in MEASURES)
        )

    with_median_df = hashed_df.withColumn(
        "median",
        F.when(F.count("*").over(window) >= LEAST_GROUP, compute_medians(F.col)),
    )
    return with_median_df.withColumn(
        "deviation", compute_medians(_abs_deviation_from_median)
    ).drop("key_hash")


def _compute_large_group_medians(readings: DataFrame) -> DataFrame:
    """Compute `median` and `deviation` (MAD) for groups too large to shuffle to a single task."""
    value_counts = materialise(quantiles.count_values(readings, _GROUP, MEASURES))
    group_medians = materialise(_medians_from_counts(value_counts, "median"))

    median = F.coalesce(
        *(F.when(F.col("column") == name, F.col("median")[name]) for name in MEASURES)
    )
    deviations = skew_aware_join(value_counts, group_medians, _GROUP).withColumn(
        "value", F.abs(F.col("value") - median)
    )
    return materialise(
        group_medians.join(
            _medians_from_counts(materialise(deviations.drop("median")), "deviation"),
            _GROUP,
        )
    )


def _medians_from_counts(value_counts: DataFrame, name: str) -> DataFrame:
    medians = quantiles.quantiles_from_counts(
        value_counts, _GROUP, MEASURES, 0.5
    ).filter(F.col("count") >= LEAST_GROUP)
    return medians.select(*_GROUP, F.struct(*MEASURES).alias(name))
