"""Build, reshape and filter climate profiles.

A *profile* has a `temperature` and a `humidity` array. A *point* has a single `features` array of finite,
unscaled values, temperatures first, and is the input to the clustering and nearest-neighbour operators.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime import schemas
from isoclime.errors import require_choice
from isoclime.functions.values import all_finite, finite_or_null
from isoclime.operators.grouping import latest_per_key, skew_aware_join
from isoclime.operators.readings import drop_missing
from isoclime.operators.statistics import long_run_means, period_stats
from isoclime.schemas import KINDS, MEASURES, MONTH_NAMES, MONTHLY, MONTHS, SLOTS
from isoclime.session import create_small_dataframe


def month_slots(agg_fn: Callable[[str, Column], Column], month: str) -> list[Column]:
    """Return aggregate expressions for both profile arrays. `agg_fn(measure, in_month)` computes one month.

    Each month has a fixed index, so a month without rows is null and does not shift the later months.
    """
    month_conditions = [
        F.col(month) == month_number for month_number in range(1, MONTHS + 1)
    ]
    return [
        F.array(*(agg_fn(measure, in_month) for in_month in month_conditions)).alias(
            measure
        )
        for measure in MEASURES
    ]


def monthly_profiles(
    monthly_df: DataFrame, keys: Sequence[str] = ("station",), month: str = "period"
) -> DataFrame:
    """Pivot one row per key and month into January-to-December profiles."""
    agg_exprs = month_slots(
        lambda measure, in_month: F.max(F.when(in_month, F.col(measure))), month
    )
    return monthly_df.groupBy(*keys).agg(*agg_exprs)


def latest_monthly_profiles(monthly_df: DataFrame) -> DataFrame:
    """Like `monthly_profiles`, but deduplicate by station and period, keeping the highest `line_id`."""
    agg_exprs = month_slots(
        lambda measure, in_month: F.max_by(measure, F.when(in_month, F.col("line_id"))),
        "period",
    )
    return monthly_df.groupBy("station").agg(*agg_exprs)


def annual_profiles(yearly_df: DataFrame) -> DataFrame:
    """Build single-element profiles from each station's mean of yearly means."""
    return long_run_means(yearly_df).select(
        "station", *(F.array(name).alias(name) for name in MEASURES)
    )


def build_profiles(stats_df: DataFrame, kind: str) -> DataFrame:
    """Build monthly or annual profiles from period statistics of the given kind."""
    is_monthly = require_choice("kind", kind, KINDS) == MONTHLY
    return monthly_profiles(stats_df) if is_monthly else annual_profiles(stats_df)


def finite_slots(measure: str, kind: str = MONTHLY) -> Column:
    """Return a measure's array with non-finite values set to null, or all nulls if its length is wrong."""
    expected_size = SLOTS[kind]
    cleaned = F.when(
        F.array_size(measure) == expected_size, F.transform(measure, finite_or_null)
    )
    return cleaned.otherwise(F.array_repeat(F.lit(None).cast("double"), expected_size))


def is_complete(kind: str = MONTHLY) -> Column:
    """Check that both arrays have the expected length for `kind` and only finite values. Never null."""
    temperature_valid, humidity_valid = (
        all_finite(F.col(name)) & (F.array_size(name) == SLOTS[kind])
        for name in MEASURES
    )
    return temperature_valid & humidity_valid


def to_features(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace numeric or array `columns` with one unscaled `features` array, in the order given."""
    dtypes = dict(df.dtypes)
    arrays = [
        F.col(name) if dtypes[name].startswith("array") else F.array(name)
        for name in columns
    ]
    features = F.concat(*(array.cast("array<double>") for array in arrays))
    return df.select(
        *(name for name in dtypes if name not in columns), features.alias("features")
    )


def to_points(profiles: DataFrame, kind: str = MONTHLY) -> DataFrame:
    """Convert complete profiles to points and drop incomplete ones. Other columns are preserved."""
    return to_features(profiles.filter(is_complete(kind)))


def monthly_mean_points(readings: DataFrame) -> DataFrame:
    """Return points of monthly means for stations with usable readings in all 12 months."""
    return to_points(monthly_profiles(period_stats(drop_missing(readings))))


def to_profiles(points: DataFrame) -> DataFrame:
    """Split `features` back into a temperature and a humidity array."""
    num_slots = (F.size("features") / len(MEASURES)).cast("int")
    measure_arrays = {
        name: F.slice("features", index * num_slots + 1, num_slots)
        for index, name in enumerate(MEASURES)
    }
    return points.withColumns(measure_arrays).drop("features")


def vector_points(df: DataFrame, column: str) -> DataFrame:
    """Convert an array column to points, keeping finite vectors of the most common length (shortest on a tie)."""
    length = F.array_size(column)
    finite_df = df.filter(all_finite(F.col(column)) & (length > 0))
    mode_row = (
        finite_df.groupBy(length.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    return to_features(
        finite_df.filter(length == (mode_row.length if mode_row else 0)), [column]
    )


def plane(month: int | None = None, prefix: str = "") -> list[Column]:
    """Return a point's temperature and humidity columns for one month. Omit `month` for annual points."""
    if month is not None and not 1 <= month <= MONTHS:
        raise ValueError(f"month must be 1 to {MONTHS}; got {month}")
    indices = (0, 1) if month is None else (month - 1, MONTHS + month - 1)
    return [
        F.col("features")[index].alias(prefix + name)
        for index, name in zip(indices, MEASURES)
    ]


def explode_slots(profiles: DataFrame, slot_col: str = "month") -> DataFrame:
    """Explode profiles into one row per slot, numbered from 1, with scalar temperature and humidity values."""
    other_cols = [name for name in profiles.columns if name not in MEASURES]
    exploded_df = profiles.select(
        *other_cols, F.posexplode(F.arrays_zip(*MEASURES)).alias("position", "values")
    )
    return exploded_df.select(
        *other_cols, (F.col("position") + 1).alias(slot_col), "values.*"
    )


def to_wide(profiles: DataFrame, kind: str = MONTHLY) -> DataFrame:
    """Convert profiles to wide format, `jan_temperature` to `dec_humidity`. Invalid values become null."""
    prefixes = [f"{month}_" for month in MONTH_NAMES] if kind == MONTHLY else [""]
    validated_df = profiles.withColumns(
        {
            name: F.when(F.array_size(name) == SLOTS[kind], F.col(name))
            for name in MEASURES
        }
    )
    value_cols = [
        finite_or_null(F.get(name, index)).alias(prefix + name)
        for name in MEASURES
        for index, prefix in enumerate(prefixes)
    ]
    return validated_df.select(
        *(name for name in profiles.columns if name not in MEASURES), *value_cols
    )


def with_absent_months(profiles: DataFrame) -> DataFrame:
    """Return incomplete monthly profiles with `absent_months`, the months missing either measure.

    Both output arrays have 12 elements and are null for exactly those months.
    """
    missing_mask = F.zip_with(
        *map(finite_slots, MEASURES), lambda left, right: left.isNull() | right.isNull()
    )
    incomplete_df = profiles.filter(~is_complete()).withColumn("gaps", missing_mask)
    masked_arrays = {
        name: F.zip_with(
            "gaps", finite_slots(name), lambda missing, x: F.when(~missing, x)
        )
        for name in MEASURES
    }
    absent_months = F.array_compact(
        F.transform("gaps", lambda missing, index: F.when(missing, index + 1))
    )
    return incomplete_df.withColumns(
        {**masked_arrays, "absent_months": absent_months}
    ).drop("gaps")


def partial_profiles(profiles: DataFrame) -> DataFrame:
    """Like `with_absent_months`, but exclude profiles that are missing every month."""
    return with_absent_months(profiles).filter(F.size("absent_months") < MONTHS)


def exclude_stations(df: DataFrame, stations: DataFrame | Iterable[str]) -> DataFrame:
    """Remove rows whose station exactly matches one of `stations`. Null names never match."""
    if not isinstance(stations, DataFrame):
        stations = create_small_dataframe(
            df.sparkSession, ([name] for name in stations), schemas.STATION
        )
    excluded_df = (
        stations.select("station").filter(F.col("station").isNotNull()).distinct()
    )
    return skew_aware_join(df, excluded_df, ["station"], "left_anti").select(
        *df.columns
    )


def upsert_profiles(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole profiles by station. `status` marks each row as updated, inserted or kept.

    `updates` is deduplicated by station, keeping the highest `line_id`.
    """
    latest_df = latest_per_key(
        updates.select("station", "line_id", *MEASURES), ["station"], ["line_id"]
    )
    target_df = catalogue.select("station", F.struct(*MEASURES).alias("old"))
    source_df = latest_df.select("station", F.struct(*MEASURES).alias("new"))
    status = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged_cols = [F.coalesce("new", "old")[name].alias(name) for name in MEASURES]
    return target_df.join(source_df, "station", "full").select(
        "station", *merged_cols, status.alias("status")
    )
