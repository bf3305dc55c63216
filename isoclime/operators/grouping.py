"""Aggregations, joins and running totals that keep tasks balanced when keys are skewed."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from isoclime.errors import require_choice
from isoclime.session import materialise, shuffle_partitions

BROADCAST_BYTES = 32 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_BYTES_PER_ENTRY = 40

# Maximum number of hot keys to salt in a join. Any other key holds under 0.1% of the rows.
SALTED_KEYS = 1_000
ROWS_PER_SALT = 1_000_000

# Counts used only to distribute work are estimated by sampling one row in this many.
ROWS_PER_COUNTED = 1_000

# Partial sums from up to this many partitions are added on the driver; more are first reduced by a shuffle.
DIRECT_SUM_PARTITIONS = 64
_PARTIAL_SUMS = StructType([StructField("sums", ArrayType(DoubleType()))])


def group_with_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` with a leading hash, which avoids most string comparisons in sort-based aggregation."""
    return df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Each task shuffles at most one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        group_with_hash(df, keys).agg(latest.alias("latest")).select(*keys, "latest.*")
    )


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialise estimated `rows` per key for task planning. Estimates for rare keys are only useful in total."""
    grouped_sample = (
        df.select(*keys).sample(1 / ROWS_PER_COUNTED, seed=0).groupBy(*keys)
    )
    return materialise(
        grouped_sample.agg((F.count("*") * ROWS_PER_COUNTED).alias("rows"))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = _BYTES_PER_ENTRY + sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8)
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, StringType):
        return word_size + F.greatest(F.octet_length(value), word_size)
    if isinstance(data_type, ArrayType):
        return word_size + F.greatest(F.array_size(value) * word_size, word_size)
    return word_size


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with few rows per key.

    A small lookup table is broadcast. Otherwise the hot keys of `df` are salted and the matching
    lookup rows are replicated once per salt. Both sides may be scanned twice. `how` is inner,
    left, left_semi or left_anti. Pass `small` to reuse an earlier `fits_broadcast` result for `lookup`.
    """
    require_choice("how", how, ("inner", "left", "left_semi", "left_anti"))
    if fits_broadcast(lookup) if small is None else small:
        return df.join(F.broadcast(lookup), list(on), how)

    # As the first join key, the hash also lets the join sort integers instead of strings.
    left, right = (
        side.withColumn("key_hash", F.xxhash64(*on)) for side in (df, lookup)
    )
    join_keys = ["key_hash", *on]
    hot_keys = _estimate_salt_counts(left)
    if not hot_keys.isEmpty():
        left, right = (
            side.join(F.broadcast(hot_keys), "key_hash", "left")
            for side in (left, right)
        )
        num_salts = F.coalesce("salts", F.lit(1))
        # Unlike a random salt, the partition id is stable across task retries.
        left = left.withColumn("salt", F.spark_partition_id() % num_salts).drop("salts")
        right = right.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("salts")
        join_keys.append("salt")
    return left.join(right, join_keys, how).drop("key_hash", "salt")


def _estimate_salt_counts(df: DataFrame) -> DataFrame:
    """Return (key_hash, salts) for keys that are too frequent for one task, estimated from a sample."""
    samples_per_salt = min(ROWS_PER_SALT, 1_000)
    counts = (
        df.select("key_hash")
        .sample(samples_per_salt / ROWS_PER_SALT, seed=0)
        .groupBy("key_hash")
        .count()
    )
    num_salts = F.least(
        F.ceil(F.col("count") / samples_per_salt),
        F.lit(shuffle_partitions(df.sparkSession)),
    )
    hot_keys = (
        counts.filter(F.col("count") > samples_per_salt)
        .orderBy(F.desc("count"))
        .limit(SALTED_KEYS)
    )
    return materialise(
        hot_keys.select("key_hash", num_salts.cast("int").alias("salts"))
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, given as `name=(agg_fn, value)` with F.min, F.max or F.sum.

    A plain window would shuffle a whole group into one task. Instead, groups are salted by `salt_by`,
    which should have high cardinality, and only one partial aggregate per salt enters the window.
    `df` is scanned twice, and its keys must not be null.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df.sparkSession)))
    )
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [*keys, "salt"]).drop("salt")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add each expression's running total per group, ordered by `order_by` and including the current row.

    A plain window would sort a whole group in one task. Instead, range partitioning splits the groups
    into evenly sized slices; each slice is summed independently and then offset by the totals of the
    preceding slices. Rows that tie on `order_by` are accumulated one at a time, in arbitrary order.
    """
    num_slices = shuffle_partitions(df.sparkSession)
    range_partitioned = df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(num_slices, *keys, *order_by, "origin")
    # The range bounds come from a sample, so materialise the slices to keep both reads consistent.
    sliced = materialise(
        range_partitioned.drop("origin").withColumn("slice", F.spark_partition_id())
    )
    slice_key = [*keys, "slice"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced.groupBy(*slice_key).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    preceding_totals = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in sum_exprs
        )
    )
    offsets = slice_totals.select(*slice_key, preceding_totals.alias("before"))

    running_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = sliced.repartitionById(num_slices, "slice")
    local_totals = partitioned.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()}
    )
    totals = [(F.col(name) + F.col("before")[name]).alias(name) for name in sum_exprs]
    return local_totals.join(offsets, slice_key).select(*df.columns, *totals)


class BatchAggregator:
    """Reusable aggregator that sums a fixed-size array over all Arrow batches of a DataFrame.

    Each task reduces its batches to one array, so its output is only as large as the model.
    """

    def __init__(self, df: DataFrame):
        self._rows = df
        self._direct = df.rdd.getNumPartitions() <= DIRECT_SUM_PARTITIONS

    def sum(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                if batch.num_rows:
                    sums += batch_fn(batch)
            yield pa.record_batch({"sums": [sums.ravel()]})

        partials = self._rows.mapInArrow(sum_partition, _PARTIAL_SUMS)
        sums = np.zeros(shape).ravel()
        if self._direct:
            for partial in partials.collect():
                sums += partial.sums
        else:
            for position, value in (
                partials.select(F.posexplode("sums"))
                .groupBy("pos")
                .sum("col")
                .collect()
            ):
                sums[position] = value
        return sums.reshape(shape)
