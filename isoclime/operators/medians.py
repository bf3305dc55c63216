"""Exact coordinate-wise cluster medians, computed from distributed histograms.

Bins are narrowest around a pivot and widen in proportion to their distance from it. Each bin tracks
its minimum and maximum, and a median is resolved once it is one of those. Otherwise the next pivot is
taken from its bin, which narrows the range at least 32-fold. A fit's previous medians are good enough
pivots that most iterations need only one or two scans.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import MANHATTAN, as_matrix, find_nearest_centroids

_BIN_AGGREGATIONS = {
    "members": "sum",
    "low": "min",
    "high": "max",
    "distances": "sum",
    "squares": "sum",
}
_BIN_SCHEMA = "cluster long, coordinate long, bin long, " + ", ".join(
    f"{name} double" for name in _BIN_AGGREGATIONS
)


def cluster_medians(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's medians, assigning points by Manhattan distance. Empty clusters keep their centroid.

    Also returns one row per cluster with its point count and the sums of distances and squared distances.
    """
    pivots = centroids.copy()
    middle_values = np.full((*centroids.shape, 2), np.nan)
    bins = _build_histograms(points, centroids, pivots)
    sums = (
        bins[bins.coordinate == 0]
        .groupby("cluster")[["members", "distances", "squares"]]
        .sum()
    )
    sums = sums.reindex(range(len(centroids)), fill_value=0).to_numpy(float)
    is_empty = sums[:, 0] == 0
    middle_values[is_empty] = centroids[is_empty, :, None]

    while True:
        counts, bin_min, bin_max = (
            bins[name].to_numpy() for name in ("members", "low", "high")
        )
        for group_key, rows in bins.groupby(["cluster", "coordinate"]).indices.items():
            cumulative_counts = counts[rows].cumsum()
            for side, rank in enumerate(
                [(cumulative_counts[-1] - 1) // 2, cumulative_counts[-1] // 2]
            ):
                bin_index = np.searchsorted(cumulative_counts, rank, "right")
                row = rows[bin_index]
                rank_from_end = cumulative_counts[bin_index] - 1 - rank
                if rank_from_end == 0 or bin_min[row] == bin_max[row]:
                    middle_values[group_key][side] = bin_max[row]
                elif rank_from_end == counts[row] - 1:
                    middle_values[group_key][side] = bin_min[row]
                elif np.isnan(middle_values[group_key][side]):
                    pivots[group_key] = np.clip(0, bin_min[row], bin_max[row])
        if not np.isnan(middle_values).any():
            lower = middle_values[..., 0]
            upper = middle_values[..., 1]
            return np.where(lower == upper, lower, lower / 2 + upper / 2), sums
        bins = _build_histograms(points, centroids, pivots)


def _build_histograms(
    points: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> pd.DataFrame:
    """Return the sorted non-empty bins. The range of a double allows about 130,000 per cluster and coordinate."""
    num_features = centroids.shape[1]
    keys = ["cluster", "coordinate", "bin"]

    def aggregate_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_aggregates = []
        for batch in batches:
            values = as_matrix(batch["features"])
            if values.shape[1] != num_features or not np.isfinite(values).all():
                raise ValueError(f"every point must hold {num_features} finite values")
            labels, distances = find_nearest_centroids(centroids, values, MANHATTAN)
            offsets = (values - pivots[labels]).ravel()
            columns = {
                "cluster": labels.repeat(num_features),
                "coordinate": np.tile(np.arange(num_features), len(values)),
                "bin": np.sign(offsets).astype(np.int64) * _log_scale_bin(offsets),
                "members": np.ones(values.size),
                "low": values.ravel(),
                "high": values.ravel(),
                "distances": distances.repeat(num_features),
                "squares": np.square(distances).repeat(num_features),
            }
            grouped = pa.concat_tables(
                [*partial_aggregates, pa.table(columns)]
            ).group_by(keys, use_threads=False)
            partial_aggregates = [
                grouped.aggregate(list(_BIN_AGGREGATIONS.items())).rename_columns(
                    list(columns)
                )
            ]
        for table in partial_aggregates:
            yield from table.to_batches()

    agg_exprs = (
        F.call_function(agg_func, name).alias(name)
        for name, agg_func in _BIN_AGGREGATIONS.items()
    )
    return (
        points.mapInArrow(aggregate_bins, _BIN_SCHEMA)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .toArrow()
        .to_pandas()
        .sort_values(keys)
    )


def _log_scale_bin(offsets: np.ndarray) -> np.ndarray:
    """Return a positive bin index that increases by 32 each time the offset's magnitude doubles."""
    mantissas, exponents = np.frexp(np.minimum(np.abs(offsets), np.finfo(float).max))
    return (exponents + 1_100) * 32 + (mantissas * 64).astype(np.int64)
