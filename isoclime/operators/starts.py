"""Centroid initialisation from presets or randomly sampled points.

Sampling hashes each point's key with the seed instead of using a random generator, so the result is
independent of row order, partitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.errors import TooFewPointsError, require_choice
from isoclime.operators.centroids import Centroids
from isoclime.schemas import ANNUAL, KINDS, MONTHS

CLUSTERS = 4
SEED = 42

# Default initial centroids for annual profiles: points on the diagonal of the temperature-humidity plane.
DIAGONAL_PRESETS = ((0, 0), (10, 10), (20, 20), (30, 30))

# Default initial centroids for monthly profiles: (January, July) temperature and humidity of four broad climates.
CLIMATE_PRESETS = {
    "tropical": ((25, 27), (76, 78)),
    "arid": ((15, 28), (45, 40)),
    "cold": ((-12, 18), (80, 65)),
    "temperate": ((6, 25), (76, 74)),
}


def default_presets(kind: str) -> Centroids:
    """Return the four initial centroids used when none are supplied."""
    if require_choice("kind", kind, KINDS) == ANNUAL:
        return Centroids.of(DIAGONAL_PRESETS)
    seasonal_weights = (1 - np.cos(2 * np.pi * np.arange(MONTHS) / MONTHS)) / 2
    return Centroids.of(
        [
            np.concatenate(
                [
                    january + (july - january) * seasonal_weights
                    for january, july in measures
                ]
            )
            for measures in CLIMATE_PRESETS.values()
        ]
    )


@dataclass(frozen=True)
class CentroidSample:
    """Points sampled as initial centroids. `keys[i]` identifies the point used for centroid `i`."""

    keys: tuple
    centroids: Centroids

    def start_id(self, key: str) -> Column:
        """Return the id of the centroid initialised from this row, or null."""
        position = F.array_position(F.array(*map(F.lit, self.keys)), F.col(key))
        return F.when(position > 0, position - 1).alias("start_id")


def uniform_hash(seed: int | str, *columns: str) -> Column:
    """Hash the seed and column values to a deterministic, uniformly distributed number in (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *columns), 12) + 0.5
    ) / float(1 << 52)


def bounded_sample(
    points: DataFrame, key: str, num_points: int, max_rows: int, seed: int | str
) -> pa.Table:
    """Sample at most `max_rows` of the `num_points` points and collect their keys and features to the driver."""
    hash_value = uniform_hash(seed, key)
    return (
        points.filter(hash_value < 2 * max_rows / num_points)
        .orderBy(hash_value)
        .limit(max_rows)
        .select(key, "features")
        .toArrow()
    )


def mark_sample(
    points: DataFrame,
    key: str = "station",
    fraction: float = 0.1,
    min_rows: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Add a `sampled` flag, true for a random `fraction` of the points or about `min_rows`, whichever is larger."""
    probability = max(fraction, min_rows / max(points.count(), 1))
    return points.withColumn(
        "sampled", uniform_hash(f"{seed}/sample", key) < probability
    )


def draw_centroid_samples(
    points: DataFrame, key: str, seeds: Sequence[int | str], clusters: int = CLUSTERS
) -> list[CentroidSample]:
    """Draw one uniform sample without replacement per seed, with centroids numbered from 0 in key order."""
    sample_dfs = [
        points.orderBy(uniform_hash(seed, key), key)
        .limit(clusters)
        .select(F.lit(draw_id).alias("draw"), key, "features")
        for draw_id, seed in enumerate(seeds)
    ]
    rows = reduce(DataFrame.unionAll, sample_dfs).collect()
    if len(rows) < clusters * len(seeds):
        raise TooFewPointsError(
            f"cannot draw {clusters} starting centroids from {len(rows) // len(seeds)} points"
        )
    # Python sorts strings by code point, which matches UTF-8 byte order.
    samples = [
        sorted((row[key], row.features) for row in rows if row.draw == draw_id)
        for draw_id in range(len(seeds))
    ]
    return [
        CentroidSample(
            tuple(point_key for point_key, _ in pairs),
            Centroids.of([vector for _, vector in pairs]),
        )
        for pairs in samples
    ]


def draw(
    points: DataFrame, key: str = "station", clusters: int = CLUSTERS, seed: int = SEED
) -> CentroidSample:
    return draw_centroid_samples(points, key, [seed], clusters)[0]
