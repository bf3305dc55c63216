"""Approximate nearest neighbour search that compares points only within many small groups.

The initial groups are the leaves of a few random-projection trees (Dasgupta and Freund, 2008). Each
later pass groups the points that share a neighbour (NN-Descent; Dong, Charikar and Li, 2011).
Group size is bounded, so the per-point cost of a pass is independent of the number and density of
the points. The search stops at the target recall, which is estimated from a sample of probe points
whose exact neighbours are computed in a single scan.
"""

from collections.abc import Iterator
from itertools import count as naturals
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isoclime.functions.vectors import (
    MANHATTAN,
    TIE_TOLERANCE,
    as_list_array,
    as_matrix,
    distance_matrix,
)
from isoclime.operators.cells import group_indices_by_value
from isoclime.operators.starts import SEED, bounded_sample
from isoclime.session import materialise, shuffle_partitions

TARGET_RECALL = 0.96
PROBES = 256
MAX_PASSES = 30

TREES = 8
GROUP_POINTS = 256
# Minimum neighbour list length. Shorter lists overlap too little for refinement to improve them.
LEAST_LIST = 24
# New trees are built at this interval to connect regions that do not share a neighbour yet.
PASSES_PER_FOREST = 6

# A tree's upper levels are built from a sample, down to cells of about this size; a task builds the rest.
CELL_POINTS = 32_768
MAX_CELLS = 8_192
SAMPLE_PER_CELL = 32

_PAIRS_AT_ONCE = 65_536
_LISTS = "point long, neighbour array<long>, distance array<double>"


def approximate_edges(
    points: DataFrame, size: int, metric: str, count: int
) -> DataFrame:
    """Return (point, neighbour, distance) for each point's `count` approximate neighbours, including itself.

    `points` should be materialised and hold `size` rows of (point, features).
    """
    points, count, length = (
        points.select("point", "features"),
        min(count, size),
        max(count, LEAST_LIST),
    )
    radii = _compute_exact_radii(
        points, bounded_sample(points, "point", size, PROBES, "probes"), metric, count
    )
    is_probe = F.expr(f"point IN ({', '.join(map(str, radii))})")

    neighbour_lists = _merge_neighbour_lists(
        _search_trees(points, size, metric, length, seed=0), length
    )
    for pass_number in naturals(1):
        nearest = neighbour_lists.select(
            "point",
            *(
                F.slice(name, 1, count).alias(name)
                for name in ("neighbour", "distance")
            ),
        )
        probe_rows = nearest.filter(is_probe).collect()
        num_missed = sum(
            distance > radii[row.point] + TIE_TOLERANCE
            for row in probe_rows
            for distance in row.distance
        )
        if num_missed <= (1 - TARGET_RECALL) * len(probe_rows) * (count - 1):
            return nearest.select(
                "point", F.inline(F.arrays_zip("neighbour", "distance"))
            )
        if pass_number == MAX_PASSES:
            raise RuntimeError(
                f"{MAX_PASSES} passes still miss too many neighbours; use the exact search"
            )
        if pass_number % PASSES_PER_FOREST:
            candidates = _refine_via_shared_neighbours(
                points, neighbour_lists, metric, length, pass_number
            )
        else:
            candidates = _search_trees(points, size, metric, length, pass_number)
        neighbour_lists = _merge_neighbour_lists(
            neighbour_lists.union(candidates), length
        )


def _compute_exact_radii(
    points: DataFrame, probes: pa.Table, metric: str, count: int
) -> dict[int, float]:
    """Return each probe's distance to the farthest of its `count` exact nearest neighbours."""
    ids = probes["point"].to_numpy()
    vectors = as_matrix(probes["features"])

    def find_top_k_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(ids), count), np.inf)
        for batch in batches:
            distances = np.hstack(
                [top_k, distance_matrix(vectors, as_matrix(batch["features"]), metric)]
            )
            top_k = np.partition(distances, count - 1)[:, :count]
        yield pa.record_batch(
            {"point": np.repeat(ids, count), "distance": top_k.ravel()}
        )

    rank = F.row_number().over(Window.partitionBy("point").orderBy("distance"))
    ranked = (
        points.select("features")
        .mapInArrow(find_top_k_distances, "point long, distance double")
        .withColumn("rank", rank)
    )
    return dict(ranked.filter(F.col("rank") == count).drop("rank").collect())


def _search_trees(
    points: DataFrame, size: int, metric: str, length: int, seed: int
) -> DataFrame:
    """Return each point's nearest neighbours within its leaf, as one list per tree."""
    num_cells = min(1 << _required_depth(size, CELL_POINTS), MAX_CELLS)
    # When more than MAX_CELLS cells would be needed, each cell is split randomly into blocks.
    blocks_per_cell = ceil(size / (num_cells * CELL_POINTS))
    leaf_size = max(GROUP_POINTS, 4 * length)
    sample = as_matrix(
        bounded_sample(points, "point", size, num_cells * SAMPLE_PER_CELL, seed)[
            "features"
        ]
    )
    directions = np.random.default_rng([SEED, seed]).normal(
        size=(TREES, sample.shape[1], num_cells.bit_length() - 1)
    )
    thresholds = [
        _split_at_medians(sample @ tree_directions)[1] for tree_directions in directions
    ]

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["features"])
            hashes = as_matrix(batch["coins"])
            for tree in range(TREES):
                cell_ids = _route_to_leaves(
                    vectors @ directions[tree], thresholds[tree], hashes[:, tree]
                )
                block_ids = (
                    (tree * num_cells + cell_ids) * blocks_per_cell
                    + (hashes[:, tree] >> 32) % blocks_per_cell
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "point": batch["point"],
                        "features": batch["features"],
                        "block": block_ids,
                    }
                )

    def search_block(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        block = block.sort_by("point")
        vectors = as_matrix(block["features"])
        rng = np.random.default_rng([SEED, seed, 1 + key[0].as_py()])
        leaves, _ = _split_at_medians(
            vectors
            @ rng.normal(
                size=(vectors.shape[1], _required_depth(len(block), leaf_size))
            )
        )
        members = block.take(np.concatenate(leaves)).append_column(
            "radius", [np.full(len(block), np.inf)]
        )
        return pa.table(
            _find_neighbours_within_groups(
                members, np.array(list(map(len, leaves))), metric, length
            )
        )

    hashes = F.array(
        *(F.xxhash64(F.lit(seed), F.lit(tree), "point") for tree in range(TREES))
    )
    with_blocks = points.withColumn("coins", hashes).mapInArrow(
        assign_blocks, "point long, features array<double>, block int"
    )
    partitioned = with_blocks.repartitionById(
        min(
            TREES * num_cells * blocks_per_cell, shuffle_partitions(points.sparkSession)
        ),
        "block",
    )
    return partitioned.groupBy("block").applyInArrow(search_block, _LISTS)


def _refine_via_shared_neighbours(
    points: DataFrame, neighbour_lists: DataFrame, metric: str, length: int, seed: int
) -> DataFrame:
    """Find candidates to improve `neighbour_lists` by comparing points that share a neighbour."""
    memberships = points.join(neighbour_lists, "point").select(
        F.struct("point", "features", F.array_max("distance").alias("radius")).alias(
            "member"
        ),
        F.explode("neighbour").alias("shared"),
    )
    # Spark also applies this limit before the shuffle. Oversized groups are resampled in the next pass.
    sample_rank = F.row_number().over(
        Window.partitionBy("shared").orderBy(
            F.xxhash64(F.lit(seed), "shared", "member.point")
        )
    )
    groups = (
        memberships.withColumn("turn", sample_rank)
        .filter(F.col("turn") <= GROUP_POINTS)
        .groupBy("shared")
    )

    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.Table.from_struct_array(batch["members"].flatten())
            yield _find_neighbours_within_groups(
                members, batch["members"].value_lengths().to_numpy(), metric, length
            )

    return groups.agg(F.collect_list("member").alias("members")).mapInArrow(
        search_groups, _LISTS
    )


def _merge_neighbour_lists(neighbour_lists: DataFrame, length: int) -> DataFrame:
    """Merge each point's lists into its `length` nearest neighbours and materialise the result."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.repeat(
                batch["point"].to_numpy(), batch["neighbour"].value_lengths()
            )
            yield _select_top_k(
                points,
                batch["neighbour"].flatten().to_numpy(),
                batch["distance"].flatten().to_numpy(),
                length,
            )

    by_point = neighbour_lists.repartition(
        shuffle_partitions(neighbour_lists.sparkSession), "point"
    ).groupBy("point")
    aggregated = by_point.agg(
        F.collect_list(F.struct("neighbour", "distance")).alias("lists")
    )
    flattened = aggregated.select(
        "point",
        *(F.flatten(f"lists.{name}").alias(name) for name in ("neighbour", "distance")),
    )
    return materialise(flattened.mapInArrow(merge, _LISTS))


def _required_depth(num_points: int, max_leaf_size: int) -> int:
    """Return how many times `num_points` must be halved to be at most `max_leaf_size`."""
    return (ceil(num_points / max_leaf_size) - 1).bit_length()


def _split_at_medians(projections: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Split at the median of each column in turn. Return each leaf's rows and the thresholds in 1-based heap order."""
    groups, thresholds = [np.arange(len(projections))], [0.0]
    for values in projections.T:
        groups = [
            half
            for rows in groups
            for half in np.array_split(rows[np.argsort(values[rows], kind="stable")], 2)
        ]
        thresholds += [
            values[left_rows].max(initial=-np.inf) for left_rows in groups[::2]
        ]
    return groups, np.array(thresholds)


def _route_to_leaves(
    projections: np.ndarray, thresholds: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index. A hash bit breaks ties at a threshold, so tied rows also split evenly."""
    nodes = np.ones(len(projections), np.int64)
    for level, values in enumerate(projections.T):
        nodes = 2 * nodes + np.where(
            values == thresholds[nodes], hashes >> level & 1, values > thresholds[nodes]
        )
    return nodes - len(thresholds)


def _find_neighbours_within_groups(
    members: pa.Table, sizes: np.ndarray, metric: str, length: int
) -> pa.RecordBatch:
    """Return each member's nearest neighbours within its group and `radius`. Groups are contiguous in `members`."""
    ids = members["point"].to_numpy()
    radii = members["radius"].to_numpy()
    vectors = as_matrix(members["features"])
    term_fn = np.abs if metric == MANHATTAN else np.square
    offsets = np.cumsum(sizes) - sizes
    candidates = []
    for size, groups in group_indices_by_value(sizes).items():
        for chunk in np.array_split(
            groups, min(len(groups), ceil(len(groups) * size**2 / _PAIRS_AT_ONCE))
        ):
            rows = offsets[chunk, None] + np.arange(size)
            kth = min(length, size) - 1
            sums, term = np.zeros((2, len(chunk), size, size))
            for values in np.ascontiguousarray(vectors[rows].transpose(2, 0, 1)):
                sums += term_fn(
                    np.subtract(values[:, :, None], values[:, None], out=term), out=term
                )
            distances = sums if metric == MANHATTAN else np.sqrt(sums)
            limits = np.minimum(radii[rows], np.partition(distances, kth)[:, :, kth])
            group, src, dst = np.nonzero(distances <= limits[:, :, None])
            candidates.append(
                (
                    ids[rows[group, src]],
                    ids[rows[group, dst]],
                    distances[group, src, dst],
                )
            )
    return _select_top_k(*map(np.concatenate, zip(*candidates)), length)


def _select_top_k(
    points: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return each point's top `length` distinct neighbours, ordered by distance then id, in the `_LISTS` schema."""
    order = np.lexsort((neighbours, distances, points))
    order = order[
        (np.diff(points[order], prepend=-1) != 0)
        | (np.diff(neighbours[order], prepend=-1) != 0)
    ]
    ids, offsets, point_indices = np.unique(
        points[order], return_index=True, return_inverse=True
    )
    in_top_k = np.arange(len(order)) - offsets[point_indices] < length
    neighbour, distance = (
        as_list_array(point_indices[in_top_k], values[order[in_top_k]], len(ids))
        for values in (neighbours, distances)
    )
    return pa.record_batch({"point": ids, "neighbour": neighbour, "distance": distance})
