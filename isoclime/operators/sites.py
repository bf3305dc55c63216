"""Deduplicate stations into sites: groups linked, directly or transitively, by near-identical profiles.

Points are partitioned into the cells of a k-d tree. Points just above a split are replicated to both
sides, so every linked pair shares a cell. Each task finds its local components and emits at most one
edge per point; a global connected components pass then merges the results.

No split can separate a dense group of near-duplicates, so oversized cells are hashed into blocks. A few
anchor points, replicated to every block, keep the group connected. Only points outside the cell's largest
component are then compared against all of its blocks, which is exact without an all-pairs comparison.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import TIE_TOLERANCE, as_matrix, total
from isoclime.operators.cells import CellTree
from isoclime.operators.components import connected_components
from isoclime.operators.grouping import skew_aware_join
from isoclime.operators.neighbours import assign_point_ids
from isoclime.operators.starts import bounded_sample, uniform_hash
from isoclime.session import materialise, shuffle_partitions

TOLERANCE = 0.5
CELL_POINTS = 4_096
BLOCK_POINTS = 16_384
ANCHORS = 1_024
MAX_CELLS = 16_384
SAMPLE_PER_CELL = 16


def merge_sites(
    points: DataFrame, width: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return (station, site, stations, distance, features) for each point with `width` features.

    Two stations are linked if no feature differs by more than `tolerance`. A site is named after its
    first station in byte order. `stations` is the site's station count, `features` is its mean vector,
    and `distance` is the station's Manhattan distance to that mean.
    """
    points = assign_point_ids(points.select("station", "features"))
    components = _find_components(points, tolerance + TIE_TOLERANCE).toDF(
        "point", "component"
    )
    labelled = materialise(points.join(components, "point", "left"))
    singletons = labelled.filter("component IS NULL")
    linked = labelled.filter("component IS NOT NULL")

    mean = F.array(*(F.avg(F.col("features")[index]) for index in range(width)))
    sites = linked.groupBy("component").agg(
        F.min("station").alias("site"),
        F.count("*").alias("stations"),
        mean.alias("mean"),
    )
    distance = total(
        F.zip_with(
            "features", "mean", lambda value, site_mean: F.abs(value - site_mean)
        )
    )
    merged = skew_aware_join(linked, materialise(sites), ["component"])
    merged = merged.select(
        "station",
        "site",
        "stations",
        distance.alias("distance"),
        F.col("mean").alias("features"),
    )
    return merged.union(
        singletons.select("station", "station", F.lit(1), F.lit(0.0), "features")
    )


def _find_components(points: DataFrame, radius: float) -> DataFrame:
    num_points = points.count()
    if not num_points:
        return points.select("point", "point")
    num_cells = min(ceil(num_points / CELL_POINTS), MAX_CELLS)
    sample = as_matrix(
        bounded_sample(
            points, "point", num_points, (num_cells + 8) * SAMPLE_PER_CELL, "sites"
        )["features"]
    )
    # Deduplicate the sample, or dense groups would attract splits that only replicate them to both sides.
    tree = CellTree.split(
        sample[np.unique(_label_local_components(sample, radius))], num_cells
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cell_ids = _find_candidate_cells(
                tree, as_matrix(batch["features"]), radius
            )
            yield batch.take(rows).append_column("cell", pa.array(cell_ids))

    cell_points = points.select("point", "features").mapInArrow(
        assign_cells, "point long, features array<double>, cell long"
    )
    cell_points = _with_block_counts(materialise(cell_points), "blocks")
    is_anchor = (
        uniform_hash("anchors", "point") * F.col("blocks") < ANCHORS / BLOCK_POINTS
    )
    block_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
        F.array(_hash_block_id("blocks"))
    )
    sites = connected_components(
        _build_edges(
            cell_points.withColumn("block", F.explode(block_ids)),
            ["cell", "block"],
            radius,
        )
    )

    skewed_points = cell_points.filter("blocks > 1")
    if skewed_points.isEmpty():
        return sites
    skewed_points = materialise(
        skewed_points.join(sites.toDF("point", "site"), "point", "left")
    )
    site_sizes = skewed_points.groupBy("cell", "site").agg(
        F.count("site").alias("members")
    )
    largest_sites = site_sizes.groupBy("cell").agg(
        F.max(F.struct("members", "site"))["site"].alias("largest")
    )
    remaining = skewed_points.join(F.broadcast(largest_sites), "cell").filter(
        "site IS NULL OR site != largest"
    )
    remaining = _with_block_counts(materialise(remaining), "parties")

    queries = remaining.withColumn(
        "block", F.explode(_all_block_ids("blocks"))
    ).withColumn("party", _hash_block_id("parties"))
    candidates = skewed_points.join(
        F.broadcast(remaining.select("cell", "parties").distinct()), "cell"
    )
    candidates = candidates.withColumn(
        "party", F.explode(_all_block_ids("parties"))
    ).withColumn("block", _hash_block_id("blocks"))
    replicated = candidates.unionByName(queries.drop("largest"))
    return connected_components(
        sites.union(_build_edges(replicated, ["cell", "block", "party"], radius))
    )


def _with_block_counts(cell_points: DataFrame, name: str) -> DataFrame:
    """Add the number of blocks that each point's cell needs. The broadcast has one row per cell."""
    counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_POINTS).alias(name)
    )
    return cell_points.join(F.broadcast(materialise(counts)), "cell")


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _hash_block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("point"), count)


def _build_edges(members: DataFrame, group_keys: list[str], radius: float) -> DataFrame:
    def build_local_edges(points: pa.Table) -> pa.Table:
        points = points.sort_by("point")
        ids = points["point"].to_numpy()
        root_ids = ids[_label_local_components(as_matrix(points["features"]), radius)]
        return pa.table({"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]})

    partitioned = members.select(*group_keys, "point", "features").repartition(
        shuffle_partitions(members.sparkSession), *group_keys
    )
    return partitioned.groupBy(*group_keys).applyInArrow(
        build_local_edges, "a long, b long"
    )


def _find_candidate_cells(
    tree: CellTree, vectors: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired row indices and cell ids. Rows at most `radius` above a split go to both sides."""
    rows = np.arange(len(vectors))
    nodes = np.ones(len(vectors), dtype=int)
    for _ in range(len(tree).bit_length() - 1):
        offsets = vectors[rows, tree.axes[nodes]] - tree.cuts[nodes]
        below, above = offsets <= radius, offsets > 0
        rows = np.r_[rows[below], rows[above]]
        nodes = np.r_[2 * nodes[below], 2 * nodes[above] + 1]
    return rows, nodes - len(tree)


def _label_local_components(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Label each row with the index of its connected component's root row.

    Each row is compared only with unvisited rows near it on the widest axis, so dense groups stay cheap.
    """
    axes = np.argsort(-np.ptp(vectors, axis=0))
    order = np.argsort(vectors[:, axes[0]], kind="stable")
    values = vectors[order][:, axes]
    sort_coords, filter_coords = (
        np.ascontiguousarray(values[:, axis]) for axis in (0, len(axes) // 2)
    )
    lower_bounds = np.searchsorted(
        sort_coords, np.nextafter(sort_coords - 1.001 * radius, -np.inf)
    )
    upper_bounds = np.searchsorted(
        sort_coords, np.nextafter(sort_coords + 1.001 * radius, np.inf), "right"
    )

    roots = np.arange(len(order))
    unvisited = np.ones(len(order), dtype=bool)
    for root in filter(unvisited.__getitem__, range(len(order))):
        unvisited[root], frontier = False, [root]
        while frontier:
            row = frontier.pop()
            neighbours = lower_bounds[row] + np.flatnonzero(
                unvisited[lower_bounds[row] : upper_bounds[row]]
            )
            neighbours = neighbours[
                np.abs(filter_coords[neighbours] - filter_coords[row]) <= radius
            ]
            neighbours = neighbours[
                (np.abs(values[neighbours] - values[row]) <= radius).all(axis=1)
            ]
            unvisited[neighbours], roots[order[neighbours]] = False, order[root]
            frontier += neighbours.tolist()
    return roots
