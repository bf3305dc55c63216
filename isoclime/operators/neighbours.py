"""Exact nearest-neighbour search without comparing all pairs.

The candidates are partitioned into cells with roughly equal point counts, and each cell is stored as
one or more blocks of bounded size. A search takes two passes:

1. Every query searches its home block, a block of its own cell. The distance to its k-th match there
   is an upper bound on the distance to its true neighbours.
2. The query is routed only to the other blocks whose bounding box is within that radius.

The top matches overall, ordered by distance and then by key, are the true neighbours. Skew is handled
on both sides. A block with too many queries is replicated across several salted partitions, called
lanes, that split its queries. Duplicate candidates are capped at the number that could appear in any
result; the excess duplicates reuse the results of the last indexed copy.

A task keeps only its block in memory. Queries are streamed, and matches are emitted batch by batch.
In a self-join, where the candidates are also the queries, the first pass shuffles each point only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoclime.errors import require_choice
from isoclime.functions.vectors import (
    MANHATTAN,
    METRICS,
    TIE_TOLERANCE,
    array_literal,
    as_list_array,
    as_matrix,
)
from isoclime.operators.cells import (
    CellTree,
    Search,
    build_bounding_boxes,
    sketch_matrix,
)
from isoclime.operators.forest import approximate_edges
from isoclime.operators.grouping import fits_broadcast, skew_aware_join
from isoclime.operators.starts import bounded_sample
from isoclime.session import materialise, create_small_dataframe

# Target and minimum cell sizes. Cells shrink below the target when that keeps more cores busy.
# Larger cells mean each query is routed to fewer of them.
CELL_POINTS = 65_536
MIN_CELL_POINTS = 256
SAMPLE_PER_CELL = 64

# Limits on the broadcast bounding boxes, the partitioning sample, shuffle partitions, and per-task work and memory.
MAX_CELLS = 16_384
MAX_SAMPLE = 262_144
MAX_TASKS = 65_536
BLOCK_POINTS = 131_072
BLOCK_QUERIES = 131_072
_QUERIES_AT_ONCE = 32_768
_VISITS_AT_ONCE = 1_048_576

_EDGES = "point long, neighbour long, distance double"
_MATCHES = "point long, neighbour array<long>, distance array<double>"
_HOME_MATCHES = _MATCHES + ", features array<double>, radius double, visits array<long>"


class NeighbourIndex:
    """An index for finding up to `count` nearest neighbours among points identified and ordered by `keys`.

    `points` holds the keys, `features` and `point`, an ID that increases in key order. Searches return
    *edges*: (point, neighbour, distance) rows using those IDs. If `exact` is false, neighbours of the
    indexed points come from an approximate `forest`, which may miss a few; other searches are always exact.
    """

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str],
        metric: str,
        count: int,
        exact: bool = True,
    ):
        if count < 1:
            raise ValueError("the number of neighbours must be at least 1")
        self.keys = list(keys)
        self.metric = require_choice("metric", metric, METRICS)
        self.count = count
        self.exact = exact
        self.points = assign_point_ids(points.select(*keys, "features").orderBy(*keys))
        self.size = self.points.count()

    def within(self) -> DataFrame:
        """Return edges with `rank` from each indexed point to its nearest other points. Materialise before reuse."""
        if self.exact or not self.size:
            edges = self._edges(None, self.count + 1)
        else:
            edges = approximate_edges(*self._candidates, self.metric, self.count + 1)
        return self._ranked(edges.filter(F.col("neighbour") != F.col("point")))

    def around(self, queries: DataFrame) -> DataFrame:
        """Return edges with `rank` from external (point, features) queries to their nearest indexed points."""
        return materialise(self._ranked(self._edges(queries, self.count)))

    def closest(self, queries: DataFrame) -> DataFrame:
        """Return one edge per query to its nearest indexed point, breaking ties by key order."""
        edges = self._edges(queries, 1, tolerance=TIE_TOLERANCE)
        window = Window.partitionBy("point")
        tied = edges.withColumn("least", F.min("distance").over(window))
        tied = tied.filter(F.col("distance") <= F.col("least") + TIE_TOLERANCE)
        nearest = tied.withColumn(
            "rank", F.row_number().over(window.orderBy("neighbour"))
        ).filter(F.col("rank") == 1)
        return nearest.select(*edges.columns)

    def for_all_points(self, results: DataFrame) -> DataFrame:
        """Map results from `point` IDs to keys, materialise them, and propagate them to the excess duplicates."""
        candidates, num_indexed = self._candidates if self.size else (None, 0)
        keyed_df = materialise(self.points.drop("features").join(results, "point"))
        if num_indexed == self.size:
            return keyed_df.drop("point")
        last_copies = candidates.filter(F.col("copy") > self.count)
        duplicates = skew_aware_join(
            self.points,
            last_copies.select("features", F.col("point").alias("last")),
            ["features"],
        )
        excess_df = duplicates.filter(F.col("point") > F.col("last")).select(
            *self.keys, F.col("last").alias("point")
        )
        shared_results = skew_aware_join(
            keyed_df.drop(*self.keys),
            last_copies.select("point"),
            ["point"],
            "left_semi",
        )
        return keyed_df.unionByName(
            skew_aware_join(
                materialise(excess_df), materialise(shared_results), ["point"]
            )
        ).drop("point")

    @cached_property
    def _blocks(self) -> _Blocks:
        return _Blocks(self.points, self.size, self.metric, self.count + 1)

    @cached_property
    def _candidates(self) -> tuple[DataFrame, int]:
        """The materialised points with excess duplicates removed, and their row count."""
        if self.exact:
            return self._blocks.candidates, self._blocks.size
        candidates = materialise(_limit_duplicate_points(self.points, self.count + 1))
        return candidates, candidates.count()

    def _edges(
        self, queries: DataFrame | None, count: int, tolerance: float = 0.0
    ) -> DataFrame:
        if not self.size:
            return create_small_dataframe(self.points.sparkSession, [], _EDGES)
        return self._blocks.search(
            queries, Search(self.metric, self._blocks.sketch, count, tolerance)
        )

    def _ranked(self, edges: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("point").orderBy("distance", "neighbour")
        )
        return edges.withColumn("rank", rank).filter(F.col("rank") <= self.count)


class _Blocks:
    """The first `max_copies` rows of each distinct feature vector, partitioned into cells and blocks.

    A sample determines only the cell boundaries. Bounding boxes are computed from all candidates, so
    the sample affects load balancing but not the results of an exact search.
    """

    def __init__(self, points: DataFrame, size: int, metric: str, max_copies: int):
        sc = points.sparkSession.sparkContext
        min_cells = min(sc.defaultParallelism, ceil(size / MIN_CELL_POINTS))
        num_cells = min(max(ceil(size / CELL_POINTS), min_cells), MAX_CELLS)
        sampled_rows = bounded_sample(
            points, "point", size, min(num_cells * SAMPLE_PER_CELL, MAX_SAMPLE), "cells"
        )
        sample = np.unique(as_matrix(sampled_rows["features"]), axis=0)
        self.sketch = sketch_matrix(sample, metric)
        self._tree = CellTree.split(sample @ self.sketch, num_cells)
        located = materialise(self._locate(_limit_duplicate_points(points, max_copies)))

        sketch_cols = [F.col("sketch")[axis] for axis in range(self.sketch.shape[1])]
        bounds = [F.array(*map(agg_func, sketch_cols)) for agg_func in (F.min, F.max)]
        cell_sizes = np.zeros(len(self._tree), dtype=int)
        boxes = {}
        for cell, cell_size, *box in (
            located.groupBy("cell").agg(F.count("*"), *bounds).collect()
        ):
            cell_sizes[cell], boxes[cell] = cell_size, box
        blocks_per_cell = np.maximum(np.ceil(cell_sizes / BLOCK_POINTS), 1).astype(int)
        self._first_block = np.concatenate([[0], blocks_per_cell.cumsum()])
        self._boxes = sc.broadcast(build_bounding_boxes(len(self._tree), boxes))
        self.size = int(cell_sizes.sum())
        self.candidates = self._with_block(located)

    def search(self, queries: DataFrame | None, search: Search) -> DataFrame:
        """Return edges that include each query's top matches. If `queries` is None, self-join the candidates."""
        boxes = self._boxes
        first_block = self._first_block
        if queries is None:
            home_input, search_partition = self._gather(), _search_own_blocks
        else:
            located = materialise(
                self._with_block(self._locate(queries.select("point", "features")))
            )
            unbounded_queries = located.withColumn("radius", F.lit(np.inf))
            home_input, search_partition = (
                self._meet(unbounded_queries, self._count_by_block(located)),
                _search_lanes,
            )

        def search_home_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for results in search_partition(search, batches):
                yield from _route_to_candidate_blocks(
                    search, results, boxes.value, first_block
                )

        def search_other_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for results in _search_lanes(search, batches):
                yield results.select(["point", "neighbour", "distance"])

        home_matches = materialise(
            home_input.mapInArrow(search_home_blocks, _HOME_MATCHES)
        )
        probes = home_matches.select(
            "point", "features", "radius", F.explode("visits").alias("block")
        )
        other_matches = self._meet(probes, self._count_by_block(probes)).mapInArrow(
            search_other_blocks, _MATCHES
        )
        matches = home_matches.select(*other_matches.columns).unionByName(other_matches)
        return matches.select("point", F.inline(F.arrays_zip("neighbour", "distance")))

    def _locate(self, points: DataFrame) -> DataFrame:
        """Add each point's `sketch` projection and the `cell` that contains it."""
        sketch, tree = self.sketch, self._tree

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sketches = as_matrix(batch["features"]) @ sketch
                sketch_array = _rows_as_lists(sketches)
                yield batch.append_column("sketch", sketch_array).append_column(
                    "cell", pa.array(tree.locate(sketches))
                )

        return points.mapInArrow(
            assign_cells, f"{points.schema.toDDL()}, sketch array<double>, cell long"
        )

    def _with_block(self, located: DataFrame) -> DataFrame:
        first_block, num_blocks = (
            _literal_element_at(values, "cell")
            for values in (self._first_block, np.diff(self._first_block))
        )
        return located.withColumn(
            "block", first_block + F.pmod(F.xxhash64("point"), num_blocks)
        ).drop("sketch", "cell")

    def _count_by_block(self, queries: DataFrame) -> np.ndarray:
        counts = np.zeros(self._first_block[-1])
        for block, count in queries.groupBy("block").count().collect():
            counts[block] = count
        return counts

    def _gather(self) -> DataFrame:
        """Partition the candidates by block, using the block ID as the lane and adding no query rows."""
        candidates = self.candidates.select(
            "point", "features", F.col("block").cast("int").alias("lane")
        )
        return _partition_by_lane(
            candidates.withColumn("asks", F.lit(0)), self._first_block[-1]
        )

    def _meet(self, queries: DataFrame, query_counts: np.ndarray) -> DataFrame:
        """Co-partition queries with their block, salting them into lanes of bounded size based on `query_counts`."""
        lane_counts = np.ceil(query_counts / BLOCK_QUERIES).astype(int)
        first_lane = _literal_element_at(lane_counts.cumsum() - lane_counts, "block")
        num_lanes = _literal_element_at(lane_counts, "block")
        salted_lane = (
            (first_lane + F.pmod(F.xxhash64("block", "point"), num_lanes))
            .cast("int")
            .alias("lane")
        )
        all_lanes = F.explode(
            F.sequence(first_lane, first_lane + num_lanes - 1).cast("array<int>")
        ).alias("lane")
        salted_queries = queries.select(
            "point", "features", "radius", "block", salted_lane, F.lit(1).alias("asks")
        )
        replicas = self.candidates.filter(num_lanes > 0).select(
            "point", "features", all_lanes, F.lit(0).alias("asks")
        )
        return _partition_by_lane(
            salted_queries.unionByName(replicas, allowMissingColumns=True),
            lane_counts.sum(),
        )


def _partition_by_lane(df: DataFrame, num_lanes: int) -> DataFrame:
    # Lanes are few and compute-heavy, so assign them round-robin; hash partitioning would cause skew.
    partitioned_df = df.repartitionById(int(np.clip(num_lanes, 1, MAX_TASKS)), "lane")
    return partitioned_df.sortWithinPartitions("lane", "asks", "point")


def _limit_duplicate_points(points: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first `max_copies` rows per distinct feature vector of the materialised points.

    Wherever duplicates are dropped, `copy` numbers the retained rows.
    """
    hashed = points.select("point", "features", F.xxhash64("features").alias("digest"))
    # Spark also applies this limit before the shuffle, so a heavily duplicated point never overloads one task.
    copy_number = F.row_number().over(
        Window.partitionBy("digest", "features").orderBy("point")
    )

    def limit_copies(df: DataFrame) -> DataFrame:
        return df.select("point", "features", copy_number.alias("copy")).filter(
            F.col("copy") <= max_copies
        )

    # A point with a rare hash cannot have excess duplicates, so its features need not be shuffled to check.
    hot_keys = materialise(
        hashed.groupBy("digest")
        .count()
        .filter(F.col("count") > max_copies)
        .select("digest")
    )
    if not fits_broadcast(hot_keys):
        return limit_copies(hashed)
    rare_df, hot_df = (
        skew_aware_join(hashed, hot_keys, ["digest"], how, small=True)
        for how in ("left_anti", "left_semi")
    )
    return limit_copies(hot_df).unionByName(
        rare_df.drop("digest"), allowMissingColumns=True
    )


def _rows_as_lists(matrix: np.ndarray) -> pa.ListArray:
    return as_list_array(
        np.repeat(np.arange(len(matrix)), matrix.shape[1]), matrix.ravel(), len(matrix)
    )


def _literal_element_at(values: np.ndarray, index_col: str) -> Column:
    return array_literal(values)[F.col(index_col).cast("int")]


def _search_lanes(
    search: Search, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each lane's block into memory, then stream the lane's queries against it."""
    for _, lane_chunks in groupby(
        _pieces(batches), lambda chunk: chunk["lane"][0].as_py()
    ):
        point_ids = np.empty(0, dtype=int)
        vectors = np.empty((0, 0))
        for is_query, chunks in groupby(
            lane_chunks, lambda chunk: chunk["asks"][0].as_py()
        ):
            if is_query:
                for queries in chunks:
                    yield _search_block(search, queries, point_ids, vectors)
            else:
                unpacked = (
                    (chunk["point"].to_numpy(), as_matrix(chunk["features"]))
                    for chunk in chunks
                )
                point_ids, vectors = map(np.concatenate, zip(*unpacked))


def _search_own_blocks(
    search: Search, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each block into memory, then query it with its own points, one input chunk at a time."""
    for block, chunks in groupby(
        _pieces(batches), lambda chunk: chunk["lane"][0].as_py()
    ):
        point_ids, vectors = zip(
            *(
                (chunk["point"].to_numpy(), as_matrix(chunk["features"]))
                for chunk in chunks
            )
        )
        offsets = np.cumsum([len(chunk) for chunk in point_ids])
        point_ids, vectors = np.concatenate(point_ids), np.concatenate(vectors)
        for start, end in pairwise([0, *offsets]):
            queries = {
                "point": point_ids[start:end],
                "features": _rows_as_lists(vectors[start:end]),
                "radius": np.full(end - start, np.inf),
                "block": np.full(end - start, block),
            }
            yield _search_block(search, pa.record_batch(queries), point_ids, vectors)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded size, each holding only candidates or only queries from one lane."""
    for batch in batches:
        changes = np.diff(batch["lane"].to_numpy()) | np.diff(batch["asks"].to_numpy())
        for start, end in pairwise([0, *(np.flatnonzero(changes) + 1), len(batch)]):
            yield from _slice_batch(batch[start:end], _QUERIES_AT_ONCE)


def _slice_batch(batch: pa.RecordBatch, max_rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, max_rows) for start in range(0, len(batch), max_rows))


def _search_block(
    search: Search, queries: pa.RecordBatch, point_ids: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    """Return the queries with their matches in one block and their updated search radii."""
    radii = queries["radius"].to_numpy().copy()
    if len(point_ids):
        query_idx, match_idx, distance = search.nearest(
            as_matrix(queries["features"]), radii, vectors
        )
    else:
        query_idx, match_idx, distance = (
            np.empty(0, dtype=int),
            np.empty(0, dtype=int),
            np.empty(0),
        )
    neighbours, distances = (
        as_list_array(query_idx, values, len(queries))
        for values in (point_ids[match_idx], distance)
    )
    matches = {
        "point": queries["point"],
        "neighbour": neighbours,
        "distance": distances,
    }
    return pa.record_batch(
        {
            **matches,
            "features": queries["features"],
            "radius": radii,
            "block": queries["block"],
        }
    )


def _route_to_candidate_blocks(
    search: Search, results: pa.RecordBatch, boxes: np.ndarray, first_block: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace the queries' shared home `block` with `visits`, the other blocks each query must search.

    A query may need to search every block, so the batch size shrinks as the number of blocks grows.
    """
    home_block = results["block"][0].as_py()
    for queries in _slice_batch(
        results.drop_columns("block"), max(1, _VISITS_AT_ONCE // first_block[-1])
    ):
        probes = [np.empty((2, 0), dtype=int)]
        for cell, rows in search.cells_in_reach(
            boxes, as_matrix(queries["features"]), queries["radius"].to_numpy()
        ):
            blocks = (
                block
                for block in range(first_block[cell], first_block[cell + 1])
                if block != home_block
            )
            probes += [np.stack([rows, np.full_like(rows, block)]) for block in blocks]
        query_idx, block = np.hstack(probes)
        order = np.argsort(query_idx, kind="stable")
        yield queries.append_column(
            "visits", as_list_array(query_idx[order], block[order], len(queries))
        )


def assign_point_ids(points: DataFrame) -> DataFrame:
    """Add a `point` ID that increases in row order, and materialise the result."""
    return materialise(points.withColumn("point", F.monotonically_increasing_id()))


def find_similar_stations(
    points: DataFrame, count: int = 10, metric: str = MANHATTAN, exact: bool = True
) -> DataFrame:
    """Return (station, rank, neighbour, distance) for each station's nearest other stations.

    If `exact` is false, a few percent may be replaced by slightly more distant ones. Distances are still exact.
    """
    index = NeighbourIndex(points, ["station"], metric, count, exact)
    # Ranking already partitions the edges by point, so joining each point's station name does not reshuffle them.
    edges = index.for_all_points(index.within())
    names = index.points.select(
        F.col("point").alias("neighbour"), F.col("station").alias("name")
    )
    return skew_aware_join(edges, names, ["neighbour"]).select(
        "station", "rank", F.col("name").alias("neighbour"), "distance"
    )


def find_analogues(
    points: DataFrame, catalogue: DataFrame, metric: str = MANHATTAN
) -> DataFrame:
    """Return (station, analogue, distance), matching each point to the most similar station in `catalogue`."""
    index = NeighbourIndex(catalogue, ["station"], metric, 1)
    queries = assign_point_ids(points)
    matches = materialise(
        queries.select("station", "point").join(index.closest(queries), "point")
    )
    names = index.points.select(
        F.col("point").alias("neighbour"), F.col("station").alias("analogue")
    )
    return skew_aware_join(matches, names, ["neighbour"]).select(
        "station", "analogue", "distance"
    )
