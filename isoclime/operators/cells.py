"""Spatial pruning for nearest-neighbour search: sketches, k-d tree cells and bounding boxes.

A *sketch* is a low-dimensional linear projection of a vector. The distance between two sketches is
a lower bound on the distance between their vectors, so any candidate whose sketch is outside the
search radius can be pruned. A k-d tree partitions sketches into *cells*. The same tree structure
routes points to tasks and, within a task, selects the candidates each point is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from isoclime.functions.vectors import MANHATTAN, distance_matrix, lengths

SKETCH_WIDTH = 8
_LEAF_POINTS = 192
_PAIRS_PER_BATCH = 262_144
_DIFFERENCES_PER_BATCH = 4_096
_EMPTY_SLOT = complex(np.inf, np.inf)

# Bounds are relaxed by this fraction of a vector's norm, which far exceeds a sketch's rounding error.
_ROUNDING_TOLERANCE = 1e-12


def sketch_matrix(sample: np.ndarray, metric: str) -> np.ndarray:
    """Return the projection matrix that maps vectors to sketches.

    Euclidean distance uses the leading principal axes. Manhattan distance uses the signs of those
    axes, which adapt to the data, plus an equal number of sums of adjacent coordinates to capture
    variation the axes miss.
    """
    num_dims = sample.shape[1]
    width = min(SKETCH_WIDTH, num_dims)
    centred = sample - sample.mean(axis=0)
    axes = np.linalg.eigh(np.nan_to_num(centred.T @ centred, posinf=0, neginf=0))[1][
        :, -width:
    ].copy()
    if metric == MANHATTAN:
        return np.hstack(
            [np.sign(axes), np.eye(width)[np.arange(num_dims) * width // num_dims]]
        )
    return axes


def sketch_lower_bounds(differences: np.ndarray, metric: str) -> np.ndarray:
    """Return a lower bound on the vector distance for each row of sketch differences."""
    if metric != MANHATTAN:
        return lengths(differences, metric)
    signed, adjacent = np.hsplit(np.abs(differences), 2)
    return np.maximum(signed.max(axis=1), adjacent.sum(axis=1))


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts[1:])))


@dataclass(frozen=True, eq=False)
class CellTree:
    """A median-split k-d tree stored in heap order: node 1 is the root and node n has children 2n and 2n + 1."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def split(cls, sketches: np.ndarray, min_cells: int) -> CellTree:
        """Build a tree of roughly balanced cells, rounding `min_cells` up to a power of two."""
        num_cells = 1 << max(min_cells - 1, 0).bit_length()
        axes = np.zeros(num_cells, dtype=int)
        thresholds = np.zeros(num_cells)
        pending = {1: sketches}
        for node in range(1, num_cells):
            rows = pending.pop(node)
            if len(rows):
                axes[node] = rows.var(axis=0).argmax()
                values = rows[:, axes[node]]
                # Keep the threshold below the maximum, or a node where most rows share that value would never split.
                thresholds[node] = min(
                    np.median(values), np.nextafter(values.max(), -np.inf)
                )
            is_above = rows[:, axes[node]] > thresholds[node]
            pending[2 * node], pending[2 * node + 1] = rows[~is_above], rows[is_above]
        return cls(axes, thresholds)

    def __len__(self) -> int:
        return len(self.axes)

    def locate(self, sketches: np.ndarray) -> np.ndarray:
        rows = np.arange(len(sketches))
        nodes = np.ones(len(sketches), dtype=int)
        for _ in range(len(self).bit_length() - 1):
            nodes = 2 * nodes + (sketches[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self)


def build_bounding_boxes(num_cells: int, cell_boxes: dict[int, tuple]) -> np.ndarray:
    """Compute the (low, high) bounding box of every tree node from the boxes of the non-empty cells."""
    width = len(next(iter(cell_boxes.values()))[0])
    low = np.full((2 * num_cells, width), np.inf)
    high = np.full((2 * num_cells, width), -np.inf)
    for cell, corners in cell_boxes.items():
        low[num_cells + cell], high[num_cells + cell] = corners
    for node in range(num_cells - 1, 0, -1):
        low[node] = np.minimum(low[2 * node], low[2 * node + 1])
        high[node] = np.maximum(high[2 * node], high[2 * node + 1])
    return np.stack([low, high], axis=1)


def may_be_within_radius(
    candidates: np.ndarray, queries: np.ndarray, radii: np.ndarray, metric: str
) -> np.ndarray:
    """Return a candidate-by-query mask of the pairs that may be within the query's radius.

    This fast prefilter has no false negatives and few false positives. It uses single precision for
    Manhattan distance and one matrix product for Euclidean, with a margin that exceeds the rounding
    error of either.
    """
    origin = candidates.mean(axis=0)
    candidates, queries = candidates - origin, queries - origin
    if metric == MANHATTAN:
        error_bound = (
            np.finfo(np.float32).eps
            * (candidates.shape[1] + 2)
            * (2 * np.abs(queries).sum(axis=1) + radii)
            + 1e-30
        )
        approx_distances = distance_matrix(
            candidates.astype(np.float32), queries.astype(np.float32), metric
        )
        return ~(approx_distances > (radii + error_bound).astype(np.float32))
    candidate_sq_norms, query_sq_norms = (
        np.square(rows).sum(axis=1) * (1 - _ROUNDING_TOLERANCE)
        for rows in (candidates, queries)
    )
    products = (
        np.column_stack([-2 * candidates, candidate_sq_norms])
        @ np.column_stack([queries, np.ones(len(queries))]).T
    )
    return products <= np.square(radii) - query_sq_norms


@dataclass(frozen=True, eq=False)
class Search:
    """A k-nearest-neighbour search with k = `count`.

    With a `tolerance` and k = 1, it also finds the earliest candidate within `tolerance` of the nearest distance.
    """

    metric: str
    sketch: np.ndarray
    count: int
    tolerance: float = 0.0

    def cells_in_reach(
        self, boxes: np.ndarray, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each cell with the indices of the queries that must search it. `radii` may shrink during iteration."""
        sketches = queries @ self.sketch
        num_cells = len(boxes) // 2
        margins = self.tolerance + _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1)
        stack = [(1, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            low, high = boxes[node]
            if not len(rows) or low[0] > high[0]:
                continue
            box_offsets = sketches[rows] - np.clip(sketches[rows], low, high)
            rows = rows[
                sketch_lower_bounds(box_offsets, self.metric)
                <= radii[rows] * (1 + _ROUNDING_TOLERANCE) + margins[rows]
            ]
            if node < num_cells:
                stack += [(2 * node, rows), (2 * node + 1, rows)]
            elif len(rows):
                yield node - num_cells, rows

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the matches as (query row, candidate row, distance) arrays, sorted by query.

        Distance ties are broken by candidate row. Candidates outside a query's radius are excluded.
        `radii` shrinks in place as matches are found.
        """
        sketches = candidates @ self.sketch
        tree = CellTree.split(
            sketches, len(candidates) // max(_LEAF_POINTS, 4 * self.count)
        )
        leaves = group_indices_by_value(tree.locate(sketches))
        leaf_boxes = {
            leaf: (sketches[rows].min(axis=0), sketches[rows].max(axis=0))
            for leaf, rows in leaves.items()
        }

        # Search each query's own leaf first, because its matches shrink the radius the most.
        matches = _TopKMatches(self, queries, radii, candidates)
        query_leaves = tree.locate(queries @ self.sketch)
        for leaf, rows in group_indices_by_value(query_leaves).items():
            if leaf in leaves:
                matches.compare(rows, leaves[leaf])
        for leaf, rows in self.cells_in_reach(
            build_bounding_boxes(len(tree), leaf_boxes), queries, radii
        ):
            matches.compare(rows[query_leaves[rows] != leaf], leaves[leaf])
        return matches.best()


class _TopKMatches:
    """The running top-k matches and resulting search radii for one block of queries.

    Each query has `count` slots, regardless of the number of candidates or ties. A slot packs a
    distance and a candidate row into one complex number, because NumPy sorts complex values by real
    part and then imaginary part.
    """

    def __init__(
        self,
        search: Search,
        queries: np.ndarray,
        radii: np.ndarray,
        candidates: np.ndarray,
    ):
        self.metric = search.metric
        self.count = search.count
        self.tolerance = search.tolerance
        self.queries = queries
        self.radii = radii
        self.candidates = candidates
        self.places = np.full((len(queries), self.count), _EMPTY_SLOT)
        self.near_ties = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]

    def compare(self, query_rows: np.ndarray, leaf_rows: np.ndarray) -> None:
        batch_size = max(1, _PAIRS_PER_BATCH // max(len(leaf_rows), self.count))
        for start in range(0, len(query_rows), batch_size):
            self._compare(query_rows[start : start + batch_size], leaf_rows)

    def best(self) -> tuple[np.ndarray, ...]:
        if not self.tolerance:
            self.places.sort()
            is_filled = self.places != _EMPTY_SLOT
            query_rows = np.repeat(np.arange(len(is_filled)), is_filled.sum(axis=1))
            return (
                query_rows,
                self.places.imag[is_filled].astype(int),
                self.places.real[is_filled],
            )
        query_rows, candidate_rows, distances = map(
            np.concatenate, zip(*self.near_ties)
        )
        order = np.flatnonzero(distances <= self.radii[query_rows] + self.tolerance)
        order = order[
            np.lexsort((candidate_rows[order], distances[order], query_rows[order]))
        ]
        return query_rows[order], candidate_rows[order], distances[order]

    def _compare(self, query_rows: np.ndarray, leaf_rows: np.ndarray) -> None:
        queries = self.queries[query_rows]
        candidates = self.candidates[leaf_rows]
        kth = self.count - 1
        if len(leaf_rows) >= self.count and np.isinf(self.radii[query_rows]).all():
            self.radii[query_rows] = np.partition(
                distance_matrix(candidates, queries, self.metric), kth, axis=0
            )[kth]
        pair_mask = may_be_within_radius(
            candidates, queries, self.radii[query_rows] + self.tolerance, self.metric
        )
        candidate_idx, query_idx = np.divmod(np.flatnonzero(pair_mask), len(query_rows))
        pair_query_rows = query_rows[query_idx]
        distances = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _DIFFERENCES_PER_BATCH):
            batch = slice(start, start + _DIFFERENCES_PER_BATCH)
            distances[batch] = lengths(
                queries[query_idx[batch]] - candidates[candidate_idx[batch]],
                self.metric,
            )

        in_radius = distances <= self.radii[pair_query_rows]
        if in_radius.any():
            self._offer(
                pair_query_rows[in_radius],
                leaf_rows[candidate_idx[in_radius]],
                distances[in_radius],
            )

        if self.tolerance:
            # A candidate always loses the tie-break to an earlier one that is at least as close. Dropping
            # it avoids matching every member of a large group of near-duplicates.
            distance_table = np.full((len(leaf_rows) + 1, len(query_rows)), np.inf)
            distance_table[candidate_idx + 1, query_idx] = distances
            keep = distances <= self.radii[pair_query_rows] + self.tolerance
            keep &= (
                distances
                < np.minimum.accumulate(distance_table)[candidate_idx, query_idx]
            )
            self.near_ties.append(
                (pair_query_rows[keep], leaf_rows[candidate_idx[keep]], distances[keep])
            )

    def _offer(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge these pairs into each query's top k, evicting worse matches and updating the radii."""
        order = np.argsort(query_rows)
        kth = self.count - 1
        updated_rows, group_starts, group_idx = np.unique(
            query_rows[order], return_index=True, return_inverse=True
        )
        slot_idx = self.count + np.arange(len(order)) - group_starts[group_idx]
        merged = np.full((len(updated_rows), slot_idx.max() + 1), _EMPTY_SLOT)
        merged[:, : self.count] = self.places[updated_rows]
        merged[group_idx, slot_idx] = distances[order] + 1j * candidate_rows[order]
        merged.partition(kth)
        self.places[updated_rows] = merged[:, : self.count]
        self.radii[updated_rows] = np.minimum(
            self.radii[updated_rows], merged[:, kth].real
        )
