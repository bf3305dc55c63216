"""Distances between feature vectors, implemented as Spark expressions and in NumPy for Arrow batches.

Both implementations sum coordinates in the same order, so results are bit-identical and a point is
assigned to the same cluster during fitting and prediction.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from isoclime.errors import require_choice

MANHATTAN = "manhattan"
EUCLIDEAN = "euclidean"
METRICS = (MANHATTAN, EUCLIDEAN)

# SQL templates per metric: (term for each coordinate difference, final transform of the sum).
_DISTANCE_FORMULAS = {
    MANHATTAN: ("abs({0})", "{0}"),
    EUCLIDEAN: ("({0}) * ({0})", "sqrt({0})"),
}

# Distances within this tolerance are treated as equal, so floating-point error never breaks a tie.
TIE_TOLERANCE = 1e-9

# Above this many terms, the generated method is too large for the JVM to compile.
_MAX_UNROLLED_WIDTH = 64

# Distance matrices are computed in chunks of this many elements to fit in the CPU cache.
_CHUNK_ELEMENTS = 65_536


def array_literal(values: np.ndarray) -> Column:
    """Build a constant array of doubles or longs with the shape of `values`, sent to Spark as a single literal."""
    element_type = "long" if np.issubdtype(values.dtype, np.integer) else "double"
    data_type = "array<" * values.ndim + element_type + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def distance(
    point: str,
    centroid: str | Sequence[float],
    n_dims: int,
    metric: str,
    unroll: bool = True,
) -> Column:
    """Return the distance from the array column `point` to a constant vector or a SQL array expression.

    The unrolled sum supports codegen and is several times faster than the higher-order function
    version, which Spark interprets. High-dimensional vectors are never unrolled.
    """
    term_template, final_template = _DISTANCE_FORMULAS[
        require_choice("metric", metric, METRICS)
    ]
    if isinstance(centroid, str):
        coordinates = [f"{centroid}[{i}]" for i in range(n_dims)]
    else:
        coordinates = [f"{float(value)!r}D" for value in centroid]
        centroid = f"array({', '.join(coordinates)})"
    if unroll and n_dims <= _MAX_UNROLLED_WIDTH:
        sum_sql = " + ".join(
            term_template.format(f"{point}[{i}] - {value}")
            for i, value in enumerate(coordinates)
        )
    else:
        sum_sql = f"aggregate(zip_with({point}, {centroid}, (a, b) -> {term_template.format('a - b')}), 0D, (a, b) -> a + b)"
    return F.expr(final_template.format(sum_sql))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group `values` into an Arrow array of `n_rows` lists. The values must be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def lengths(differences: np.ndarray, metric: str) -> np.ndarray:
    """Return the norm of each row under `metric`."""
    terms = np.abs(differences) if metric == MANHATTAN else np.square(differences)
    sums = terms[:, 0].copy()
    for term in terms.T[1:]:
        sums += term
    return sums if metric == MANHATTAN else np.sqrt(sums)


def distance_matrix(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Return pairwise row distances with shape (len(left), len(right)). Pass the smaller matrix as `left`."""
    term_fn = np.abs if metric == MANHATTAN else np.square
    sums = np.empty((len(left), len(right)), left.dtype)
    chunk_size = max(256, _CHUNK_ELEMENTS // len(left))
    for start in range(0, len(right), chunk_size):
        coordinates = np.ascontiguousarray(right[start : start + chunk_size].T)
        chunk_sums = np.zeros((len(left), coordinates.shape[1]), left.dtype)
        term = np.empty_like(chunk_sums)
        for left_coords, right_coords in zip(left.T, coordinates, strict=True):
            np.subtract(right_coords, left_coords[:, None], out=term)
            chunk_sums += term_fn(term, out=term)
        sums[:, start : start + chunk_size] = chunk_sums
    return sums if metric == MANHATTAN else np.sqrt(sums, out=sums)


def find_nearest_centroids(
    centroids: np.ndarray, points: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest centroid. Ties go to the lowest index."""
    distances = distance_matrix(centroids, points, metric)
    nearest_indices = (distances <= distances.min(axis=0) + TIE_TOLERANCE).argmax(
        axis=0
    )
    return nearest_indices, distances[nearest_indices, np.arange(len(points))]
