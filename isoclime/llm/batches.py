"""Utilities for processing an Arrow batch in bounded-size slices."""

from collections.abc import Iterator

import numpy as np


def slice_by_cost(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield contiguous row slices with total cost at most `max_cost`. A row over the limit gets its own slice."""
    prefix_sums = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_cost, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop
