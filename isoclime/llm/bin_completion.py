"""Bin packing by bin completion (Korf, 2003), applied to the item lengths within a single task.

The branch-and-bound search fills one bin at a time, starting with the longest remaining item. It
branches over the undominated completions of that bin, fullest first, and prunes a branch as soon as
its wasted capacity means it cannot improve on the incumbent (the best packing so far). Best-fit
decreasing provides the initial incumbent, and later ones by completing partial packings.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain

import numpy as np

Bins = list[list[int]]

# Number of times the search completes its partial packing with best-fit decreasing as it descends.
_INCUMBENTS = 8


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_idx = bisect_left(open_bins, (length, 0))
        free_space, bin_idx = (
            open_bins.pop(best_fit_idx)
            if best_fit_idx < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return bins


def complete_bins(lengths: Sequence[int], capacity: int, steps: int) -> Bins:
    """Pack `lengths`, each from 1 to `capacity`, into the fewest bins found within a search budget of `steps`.

    The result is optimal if the search finishes within budget, and is never worse than best-fit decreasing.
    """
    if not all(1 <= length <= capacity for length in lengths):
        raise ValueError(f"every piece must be 1 to {capacity} long")
    search = _BinCompletionSearch(lengths, capacity, steps)
    with suppress(_SearchBudgetExceeded):
        search.run()
    search.offer(search.deepest)
    return search.best


class _SearchBudgetExceeded(Exception):
    pass


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.best = best_fit_decreasing(lengths, capacity)
        self.deepest = []
        self._pieces = Counter(lengths)
        self._volume = sum(lengths)
        self._capacity = capacity
        self._steps = steps
        # Unassigned items: counts indexed by length, and distinct lengths in ascending order.
        self._left = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
        self._lengths = sorted(self._pieces)

    def run(self) -> None:
        """Run a depth-first search. `branches[i]` yields the completions of bin i, and `path[i]` is the current one."""
        lower_bound = self._least_waste()
        stride = len(self.best) // _INCUMBENTS + 1
        path, branches = [], [self._completions(0)]
        while branches and lower_bound <= self._affordable_waste():
            del path[len(branches) - 1 :]
            completion, waste = next(branches[-1], (None, None))
            if completion is None:
                branches.pop()
                continue
            path.append(completion)
            if not self._lengths:
                self.best = list(path)
            elif waste + self._least_waste() <= self._affordable_waste():
                branches.append(self._completions(waste))
                if len(path) > len(self.deepest):
                    self.deepest = list(path)
                    if len(path) % stride == 0:
                        self.offer(path)

    def offer(self, bins: Bins) -> None:
        """Complete a partial packing with best-fit decreasing, and keep it if it improves on the incumbent."""
        remaining = self._pieces - Counter(chain.from_iterable(bins))
        self.best = min(
            self.best,
            bins + best_fit_decreasing(remaining.elements(), self._capacity),
            key=len,
        )

    def _affordable_waste(self) -> int:
        return (len(self.best) - 1) * self._capacity - self._volume

    def _least_waste(self) -> int:
        """Return a lower bound on waste: items over half capacity need a bin each; others are treated as divisible."""
        residuals = np.arange((self._capacity + 1) // 2)
        return int(
            np.cumsum(
                residuals
                * (self._left[::-1][: len(residuals)] - self._left[: len(residuals)])
            ).max()
        )

    def _completions(self, prior_waste: int) -> Iterator[tuple[list[int], int]]:
        """Yield undominated bins for the longest item, with cumulative waste. Items stay reserved until resumed."""
        longest = self._lengths[-1]
        self._change(longest, -1)
        free_space = self._capacity - longest
        for target_sum in range(
            min(free_space, int(self._left @ np.arange(self._capacity + 1))), -1, -1
        ):
            waste = free_space - target_sum
            for n_items in range(
                target_sum // self._lengths[0] + 1 if self._lengths else 1
            ):
                for items in self._fillings(target_sum, n_items, longest):
                    if (
                        prior_waste + waste <= self._affordable_waste()
                        and not self._dominated(items, waste)
                    ):
                        yield [longest, *items], prior_waste + waste
            if prior_waste + waste >= self._affordable_waste():
                break
        self._change(longest, 1)

    def _fillings(
        self, target_sum: int, n_items: int, max_length: int
    ) -> Iterator[list[int]]:
        """Reserve and yield each combination of `n_items` items, none over `max_length`, that sums to `target_sum`."""
        self._steps -= 1
        if self._steps < 0:
            raise _SearchBudgetExceeded
        if n_items == 0 or not self._lengths:
            if n_items == target_sum == 0:
                yield []
            return
        upper_bound = min(max_length, target_sum - (n_items - 1) * self._lengths[0])
        for i in range(
            bisect_left(self._lengths, target_sum / n_items),
            bisect_right(self._lengths, upper_bound),
        ):
            length = self._lengths[i]
            for copies in range(
                min(int(self._left[length]), n_items, target_sum // length), 0, -1
            ):
                self._change(length, -copies)
                for shorter_items in self._fillings(
                    target_sum - copies * length, n_items - copies, length - 1
                ):
                    yield [length] * copies + shorter_items
                self._change(length, copies)

    def _dominated(self, items: Sequence[int], waste: int) -> bool:
        """Check whether one unassigned item can replace a possibly empty subset of `items` without adding waste."""
        subset_sums, multi_item_sums = set(), set()
        for length in items:
            multi_item_sums |= {subset_sum + length for subset_sum in subset_sums}
            subset_sums |= {length, *multi_item_sums}
        swap_ranges = [(length + 1, length + waste) for length in (0, *items)]
        swap_ranges += [
            (subset_sum, subset_sum + waste) for subset_sum in multi_item_sums
        ]
        self._steps -= len(swap_ranges)
        return any(
            bisect_left(self._lengths, low) < bisect_right(self._lengths, high)
            for low, high in swap_ranges
        )

    def _change(self, length: int, delta: int) -> None:
        if not self._left[length]:
            insort(self._lengths, length)
        self._left[length] += delta
        if not self._left[length]:
            del self._lengths[bisect_left(self._lengths, length)]
