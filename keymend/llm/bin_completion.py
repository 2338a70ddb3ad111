"""Bin packing by bin completion (Korf, 2002 and 2003), for one bounded group of items.

The search fills one bin at a time. It takes the largest remaining item and branches on the undominated completions
of its bin, fullest first. A branch is pruned when its waste, plus a lower bound on the waste of the remaining items,
rules out beating the incumbent. Best fit decreasing supplies the first incumbent, and completes the current branch
if the search reaches its step limit, so the result is never worse than best fit.

Items of equal size are interchangeable, so they are represented as counts by size.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# The sizes of the items in one bin.
Bin = tuple[int, ...]


class Packing(NamedTuple):
    bins: list[Bin]
    is_optimal: bool


class _StepLimitExceeded(Exception):
    """Raised when the search exceeds its step limit."""


def pack_sizes(
    sizes: Sequence[int] | np.ndarray, capacity: int, max_steps: int
) -> Packing:
    """Pack items of sizes 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    if counts[0] or len(counts) > capacity + 1:
        raise ValueError(f"sizes must be between 1 and {capacity}")
    return _BinCompletionSearch(counts, max_steps).run()


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Put each item, largest first, into the fullest bin it fits. ``counts`` is indexed by size, 0 to the capacity."""
    capacity = len(counts) - 1
    bins_by_residual: list[list[Bin]] = [[] for _ in range(capacity + 1)]
    residuals: list[int] = []
    for size in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        index = bisect_left(residuals, size)
        residual, items = capacity, ()
        if index < len(residuals):
            residual = residuals[index]
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append((*items, size))
    return [items for bins in bins_by_residual for items in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on waste: the space left by items over half the capacity that smaller items can't fill."""
    capacity = len(counts) - 1
    residuals = np.arange((capacity + 1) // 2)
    return int(
        np.cumsum(residuals * (counts[capacity - residuals] - counts[residuals])).max()
    )


class _BinCompletionSearch:
    def __init__(self, counts: np.ndarray, max_steps: int):
        self._capacity = len(counts) - 1
        self._counts = counts
        self._sizes: list[int] = np.flatnonzero(counts).tolist()
        self._total = int(counts @ np.arange(len(counts)))
        self._steps_left = max_steps
        self._best = best_fit_decreasing(counts)
        self._bins: list[Bin] = []
        self._waste = 0

    def run(self) -> Packing:
        try:
            self._branch_and_bound()
        except _StepLimitExceeded:
            return Packing(
                min(
                    self._best, self._bins + best_fit_decreasing(self._counts), key=len
                ),
                False,
            )
        return Packing(self._best, True)

    def _branch_and_bound(self) -> None:
        """Search depth first with an explicit stack of completion iterators, since there may be thousands of bins."""
        min_waste = waste_lower_bound(self._counts)
        branches = [self._completions()]
        while branches and self._allowed_waste() >= min_waste:
            if len(self._bins) == len(branches):
                self._reopen_bin()
            items = next(branches[-1], None)
            if items is None:
                branches.pop()
                continue
            self._close_bin(items)
            if self._waste + waste_lower_bound(self._counts) > self._allowed_waste():
                continue
            if self._sizes:
                branches.append(self._completions())
            else:
                self._best = list(self._bins)

    def _allowed_waste(self) -> int:
        """Return the total waste of a packing with one bin fewer than the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total

    def _completions(self) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, in order of increasing waste."""
        largest = self._sizes[-1]
        residual = self._capacity - largest
        if self._counts[residual] > (residual == largest):
            # A single item that fills the bin exactly dominates every other completion.
            yield largest, residual
            return
        for waste in range(residual + 1):
            if self._waste + waste > self._allowed_waste():
                return
            yield from (
                bin_
                for bin_ in self._fillings(largest, residual - waste)
                if not self._dominated(bin_, waste)
            )

    def _fillings(self, largest: int, target: int) -> Iterator[Bin]:
        """Yield the bins that add exactly ``target`` to ``largest``, each sorted descending, larger items first."""
        stack = [((largest,), target, largest)]
        while stack:
            self._take_steps(1)
            items, remaining, max_size = stack.pop()
            if not remaining:
                yield items
                continue
            index = bisect_right(self._sizes, min(remaining, max_size))
            size = self._sizes[index - 1]
            smallest = self._sizes[0]
            min_items = -(-remaining // size)
            if not index or min_items * smallest > remaining:
                continue
            stack.append((items, remaining, min(size - 1, remaining - smallest)))
            if self._counts[size] > items.count(size):
                stack.append(((*items, size), remaining - size, size))

    def _dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a smaller item or several of no greater total."""
        self._take_steps(len(items))
        subset_sums: set[int] = set()
        multi_item_sums: set[int] = set()
        for size in items[1:]:
            multi_item_sums |= {total + size for total in subset_sums}
            subset_sums |= multi_item_sums | {size}
        swap_ranges = [(size + 1, size + waste) for size in {0, *items[1:]}]
        swap_ranges += [(total, total + waste) for total in multi_item_sums]
        return any(
            self._counts[size] > items.count(size)
            for min_size, max_size in swap_ranges
            for size in self._sizes[
                bisect_left(self._sizes, min_size) : bisect_right(self._sizes, max_size)
            ]
        )

    def _close_bin(self, items: Bin) -> None:
        self._take_steps(len(items))
        self._bins.append(items)
        self._waste += self._capacity - sum(items)
        for size in items:
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _reopen_bin(self) -> None:
        items = self._bins.pop()
        self._waste -= self._capacity - sum(items)
        for size in items:
            if not self._counts[size]:
                insort(self._sizes, size)
            self._counts[size] += 1

    def _take_steps(self, n_steps: int) -> None:
        self._steps_left -= n_steps
        if self._steps_left < 0:
            raise _StepLimitExceeded
