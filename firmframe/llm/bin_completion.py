"""Bin completion for one shard of items (Korf, "A New Algorithm for Optimal Bin Packing").

Items of equal size are interchangeable, so a bin is just a tuple of sizes, largest first.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin with the least free space that still fits it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        pos = bisect_left(bins_by_free_space, (size, 0))
        if pos == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(pos)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The gap left by a large item counts as wasted space unless smaller items can fill it.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    gaps = np.arange((capacity + 1) // 2)
    waste = np.cumsum(gaps * (counts[capacity - gaps] - counts[gaps])).max()
    return -(-(sum(sizes) + int(waste)) // capacity)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Pack all items. The result is optimal if ``max_steps`` is sufficient, and never worse than best fit."""
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    search = _BranchAndBoundSearch(capacity, max_steps)
    while len(incumbent) > lower_bound and search.steps_left > 0:
        candidate = search.pack(sizes, len(incumbent) - 1)
        if len(candidate) >= len(incumbent):
            break
        incumbent = candidate
    return incumbent


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each node completes the bin containing the largest remaining item."""

    def __init__(self, capacity: int, max_steps: int):
        self.steps_left = max_steps
        self._capacity = capacity
        self._left: list[int] = []

    def pack(self, sizes: Sequence[int], n_bins: int) -> list[Bin]:
        """Return a packing with at most ``n_bins`` bins if one is found, otherwise one with more."""
        self._left = sorted(sizes)
        slack = n_bins * self._capacity - sum(sizes)
        bins: list[Bin] = []
        branches = [self._fillings(slack)]
        while self._left and self.steps_left > 0:
            if completion := next(branches[-1], None):
                for size in completion:
                    del self._left[bisect_left(self._left, size)]
                slack -= self._capacity - sum(completion)
                bins.append(completion)
                branches.append(self._fillings(slack))
            elif bins:
                branches.pop()
                slack += self._capacity - sum(bins[-1])
                for size in bins.pop():
                    insort(self._left, size)
            else:
                break
        return bins + best_fit_decreasing(self._left, self._capacity)

    def _fillings(self, slack: int) -> Iterator[Bin]:
        """Yield undominated completions for the largest item that waste at most ``slack``, fullest first."""
        largest = self._left[-1]
        free_space = self._capacity - largest
        for waste in range(min(slack, free_space) + 1):
            for subset in self._subsets(free_space - waste):
                if not self._dominated((largest, *subset), waste):
                    yield (largest, *subset)

    def _subsets(self, target: int) -> Iterator[Bin]:
        """Yield distinct subsets that sum to ``target`` and exclude the largest item, larger items first."""
        remaining, subset = self._left, []
        end = len(remaining) - 1
        while self.steps_left > 0:
            self.steps_left -= 1
            if target == 0:
                yield tuple(subset)
            pos = bisect_right(remaining, target, 0, end) - 1
            if pos >= 0 and remaining[pos] * (pos + 1) >= target:
                subset.append(remaining[pos])
                target, end = target - remaining[pos], pos
            elif subset:
                target = target + subset[-1]
                end = bisect_left(remaining, subset.pop())
            else:
                return

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added to the bin or replace one or two of its items."""

        def has_excluded_item(low: int, high: int) -> bool:
            n_in_range = bisect_right(self._left, high) - bisect_left(self._left, low)
            return n_in_range > 0 and n_in_range > sum(
                low <= size <= high for size in completion
            )

        other_sizes = completion[1:]
        self.steps_left -= len(other_sizes)
        return any(
            has_excluded_item(size + 1, size + waste) for size in {0, *other_sizes}
        ) or any(
            has_excluded_item(a + b, a + b + waste)
            for a, b in combinations(other_sizes, 2)
        )
