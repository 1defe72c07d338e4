"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Best-fit decreasing provides the initial incumbent. The search then fills one bin at a time, starting with the
largest remaining item. It tries only undominated completions, in order of increasing waste, and prunes a branch
once it has wasted too much capacity to beat the incumbent. Items of equal size are interchangeable, so they are
stored as a histogram: ``size_counts[size]`` (``stock`` on the search object) is the number remaining.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """The item sizes in each bin, and whether the bin count was proven optimal."""

    bins: list[Bin]
    is_optimal: bool


def pack(sizes: np.ndarray, capacity: int, max_steps: int) -> Packing:
    """Pack items of size 1 to ``capacity``, returning the best packing found within ``max_steps`` completions."""
    size_counts = np.bincount(sizes, minlength=capacity + 1)
    return _BranchAndBoundSearch(size_counts, max_steps).improve(
        best_fit_decreasing(sizes, capacity)
    )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes.tolist(), reverse=True):
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return list(map(tuple, bins))


def waste_lower_bound(size_counts: np.ndarray) -> int:
    """Return a lower bound on the wasted space in bins holding an item larger than half the capacity.

    Gaps up to a given size only fit items up to that size, so any excess is wasted even if items could be split.
    """
    capacity = len(size_counts) - 1
    gap_sizes = np.arange((capacity + 1) // 2)
    return int(
        np.cumsum(
            gap_sizes * (size_counts[capacity - gap_sizes] - size_counts[gap_sizes])
        ).max()
    )


class _BranchAndBoundSearch:
    """Depth-first branch and bound, where each node is a bin and its branches are that bin's completions."""

    def __init__(self, size_counts: np.ndarray, max_steps: int):
        self.stock = size_counts
        self.capacity = len(size_counts) - 1
        self.steps_left = max_steps

    def improve(self, incumbent: list[Bin]) -> Packing:
        unpacked_size = int(self.stock @ np.arange(len(self.stock)))
        lower_bound = self._bins_needed(unpacked_size)
        path: list[tuple[Bin, int]] = []
        branch = 0
        while len(incumbent) > lower_bound:
            if not unpacked_size and len(path) < len(incumbent):
                incumbent = [bin_items for bin_items, _ in path]
                continue
            can_improve = len(path) + self._bins_needed(unpacked_size) < len(incumbent)
            # Regenerate completions after backtracking, so a deep path holds no enumeration state.
            bin_items = (
                next(islice(self._bins_around_largest(), branch, None), None)
                if can_improve
                else None
            )
            if bin_items:
                path.append((bin_items, branch))
                branch, delta = 0, -1
            elif path and self.steps_left > 0:
                bin_items, last_branch = path.pop()
                branch, delta = last_branch + 1, 1
            else:
                return Packing(incumbent, is_optimal=self.steps_left > 0)
            for size in bin_items:
                self.stock[size] += delta
            unpacked_size += delta * sum(bin_items)
        return Packing(incumbent, is_optimal=True)

    def _bins_needed(self, unpacked_size: int) -> int:
        return -(-(unpacked_size + waste_lower_bound(self.stock)) // self.capacity)

    def _bins_around_largest(self) -> Iterator[Bin]:
        largest = self.capacity - int((self.stock[::-1] > 0).argmax())
        free_space = self.capacity - largest
        candidate_counts = self.stock[: free_space + 1].copy()
        if largest <= free_space:
            candidate_counts[largest] -= 1
        if candidate_counts[free_space]:
            # A single item that fits exactly dominates every other completion.
            yield largest, free_space
            return
        for completion in _iter_completions(candidate_counts):
            self.steps_left -= 1
            if self.steps_left < 0:
                return
            if not _is_dominated(completion, candidate_counts):
                yield largest, *completion


def _iter_completions(size_counts: np.ndarray) -> Iterator[Bin]:
    """Yield every combination of items that fits a capacity of ``len(size_counts) - 1``, largest total first.

    Pairs that fit exactly come first, starting with the most frequent sizes. This preserves the rare and small
    sizes that later bins need for an exact fit.
    """
    capacity = len(size_counts) - 1
    pair_counts = np.minimum(size_counts, size_counts[::-1])[: capacity // 2 + 1]
    if capacity % 2 == 0:
        pair_counts[-1] //= 2
    while pair_counts[smaller := int(pair_counts.argmax())]:
        pair_counts[smaller] = 0
        yield capacity - smaller, smaller

    sizes = np.flatnonzero(size_counts).tolist()
    counts = size_counts[sizes].tolist()
    sums = _reachable_sums(sizes, counts, capacity)
    totals = sums[-1]
    while totals:
        total = totals.bit_length() - 1
        totals ^= 1 << total
        yield from (
            subset
            for subset in _iter_subsets_with_sum(sizes, counts, sums, total)
            if (len(subset), total) != (2, capacity)
        )


def _reachable_sums(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """Return, for each ``n``, a bitset of the subset sums reachable with items of the ``n`` smallest sizes."""
    capacity_mask = (2 << capacity) - 1
    sums = [1]
    for size, count in zip(sizes, counts, strict=True):
        reachable = sums[-1]
        for _ in range(min(count, capacity // size)):
            reachable |= reachable << size
        sums.append(reachable & capacity_mask)
    return sums


def _iter_subsets_with_sum(
    sizes: list[int], counts: list[int], sums: list[int], total: int
) -> Iterator[Bin]:
    """Yield the subsets that sum to ``total``, largest items first. ``sums`` prunes all infeasible branches."""
    if total == 0:
        yield ()
    for index in reversed(range(bisect_left(sizes, total + 1))):
        size = sizes[index]
        for count in range(min(counts[index], total // size), 0, -1):
            if sums[index] >> (total - count * size) & 1:
                for rest in _iter_subsets_with_sum(
                    sizes[:index], counts, sums, total - count * size
                ):
                    yield (size,) * count + rest


def _is_dominated(completion: Bin, size_counts: np.ndarray) -> bool:
    """Return whether an unused item could be added, or could replace part of the completion without adding waste."""
    slack = len(size_counts) - 1 - sum(completion)
    unused = size_counts.copy()
    subset_sums: set[int] = set()
    multi_item_sums: set[int] = set()
    for size in completion:
        unused[size] -= 1
        multi_item_sums |= {total + size for total in subset_sums}
        subset_sums |= multi_item_sums | {size}
    return any(
        unused[total + (total not in multi_item_sums) : total + slack + 1].any()
        for total in {0, *subset_sums}
    )
