"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

The search fills one bin at a time. It takes the largest remaining item and branches over the
undominated completions of its bin. A branch is pruned when it wastes too much space to use
fewer bins than the best solution so far.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import compress, islice
from typing import NamedTuple

import numpy as np

Bins = list[list[int]]


def pack(sizes: Sequence[int], capacity: int, max_completions: int) -> Bins:
    """Pack items of positive ``sizes`` into bins and return the item sizes in each bin.

    The bin count is optimal unless the search reaches ``max_completions``. The result is never
    worse than best-fit decreasing, and always includes every item.
    """
    return _BinCompletionSearch(sizes, capacity, max_completions).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, in descending size order, into the fullest bin that fits it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def bin_count_lower_bound(counts: Sequence[int]) -> int:
    """Compute a lower bound on the bin count from item counts indexed by size, 0 to capacity.

    Items larger than half the capacity each need their own bin, and only items that fit the
    remaining gaps can fill them. Any space those items can't fill is wasted in every packing.
    """
    capacity = len(counts) - 1
    item_counts = np.array(counts)
    volume = item_counts * np.arange(capacity + 1)
    gaps = np.arange((capacity + 1) // 2)
    min_waste = np.cumsum(item_counts[capacity - gaps] * gaps - volume[gaps]).max(
        initial=0
    )
    return int(-(-(volume.sum() + min_waste) // capacity))


class _SearchNode(NamedTuple):
    """A completed bin and the number of completions previously tried for its largest item."""

    sizes: list[int]
    tried: int


class _BinCompletionSearch:
    """Depth-first search over the multiset of sizes, treating equal items as interchangeable."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_completions: int):
        self.capacity = capacity
        self.volume = sum(sizes)
        self.budget = max_completions
        self.best = best_fit_decreasing(sizes, capacity)
        self.counts = [0] * (capacity + 1)
        # Bitset of remaining sizes: bit s is set while an item of size s is unassigned.
        self.left = 0
        self._put_back(sizes)
        self.path: list[_SearchNode] = []
        self.waste = 0

    def run(self) -> Bins:
        lower_bound = bin_count_lower_bound(self.counts)
        num_tried = 0
        is_first_descent = True
        while len(self.best) > lower_bound and self.budget > 0:
            if self._descend(num_tried):
                num_tried = 0
                continue
            if is_first_descent or not self.left:
                self._finish_by_best_fit()
            if not self.path:
                break
            is_first_descent = False
            num_tried = self._backtrack() + 1
        return self.best

    def _descend(self, num_tried: int) -> bool:
        """Fill the next bin. Nodes store a completion index, not a generator, to save memory."""
        max_waste = (len(self.best) - 1) * self.capacity - self.volume - self.waste
        if not self.left or max_waste < 0:
            return False
        largest = self.left.bit_length() - 1
        self._take([largest])
        completions = self._fillings(self.capacity - largest, max_waste)
        completion = next(islice(completions, num_tried, None), None)
        if completion is None:
            self._put_back([largest])
            return False
        self._take(completion)
        self.path.append(_SearchNode([largest, *completion], num_tried))
        self.waste += self.capacity - largest - sum(completion)
        return True

    def _backtrack(self) -> int:
        sizes, num_tried = self.path.pop()
        self._put_back(sizes)
        self.waste -= self.capacity - sum(sizes)
        return num_tried

    def _finish_by_best_fit(self) -> None:
        """Pack the remaining items by best-fit decreasing, and update the incumbent if improved."""
        remaining = [
            size for size, count in enumerate(self.counts) for _ in range(count)
        ]
        bins = [node.sizes for node in self.path] + best_fit_decreasing(
            remaining, self.capacity
        )
        self.best = min(self.best, bins, key=len)

    def _fillings(self, free_space: int, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated completions that waste at most ``max_waste``, fullest first."""
        self.budget -= 1
        if self.counts[free_space]:
            yield [free_space]
            return
        sizes = list(compress(range(free_space), self.counts))
        sums = self._subset_sums(sizes, free_space)
        for slack in range(min(free_space, max_waste) + 1):
            for completion in self._subsets(
                sizes, sums, len(sizes), free_space - slack
            ):
                if not self._is_dominated(completion, slack):
                    yield completion
                self.budget -= 1
                if self.budget <= 0:
                    return

    def _subset_sums(self, sizes: list[int], max_sum: int) -> list[int]:
        """Compute the reachable subset sums as bitsets.

        Entry ``n`` has bit ``s`` set if some items of the first ``n`` sizes sum to ``s``.
        """
        sums, reachable, mask = [1], 1, (2 << max_sum) - 1
        for size in sizes:
            for _ in range(self.counts[size]):
                next_reachable = (reachable | reachable << size) & mask
                if next_reachable == reachable:
                    break
                reachable = next_reachable
            sums.append(reachable)
        return sums

    def _subsets(
        self, sizes: list[int], sums: list[int], num_sizes: int, target: int
    ) -> Iterator[list[int]]:
        """Yield the item subsets that sum to ``target``, using the first ``num_sizes`` sizes."""
        if target == 0:
            yield []
            return
        for index in reversed(range(bisect_left(sizes, target + 1, hi=num_sizes))):
            if not sums[index + 1] >> target & 1:
                return
            size = sizes[index]
            for copies in range(min(self.counts[size], target // size), 0, -1):
                if sums[index] >> (target - copies * size) & 1:
                    for rest in self._subsets(
                        sizes, sums, index, target - copies * size
                    ):
                        yield [size] * copies + rest

    def _is_dominated(self, completion: list[int], slack: int) -> bool:
        """Check whether another item could be added, or replace a subset no larger than itself."""
        multi_item_sums = nonempty_sums = 0
        for size in completion:
            multi_item_sums |= nonempty_sums << size
            nonempty_sums |= multi_item_sums | 1 << size
        dominating_sizes = multi_item_sums
        for delta in range(1, slack + 1):
            dominating_sizes |= (nonempty_sums | 1) << delta
        self._take(completion)
        remaining_sizes = self.left
        self._put_back(completion)
        return bool(remaining_sizes & dominating_sizes)

    def _take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.left ^= 1 << size

    def _put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.left |= 1 << size
