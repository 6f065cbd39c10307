"""Bin packing for a single shard: Martello and Toth (1990) reduction, followed by best-fit decreasing."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable


class _SizeMultiset:
    """A sorted multiset of sizes that supports looking up the largest size within a limit."""

    def __init__(self, sizes: Iterable[int]):
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.sizes.pop(bisect_left(self.sizes, size))

    def put(self, size: int) -> None:
        if not self.counts[size]:
            insort(self.sizes, size)
        self.counts[size] += 1

    def largest(self, limit: int, besides: int = 0) -> int:
        """Return the largest size up to `limit`, excluding one item of size `besides`, or 0 if there is none."""
        end = bisect_right(self.sizes, limit)
        return max(
            (
                s
                for s in self.sizes[max(end - 2, 0) : end]
                if self.counts[s] > (s == besides)
            ),
            default=0,
        )

    def can_fit(self, count: int, free_space: int, above: int = 0) -> bool:
        """Check whether some set of `count` items, each larger than `above`, fits in `free_space`."""
        start = bisect_right(self.sizes, above)
        smallest = [
            size
            for size in self.sizes[start : start + count]
            for _ in range(min(self.counts[size], count))
        ]
        return len(smallest) >= count and sum(smallest[:count]) <= free_space


def fix_dominant_bins(
    sizes: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins that belong to an optimal packing, and the remaining sizes. Sizes must be from 1 to `capacity`.

    Set A dominates set B if B can be partitioned into groups that are each no larger than a distinct
    item of A. Swapping B for A then never requires an extra bin. A bin of up to three items is
    fixed if, for one of its items, it dominates every other feasible bin containing that item.
    """
    items, fixed_bins = _SizeMultiset(sizes), []
    for size in items.sizes[::-1]:
        while items.counts[size]:
            items.take(size)
            dominant_set = _find_dominant_set(items, capacity - size)
            if dominant_set is None:
                items.put(size)
                break
            for item_size in dominant_set:
                items.take(item_size)
            fixed_bins.append([size, *dominant_set])
    return fixed_bins, list(items.counts.elements())


def _find_dominant_set(items: _SizeMultiset, free_space: int) -> list[int] | None:
    """Return up to two items that dominate every set fitting in `free_space`, or None if the checks find none."""
    first = items.largest(free_space)
    if not first:
        return []
    if first == free_space or not items.can_fit(2, free_space):
        return [first]
    if items.can_fit(3, free_space):
        return None
    if second := items.largest(free_space - first, besides=first):
        return None if items.can_fit(2, free_space, above=second) else [first, second]
    small_sizes = items.sizes[: bisect_right(items.sizes, free_space // 2)]
    return (
        None
        if any(
            size + items.largest(free_space - size, besides=size) > first
            for size in small_sizes
        )
        else [first]
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    free_spaces = _SizeMultiset([])
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(free_spaces.sizes, size)
        if idx < len(free_spaces.sizes):
            free_space = free_spaces.sizes[idx]
            free_spaces.take(free_space)
            best_bin = bins_by_free_space[free_space].pop()
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        free_spaces.put(free_space - size)
        bins_by_free_space[free_space - size].append(best_bin)
    return bins


def pack_sizes(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Fix the dominant bins, then pack the remaining items with best-fit decreasing."""
    fixed_bins, remaining_sizes = fix_dominant_bins(sizes, capacity)
    return fixed_bins + best_fit_decreasing(remaining_sizes, capacity)
