"""Bin packing by bin completion (Korf, 2003), for one bounded group of items.

The search fills one bin at a time, starting with the largest remaining item and branching on its
undominated completions. Best-fit decreasing supplies the incumbents, and a branch is pruned as soon
as it wastes more space than a packing with one bin fewer than the incumbent allows.

Sets of sizes are stored as integer bitsets, where bit ``n`` represents size ``n``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = list[int]

STEPS_PER_ITEM = 64
STEPS_PER_BIN = 256
MIN_STEPS = 20_000


def pack_sizes(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack ``sizes``, each from 1 to ``capacity``, into no more bins than best-fit decreasing uses.

    The search stops when it reaches the lower bound, explores every branch, or exhausts its budget.
    The budget is measured in steps rather than seconds so a retried task finds the same packing.
    """
    best = best_fit(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    unpacked = _UnpackedItems(sizes, capacity)
    total_size = sum(sizes)
    step_budget = max(MIN_STEPS, steps_per_item * len(sizes))
    max_steps_per_bin = max(STEPS_PER_BIN, step_budget // max(1, len(best)))
    bins: list[Bin] = []
    branches: list[Iterator[Bin]] = []
    waste, deepest_packing = 0, []
    while len(best) > min_bins and unpacked.steps < step_budget:
        max_waste = (len(best) - 1) * capacity - total_size - waste
        if len(branches) == len(bins):
            branches.append(unpacked.completions(max_waste, max_steps_per_bin))
        bin_items = next(
            (items for items in branches[-1] if capacity - sum(items) <= max_waste),
            None,
        )
        if bin_items:
            unpacked.take(bin_items)
            bins.append(bin_items)
            waste += capacity - sum(bin_items)
            if not unpacked.sizes:
                best = list(bins)
        elif bins:
            if len(bins) > len(deepest_packing):
                deepest_packing = list(bins)
            branches.pop()
            unpacked.put_back(bins[-1])
            waste -= capacity - sum(bins.pop())
        else:
            break
    return min(
        best,
        _complete_packing(max(deepest_packing, bins, key=len), sizes, capacity),
        key=len,
    )


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that fits it (best-fit decreasing)."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_bitset = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bitset := free_space_bitset >> size:
            free_space = size + (feasible_bitset & -feasible_bitset).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_bitset ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_free_space[free_space - size].append(target_bin)
        free_space_bitset |= 1 << free_space - size
    return bins


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return the L2 lower bound on the bin count, from total size plus unavoidable waste."""
    sorted_sizes = sorted(sizes)
    left = 0
    right = len(sorted_sizes) - 1
    waste = 0
    carry = 0
    while left <= right:
        free_space = capacity - sorted_sizes[right]
        right -= 1
        while left <= right and sorted_sizes[left] <= free_space:
            carry += sorted_sizes[left]
            left += 1
        waste += max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sorted_sizes) + waste) // capacity)


def _complete_packing(
    bins: list[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Complete a partial packing with best-fit decreasing."""
    unpacked = _UnpackedItems(sizes, capacity)
    for bin_items in bins:
        unpacked.take(bin_items)
    remaining_sizes = (
        size for size, count in enumerate(unpacked.counts) for _ in range(count)
    )
    return bins + best_fit(remaining_sizes, capacity)


class _UnpackedItems:
    """Multiset of the item sizes not yet assigned to a bin."""

    def __init__(self, sizes: Iterable[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.sizes = 0
        self.steps = 0
        self.put_back(sizes)

    def take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.sizes ^= 1 << size

    def put_back(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.sizes |= 1 << size

    def completions(self, max_waste: int, max_steps: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, in order of increasing waste.

        Full bins are yielded as they are found; partial bins follow after at most ``max_steps``.
        """
        if not self.sizes:
            return
        bin_items = [self.sizes.bit_length() - 1]
        partial_bins = []
        free_space = self.capacity - bin_items[0]
        max_size = free_space
        for _ in range(max_steps):
            self.steps += 1
            if size := self._largest(max_size, bin_items):
                # Add equal-sized items in bulk so that many tiny items take only a few steps.
                copies = min(
                    free_space // size, self.counts[size] - bin_items.count(size)
                )
                bin_items += [size] * copies
                free_space -= size * copies
                max_size = min(free_space, size - 1)
                continue
            if free_space <= max_waste and not self._dominated(bin_items, free_space):
                if free_space:
                    partial_bins.append(list(bin_items))
                else:
                    yield list(bin_items)
            if len(bin_items) == 1:
                break
            free_space += bin_items[-1]
            max_size = bin_items.pop() - 1
        yield from sorted(partial_bins, key=sum, reverse=True)

    def _largest(self, max_size: int, bin_items: Bin) -> int:
        """Return the largest size up to ``max_size`` still available after ``bin_items``, or 0."""
        size = (self.sizes & (2 << max_size) - 1 | 1).bit_length() - 1
        if size and self.counts[size] == bin_items.count(size):
            return self._largest(size - 1, bin_items)
        return size

    def _dominated(self, bin_items: Bin, free_space: int) -> bool:
        """Return whether the bin is dominated.

        It is dominated if one unpacked item could replace a (possibly empty) subset of the added
        items and leave the bin at least as full.
        """
        available_sizes = self.sizes
        for size in set(bin_items):
            if self.counts[size] == bin_items.count(size):
                available_sizes ^= 1 << size
        single_sizes, subset_sums = 0, 0
        for size in bin_items[1:]:
            subset_sums |= (subset_sums | single_sizes) << size
            single_sizes |= 1 << size
        # Swapping equal-sized items is a no-op, so a single item needs a larger replacement.
        return bool(
            available_sizes
            & (
                _dilate_bitset(subset_sums | 1, free_space + 1)
                | _dilate_bitset(single_sizes << 1, free_space)
            )
        )


def _dilate_bitset(bitset: int, width: int) -> int:
    """Return the bitset of ``n + offset`` for each set bit ``n`` and ``0 <= offset < width``."""
    current_width = 1
    while current_width < width:
        bitset |= bitset << min(current_width, width - current_width)
        current_width *= 2
    return bitset if width else 0
