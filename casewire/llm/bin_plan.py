"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so each step processes them in bulk. Time and memory
depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# A dominant set has at most three items, so copies beyond the fourth cannot affect the result.
_MAX_CANDIDATE_COPIES = 4


class BinGroup(NamedTuple):
    """A group of `copies` identical bins. `content` holds (size, item count) in fill order."""

    content: tuple[tuple[int, int], ...]
    copies: int


def reduce_instance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins guaranteed to be part of some optimal packing, and the remaining item counts.

    Implements the reduction procedure of Martello and Toth (1990). Removing items only removes
    alternatives, so a dominant set stays dominant and is packed until its items run out. Removal
    can also make other sets dominant, so passes over the sizes repeat until nothing changes.
    """
    remaining = +Counter(counts)
    candidates = sorted(
        size
        for size in remaining
        for _ in range(min(remaining[size], _MAX_CANDIDATE_COPIES))
    )
    fixed_groups: list[BinGroup] = []
    while True:
        n_fixed_before = len(fixed_groups)
        for size in sorted(remaining, reverse=True):
            while remaining[size] and (
                dominant_set := Counter(_find_dominant_set(candidates, size, capacity))
            ):
                n_bins = min(
                    remaining[item_size] // count
                    for item_size, count in dominant_set.items()
                )
                fixed_groups.append(BinGroup(tuple(dominant_set.items()), n_bins))
                for item_size, count in dominant_set.items():
                    remaining[item_size] -= n_bins * count
                    size_slice = slice(
                        bisect_left(candidates, item_size),
                        bisect_right(candidates, item_size),
                    )
                    candidates[size_slice] = [item_size] * min(
                        remaining[item_size], _MAX_CANDIDATE_COPIES
                    )
        if len(fixed_groups) == n_fixed_before:
            return fixed_groups, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that still has room for it."""
    by_free_space: list[tuple[int, BinGroup]] = []
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(by_free_space, size, key=lambda entry: entry[0])
            free_space, group = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, BinGroup((), remaining))
            )
            # Adding an item makes a bin fuller, so it remains the best fit until it runs out of space.
            per_bin = min(free_space // size, remaining)
            n_filled = min(group.copies, remaining // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * size,
                    BinGroup((*group.content, (size, per_bin)), n_filled),
                ),
            )
            if group.content and n_filled < group.copies:
                insort(
                    by_free_space,
                    (free_space, BinGroup(group.content, group.copies - n_filled)),
                )
            remaining -= per_bin * n_filled
    return [group for _, group in by_free_space]


def _find_dominant_set(items: list[int], size: int, capacity: int) -> tuple[int, ...]:
    """Return the set dominating all other feasible sets with an item of `size`, or () if unproven.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct item
    of A. `items` must be sorted in ascending order and include the item itself.
    """
    free_space = capacity - size
    candidates = items[: bisect_right(items, free_space)]
    if size <= free_space:
        del candidates[bisect_left(candidates, size)]
    if not candidates:
        return (size,)
    largest = candidates[-1]
    if largest == free_space:
        return (size, largest)
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return ()
    pairs = list(_iter_best_fit_pairs(candidates, free_space))
    if all(smaller + larger <= largest for smaller, larger in pairs):
        return (size, largest)
    third = pairs[-1][0]
    return (size, largest, third) if largest + third <= free_space else ()


def _iter_best_fit_pairs(
    items: list[int], free_space: int
) -> Iterator[tuple[int, int]]:
    """Pair each item with the largest later item that also fits, stopping when there is none."""
    for idx, smaller in enumerate(items):
        larger_idx = bisect_right(items, free_space - smaller) - 1
        if larger_idx <= idx:
            return
        yield smaller, items[larger_idx]
