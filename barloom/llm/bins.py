"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, so a packing is a list of patterns, each with a bin
count. Running time depends on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate, takewhile
from typing import NamedTuple

# The reduction fixes sets of up to three items, and needs a fourth to check that no more would fit.
_MAX_COPIES_CONSIDERED = 4


class BinPattern(NamedTuple):
    """A layout shared by ``bins`` bins, with ``runs`` as ordered ``(length, repeats)`` pairs."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[length]`` items per length by dominance reduction, then best-fit decreasing."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Apply the Martello-Toth (1990) reduction, returning the fixed bins and remaining item counts.

    Set A dominates set B if B can be partitioned into groups that are each no longer than a
    distinct item of A. A set that dominates all others containing a given item is a bin of some
    optimal packing. Removing items only removes competing sets, so the pattern is repeated for as
    long as enough items remain.
    """
    remaining, fixed_patterns = +Counter(counts), []
    items = [
        size
        for size in sorted(remaining)
        for _ in range(min(remaining[size], _MAX_COPIES_CONSIDERED))
    ]
    while True:
        previous_count = len(fixed_patterns)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                dominant_set := _find_dominant_set(length, items, capacity)
            ):
                runs = Counter(dominant_set)
                num_bins = min(
                    remaining[size] // repeats for size, repeats in runs.items()
                )
                fixed_patterns.append(BinPattern(tuple(runs.items()), num_bins))
                for size, repeats in runs.items():
                    remaining[size] -= num_bins * repeats
                    size_slice = slice(
                        bisect_left(items, size), bisect_right(items, size)
                    )
                    items[size_slice] = [size] * min(
                        remaining[size], _MAX_COPIES_CONSIDERED
                    )
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin that has room for it.

    That bin remains the best fit while items of the same length fit, so identical bins are filled
    in bulk.
    """
    groups = [(capacity, BinPattern((), sum(counts.values())))]
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            free_space, (runs, num_bins) = groups.pop(bisect_left(groups, (length,)))
            repeats = min(free_space // length, count)
            num_filled = min(num_bins, count // repeats)
            insort(
                groups,
                (
                    free_space - repeats * length,
                    BinPattern((*runs, (length, repeats)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(groups, (free_space, BinPattern(runs, num_bins - num_filled)))
            count -= num_filled * repeats
    return [pattern for _, pattern in groups if pattern.runs]


def _find_dominant_set(
    length: int, items: list[int], capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant set among those with an item of ``length``, or None if no rule applies."""
    free_space = capacity - length
    candidates = items[: bisect_right(items, free_space)]
    if length <= free_space:
        del candidates[bisect_left(candidates, length)]
    if not candidates:
        return (length,)

    max_extra_items = sum(total <= free_space for total in accumulate(candidates[:3]))
    longest = candidates[-1]
    if max_extra_items == 1 or longest == free_space:
        return length, longest
    if max_extra_items > 2:
        return None

    # Match each possible shorter item of a pair with the longest item that still fits.
    index_pairs = (
        (i, bisect_right(candidates, free_space - size) - 1)
        for i, size in enumerate(candidates)
    )
    pairs = [
        (candidates[i], candidates[j])
        for i, j in takewhile(lambda pair: pair[0] < pair[1], index_pairs)
    ]
    if longest >= max(map(sum, pairs)):
        return length, longest
    shorter, longer = pairs[-1]
    return (length, longest, shorter) if longer == longest else None
