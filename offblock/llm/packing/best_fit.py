"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items are placed longest first, each in the open bin with the least free space that still fits it.
A segment tree over the remaining capacities finds that bin in logarithmic time (Ding et al., 2024).
Items of equal length fill bins with equal free space identically, so they are placed in batches.
The result matches placing them one at a time, but the plan size is bounded by the capacity alone:
each length adds at most two bin ranges, and a range holds fewer than `sqrt(2 * capacity)` distinct
lengths.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns `items` items of one length, from `first_item`, `per_bin` to each consecutive bin."""

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of open bins, grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, bins: range) -> None:
        """Add a range of bins that each have `free_space` remaining."""
        if free_space and bins:
            self._runs[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit bin range for `length` as (free space, bins), or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place `counts[length]` items of each length in bins numbered from 0."""
    if invalid_lengths := [
        length for length in counts if length not in range(1, capacity + 1)
    ]:
        raise ValueError(
            f"lengths must be from 1 to {capacity}, but there is {invalid_lengths[0]}"
        )
    open_bins, bins_used = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while remaining := counts[length] - placed:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(bins_used, bins_used + remaining),
            )
            per_bin = min(free_space // length, remaining)
            filled = bins[: remaining // per_bin]
            if best_fit:
                open_bins.add(free_space, bins[len(filled) :])
            else:
                bins_used = filled.stop
            open_bins.add(free_space - per_bin * length, filled)
            num_items = len(filled) * per_bin
            yield Placement(
                length, placed, num_items, filled.start, per_bin, capacity - free_space
            )
            placed += num_items
