"""Bin packing for a single pool of item lengths, using bin completion (Korf, 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
branches on undominated completions in order of increasing waste, and backtracks when the total
waste is too high to improve on the best solution. Best-fit decreasing provides that upper bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

Bin = tuple[int, ...]


def pack_lengths(lengths: np.ndarray, capacity: int, max_steps: float) -> list[Bin]:
    """Pack item lengths, each between 1 and ``capacity``, into bins.

    The bin count is optimal unless ``max_steps`` is reached, and is never worse than best-fit
    decreasing.
    """
    return _BinCompletionSearch(
        np.bincount(lengths, minlength=capacity + 1), max_steps
    ).run()


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Compute a bin count lower bound (Martello and Toth, 1990) from item counts by length.

    For any k, an item that leaves less than k free cannot share a bin with items of length >= k.
    """
    capacity = len(counts) - 1
    suffix_counts = np.append(counts[::-1].cumsum()[::-1], 0)
    suffix_volumes = np.append(
        (counts * np.arange(capacity + 1))[::-1].cumsum()[::-1], 0
    )
    k = np.arange((capacity + 1) // 2 + 1)
    cutoff = capacity - k + 1
    bounds = (
        suffix_counts[cutoff] - (suffix_volumes[cutoff] - suffix_volumes[k]) // capacity
    )
    return int(max(bounds.max(), suffix_counts[capacity // 2 + 1]))


class _BinCompletionSearch:
    """Backtracking search that tracks unpacked items as counts by length. Generators remove items
    before yielding and restore them when resumed."""

    def __init__(self, counts: np.ndarray, max_steps: float):
        self._capacity = len(counts) - 1
        self._steps_left = max_steps
        self._counts = counts.tolist()
        self._present = sum(1 << length for length in np.flatnonzero(counts).tolist())
        self._volume = self._unpacked = int(counts @ np.arange(len(counts)))
        self._floor, self._best, self._wasted = (
            bin_count_lower_bound(counts),
            self._best_fit(),
            0,
        )

    def run(self) -> list[Bin]:
        bins: list[Bin] = []
        stack = [self._completions()]
        best_fit_threshold = self._volume * 3 // 4
        while stack and len(self._best) > self._floor and self._steps_left > 0:
            del bins[len(stack) - 1 :]
            if (completed_bin := next(stack[-1], None)) is None:
                stack.pop()
                continue
            bins.append(completed_bin)
            if self._unpacked <= best_fit_threshold:
                best_fit_threshold = self._unpacked * 3 // 4
                self._best = min(self._best, bins + self._best_fit(), key=len)
            if self._unpacked:
                stack.append(self._completions())
        if self._steps_left <= 0:
            return min(self._best, bins + self._best_fit(), key=len)
        return self._best

    def _best_fit(self) -> list[Bin]:
        """Pack the remaining items using best-fit decreasing."""
        bins_by_residual = defaultdict(list)
        residual_mask = 1 << self._capacity
        for length in self._lengths(self._capacity):
            for _ in range(self._counts[length]):
                feasible_mask = residual_mask >> length
                residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
                items = (
                    bins_by_residual[residual].pop()
                    if residual < self._capacity
                    else []
                )
                if residual < self._capacity and not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
                items.append(length)
                bins_by_residual[residual - length].append(items)
                residual_mask |= 1 << residual - length
        return [tuple(items) for bins in bins_by_residual.values() for items in bins]

    def _completions(self) -> Iterator[Bin]:
        largest = self._present.bit_length() - 1
        residual = self._capacity - largest
        self._put(largest, -1)
        total = self._fullest(residual)
        while total >= 0 and residual - total <= self._affordable_waste():
            for completion in self._fillings(total, largest):
                if not self._is_dominated(completion, residual - total):
                    self._wasted += residual - total
                    yield largest, *completion
                    self._wasted -= residual - total
                    # A single item dominates every completion with an equal or smaller sum.
                    if len(completion) == 1:
                        self._put(completion[0], 1)
                        total = 0
                        break
            total = self._fullest(total - 1)
        self._put(largest, 1)

    def _affordable_waste(self) -> int:
        """Return the remaining waste budget for a solution with one bin fewer than the best."""
        return (len(self._best) - 1) * self._capacity - self._volume - self._wasted

    def _fullest(self, max_sum: int) -> int:
        """Return the largest subset sum of unpacked items up to ``max_sum``, using a bitset."""
        subset_sums = 1
        capacity_mask = (1 << max_sum + 1) - 1
        for length in self._lengths(max_sum):
            self._steps_left -= 1
            for _ in range(min(self._counts[length], max_sum // length)):
                subset_sums |= subset_sums << length & capacity_mask
            if subset_sums >> max_sum:
                break
        return (subset_sums & capacity_mask).bit_length() - 1

    def _fillings(self, total: int, max_length: int) -> Iterator[Bin]:
        """Yield combinations of unpacked items, each up to ``max_length``, summing to ``total``."""
        if not total:
            yield ()
        for length in self._lengths(min(total, max_length)):
            for count in range(min(self._counts[length], total // length), 0, -1):
                if self._steps_left <= 0:
                    return
                self._steps_left -= 1
                self._put(length, -count)
                for rest in self._fillings(total - count * length, length - 1):
                    yield (length,) * count + rest
                self._put(length, count)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a subset no larger than it."""
        subset_sums, replaceable_sums = 0, 1
        for length in completion:
            replaceable_sums |= subset_sums << length
            subset_sums |= subset_sums << length | 1 << length
        span, dominating_mask = 1, replaceable_sums
        while span <= waste:
            shift = min(span, waste + 1 - span)
            dominating_mask = dominating_mask | dominating_mask << shift
            span = span + shift
        for length in set(completion):
            dominating_mask |= (1 << waste) - 1 << length + 1
        return bool(dominating_mask & self._present)

    def _lengths(self, max_length: int) -> Iterator[int]:
        """Yield the distinct unpacked item lengths up to ``max_length``, in descending order."""
        while (
            length := (self._present & (1 << max_length + 1) - 1).bit_length() - 1
        ) > 0:
            yield length
            max_length = length - 1

    def _put(self, length: int, delta: int) -> None:
        if not self._counts[length] or self._counts[length] == -delta:
            self._present ^= 1 << length
        self._counts[length] += delta
        self._unpacked += delta * length
