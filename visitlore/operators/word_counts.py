"""Generate search candidates for scaled word-count vectors using int8 addition.

Each vector is a scale factor times small integer counts, and prompt vectors are sparse. A prompt's
dot products with all entries are therefore the sum of a few int8 rows, and prompts with common
terms share prefix sums. Rows that do not fit this representation are listed in ``others``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from visitlore.functions.vectors import SparseRows, iter_slices

# Maximum L2 norms of the count vectors. Their product bounds every sum and fits in an int8.
_LONGEST_PROMPT, _LONGEST_ENTRY = 5, 25
_INTEGER_TOLERANCE = 1e-5
# Relative to the vector norms. Covers quantisation error on both sides and all rounding error.
_ERROR_BOUND = 2.5e-5

_ROWS_PER_BATCH = 256
_PROMPTS_PER_BATCH = 32
_GROUP_SIZE = 64


class EntryCounts:
    """Entry vectors as a ``counts`` matrix with one int8 row per dimension.

    ``rows`` and ``units`` (scale factors) have one column per group of similarly scaled entries.
    """

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        batches = (
            _counts(vectors[indices], _LONGEST_ENTRY)
            for indices in iter_slices(rows, _ROWS_PER_BATCH)
        )
        is_eligible, scales, counts = map(np.concatenate, zip(*batches))
        order = (
            np.argsort(scales)[len(scales) % _GROUP_SIZE :].reshape(-1, _GROUP_SIZE).T
        )
        self.rows = rows[is_eligible][order]
        self.units = scales[order]
        self.others = np.setdiff1d(rows, self.rows.ravel(), assume_unique=True)
        self.counts = np.empty((counts.shape[1], order.size), np.int8)
        for i, indices in enumerate(order):
            self.counts[:, i * len(indices) : (i + 1) * len(indices)] = counts[
                indices
            ].T


class PromptCounts:
    """Prompt vectors as lists of (position, count) terms, most frequent term first.

    The lists are sorted lexicographically, and any prefix shared with the previous prompt is
    dropped. The remaining terms are stored in ``additions`` as (source sum, term, target sum).
    """

    def __init__(self, vectors: np.ndarray | SparseRows, rows: np.ndarray):
        batches = []
        for indices in iter_slices(rows, _ROWS_PER_BATCH):
            is_eligible, scales, counts = _counts(vectors[indices], _LONGEST_PROMPT)
            prompt_idx, positions = np.nonzero(counts)
            terms = positions << 8 | counts[prompt_idx, positions].view(np.uint8)
            batches.append(
                (is_eligible, scales, np.count_nonzero(counts, axis=1), terms)
            )
        is_eligible, scales, sizes, terms = map(np.concatenate, zip(*batches))
        terms, term_ids, frequencies = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        by_frequency = np.argsort(-frequencies)
        depths = np.arange(_LONGEST_PROMPT**2)
        self.positions = terms[by_frequency] >> 8
        self.counts = terms[by_frequency].astype(np.int8)
        term_lists = np.full((len(sizes), len(depths)), pad_id := len(terms), np.int32)
        term_lists[depths < sizes[:, None]] = np.argsort(by_frequency)[term_ids]
        term_lists.sort(axis=1)
        order = np.lexsort(term_lists.T[::-1])
        self.rows = rows[is_eligible][order]
        self.units = scales[order]
        self.others = rows[~is_eligible]

        # A prompt's final sum is written to its own output row, so it is never shared.
        term_lists = term_lists[order]
        last = sizes[order] - 1
        is_shared = (term_lists[1:] == term_lists[:-1]) & (
            depths < np.minimum(last[1:], last[:-1])[:, None]
        )
        term_lists[1:][np.logical_and.accumulate(is_shared, axis=1)] = pad_id
        prompt_idx, depth = np.nonzero(term_lists != pad_id)
        output_row = len(depths) + prompt_idx % _PROMPTS_PER_BATCH
        target = np.where(depth == last[prompt_idx], output_row, depth + 1)
        split_points = np.searchsorted(
            prompt_idx, np.arange(0, len(term_lists), _PROMPTS_PER_BATCH)[1:]
        )
        additions = np.stack(
            [depth, term_lists[prompt_idx, depth], target], dtype=np.int32
        )
        self.additions = np.hsplit(additions, split_points)

    def possible_hits(
        self, entries: EntryCounts, thresholds: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield the (prompt, entry) row indices whose score may reach the prompt's threshold.

        Unset ``thresholds`` are initialised in place if there are at least ``k`` entry groups.
        """
        if not entries.rows.size:
            return
        min_scales = entries.units[0].copy()
        max_scales = entries.units[-1].copy()
        group_scales = np.ascontiguousarray(entries.units.T)
        error = _ERROR_BOUND * _LONGEST_PROMPT * _LONGEST_ENTRY * max_scales
        batches = (
            iter_slices(array, _PROMPTS_PER_BATCH) for array in (self.rows, self.units)
        )
        for rows, scales, totals in zip(*batches, self._totals(entries)):
            totals = totals[: len(rows)].reshape(len(rows), _GROUP_SIZE, -1)
            group_max = totals.max(axis=1).astype(np.float32)
            if len(max_scales) >= k and np.isinf(thresholds[rows]).any():
                lower_bounds = np.partition(
                    np.minimum(group_max * min_scales, group_max * max_scales) - error,
                    -k,
                )[:, -k]
                thresholds[rows] = np.maximum(
                    thresholds[rows], lower_bounds * scales.astype(np.float64)
                )
            cutoffs = (thresholds[rows] / scales).clip(-1e30, 1e30).astype(np.float32)
            upper_bounds = (
                np.maximum(group_max * min_scales, group_max * max_scales) + error
            )
            prompt_idx, group_idx = np.divmod(
                np.flatnonzero(upper_bounds >= cutoffs[:, None]), len(max_scales)
            )
            upper_bounds = (
                totals[prompt_idx, :, group_idx] * group_scales[group_idx]
                + error[group_idx, None]
            )
            pair_idx, offsets = np.divmod(
                np.flatnonzero(upper_bounds >= cutoffs[prompt_idx, None]), _GROUP_SIZE
            )
            yield np.stack(
                [rows[prompt_idx[pair_idx]], entries.rows[offsets, group_idx[pair_idx]]]
            )

    def _totals(self, entries: EntryCounts) -> Iterator[np.ndarray]:
        """Yield the count dot products for each batch of prompts, reusing the same buffer."""
        n_partial = _LONGEST_PROMPT**2
        buffer = np.zeros((n_partial + _PROMPTS_PER_BATCH, entries.rows.size), np.int8)
        sums = list(buffer)
        term_rows = [entries.counts[position] for position in self.positions]
        adders = list(map(_make_adder, self.counts))
        for additions in self.additions:
            for start, term, target in zip(*additions.tolist()):
                adders[term](sums[start], term_rows[term], sums[target])
            yield buffer[n_partial:]


def _make_adder(count: np.int8) -> Callable:
    return {1: np.add, -1: np.subtract}.get(count) or partial(_add_multiple, count)


def _add_multiple(
    count: np.int8, start: np.ndarray, row: np.ndarray, out: np.ndarray
) -> None:
    np.add(start, np.multiply(row, count, out), out)


def _counts(
    vectors: np.ndarray, max_norm: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor each vector into a scale and integer counts with an L2 norm of at most ``max_norm``.

    Return a mask of the vectors that can be factored, along with their scales and counts.
    """
    scales = np.where(vectors == 0, np.inf, np.abs(vectors)).min(axis=1)
    with np.errstate(all="ignore"):
        counts = np.rint(scaled := vectors / scales[:, None])
        is_eligible = np.abs(scaled - counts).max(axis=1) <= _INTEGER_TOLERANCE
        is_eligible &= np.einsum("ij,ij->i", counts, counts) <= max_norm**2
    # Limit the scale because scores are estimated in single precision.
    is_eligible &= (1e-15 < scales) & (scales < 1e15)
    return is_eligible, scales[is_eligible], counts[is_eligible].astype(np.int8)
