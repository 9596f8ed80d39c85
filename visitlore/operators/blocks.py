"""Per-task similarity search: score a block of prompts against a stream of entry blocks.

A float32 matrix multiplication, allowing for its worst-case rounding error, selects candidate
pairs. Only those are rescored in float64, so results are exact and independent of how Spark
partitions the data. For word count vectors, byte sums replace the matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from visitlore.functions.vectors import SparseRows, iter_slices, row_norms, row_products
from visitlore.operators.conditions import Condition
from visitlore.operators.word_counts import EntryCounts, PromptCounts

INNER_PRODUCT = "inner_product"
L2 = "l2"

# Returns a mask of a table's valid rows, and their vectors as a float32 matrix.
VectorReader = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | SparseRows]]

_MATMUL_SHAPE = (512, 2_048)
_MIN_PAIRS_FOR_MATMUL = 128
_MIN_SHAPE_FOR_WORD_COUNTS = (256, 1_024)
_PAIRS_PER_OUTPUT = 1 << 18
_PAIRS_PER_RESCORE = 256
_STRIPES_PER_HIT = 16
_ENTRIES_PER_DUPLICATE_CHECK = 8_192
# Recompute the top k once there are this many pending candidates per retained hit.
_PENDING_PER_HIT = 0.5

_HIT_SORT_KEYS = [
    ("asker", "ascending"),
    ("score", "descending"),
    ("record_id", "ascending"),
]


@dataclass(frozen=True)
class Selection:
    """Criteria for selecting hits: the top ``k``, a score ``threshold``, or both.

    Higher scores are better. With ``L2`` the score is the negative squared distance. Only pairs that
    meet all ``conditions`` are candidates. ``within`` is a (rank, margin) pair: top-k hits that
    score more than the margin below the hit at that rank may be dropped.
    """

    k: int | None = None
    threshold: float | None = None
    metric: str = INNER_PRODUCT
    conditions: tuple[Condition, ...] = ()
    within: tuple[int, float] | None = None

    def __post_init__(self):
        if self.metric not in (INNER_PRODUCT, L2):
            raise ValueError(f"Unknown metric {self.metric!r}")
        if self.k is None and self.threshold is None:
            raise ValueError("A search needs k, a threshold or both")
        if self.k is not None and self.k < 1:
            raise ValueError("k must be at least 1")

    @property
    def is_plain_top(self) -> bool:
        """Whether this is a top-k inner product search with no threshold or conditions."""
        return (
            self.threshold is None
            and self.metric == INNER_PRODUCT
            and not self.conditions
        )


class Block:
    """The valid rows of a prompt or entry table.

    The table needs an ID column, ``scopes``, and the columns used by ``read_vectors``.
    """

    def __init__(self, rows: pa.Table, id_column: str, read_vectors: VectorReader):
        is_valid, self.vectors = read_vectors(rows)
        self.is_sparse = isinstance(self.vectors, SparseRows)
        self.lengths = (
            self.vectors.lengths() if self.is_sparse else row_norms(self.vectors)
        )
        self.rows = rows.drop({"embedding", "document"} & {*rows.column_names}).filter(
            is_valid
        )
        self.ids = self.rows[id_column].combine_chunks()
        self.scopes = self.rows["scopes"].combine_chunks()

    def members(self, scopes: pa.Array) -> pa.ListArray:
        """Return the row indices that belong to each scope, in ascending order."""
        codes = pc.index_in(self.scopes.flatten(), scopes).fill_null(-1).to_numpy()
        row_idx = np.repeat(np.arange(len(self.scopes)), self.scopes.value_lengths())
        order = np.argsort(codes, kind="stable")
        offsets = np.searchsorted(codes[order], np.arange(len(scopes) + 1))
        return pa.ListArray.from_arrays(offsets, row_idx[order])


def search_block(
    prompts: Block,
    entry_tables: Iterable[pa.Table],
    read_vectors: VectorReader,
    selection: Selection,
    pair_counter: Accumulator | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield each prompt's hits among the entries that share a scope with it.

    Prompt vectors may be ``SparseRows`` if ``selection.is_plain_top`` is true.
    """
    scorer = _BlockScorer(prompts, selection)
    candidates = (
        hits for rows in entry_tables for hits in scorer.candidates(rows, read_vectors)
    )
    for hits in scorer.best_of(candidates) if selection.k else candidates:
        yield from hits.set_column(
            0, "prompt_id", prompts.ids.take(hits["asker"])
        ).to_batches()
    if pair_counter:
        pair_counter.add(scorer.n_pairs)


class _BlockScorer:
    """Scores entries against prompts, raising each prompt's score floor as better hits are found."""

    def __init__(self, prompts: Block, selection: Selection):
        self.prompts, self.n_pairs = prompts, 0
        self.k = selection.k
        self.metric = selection.metric
        self.conditions = selection.conditions
        self.scopes = prompts.scopes.flatten().unique()
        self.askers = prompts.members(self.scopes)
        min_score = -np.inf if selection.threshold is None else selection.threshold
        self.floors = np.full(len(prompts.ids), min_score, dtype=np.float64)
        if "least_score" in prompts.rows.column_names:
            self.floors = np.maximum(
                self.floors, prompts.rows["least_score"].to_numpy()
            )
        self.within = selection.within
        self.counted: dict[int, PromptCounts] = {}

    def candidates(
        self, rows: pa.Table, read_vectors: VectorReader
    ) -> Iterator[pa.Table]:
        """Yield pairs that reach the floor as ``asker`` (prompt index), ``record_id``, ``score``."""
        scopes = rows["scopes"].combine_chunks()
        in_scope = pc.list_parent_indices(scopes).filter(
            pc.is_in(scopes.flatten(), self.scopes)
        )
        if not len(in_scope := in_scope.unique()):
            return
        # Sort by record ID so that ties go to the lower ID.
        order = in_scope.take(pc.sort_indices(rows["record_id"].take(in_scope)))
        entries = Block(rows.take(order), "record_id", read_vectors)
        for prompt_idx, entry_idx in _batch_candidates(self._shortlists(entries)):
            prompt_idx, entry_idx = np.divmod(
                pc.unique(prompt_idx * len(order) + entry_idx), len(order)
            )
            scores = self._exact_scores(prompt_idx, entries, entry_idx)
            pairs = {
                "asker": prompt_idx,
                "record_id": entries.ids.take(entry_idx),
                "score": scores,
            }
            yield pa.table(pairs).filter(scores >= self.floors[prompt_idx])

    def best_of(self, candidates: Iterable[pa.Table]) -> list[pa.Table]:
        """Return each prompt's top ``k`` distinct candidates, as a list of at most one table."""
        top_k, pending, n_pending = [], [], 0
        for batch in filter(len, candidates):
            pending.append(batch)
            n_pending += len(batch)
            if n_pending >= _PENDING_PER_HIT * sum(map(len, top_k)):
                top_k = [self._best(top_k + pending)]
                pending = []
                n_pending = 0
        return [self._best(top_k + pending)] if pending else top_k

    def _best(self, candidates: list[pa.Table]) -> pa.Table:
        hits = pa.concat_tables(candidates).combine_chunks().sort_by(_HIT_SORT_KEYS)
        prompt_idx = hits["asker"].to_numpy()
        ids = hits["record_id"]
        is_distinct = (prompt_idx[1:] != prompt_idx[:-1]) | pc.not_equal(
            ids[1:], ids[:-1]
        ).to_numpy()
        hits = hits.filter(np.append(True, is_distinct))
        prompt_idx = hits["asker"].to_numpy()
        scores = hits["score"].to_numpy()
        positions = _positions_in_runs(prompt_idx)
        for rank, margin in filter(None, [(self.k, 0), self.within]):
            is_cutoff = positions == rank - 1
            np.maximum.at(
                self.floors, prompt_idx[is_cutoff], scores[is_cutoff] - margin
            )
        within_margin = scores >= self.floors[prompt_idx] if self.within else True
        return hits.filter((positions < self.k) & within_margin)

    def _shortlists(self, entries: Block) -> Iterator[np.ndarray]:
        """Yield a superset of the hits as (prompt, entry) index arrays of shape (2, n_pairs)."""
        entry_lists = entries.members(self.scopes)
        n_pairs = np.multiply(
            self.askers.value_lengths(), entry_lists.value_lengths(), dtype=np.int64
        )
        self.n_pairs += int(n_pairs.sum())
        small_scopes = np.flatnonzero(n_pairs < _MIN_PAIRS_FOR_MATMUL)
        entry_idx = entry_lists.take(small_scopes)
        prompt_idx = self.askers.take(
            np.repeat(small_scopes, entry_idx.value_lengths())
        )
        pairs = np.stack(
            [
                prompt_idx.flatten(),
                np.repeat(entry_idx.flatten(), prompt_idx.value_lengths()),
            ]
        )
        yield pairs[:, self._admitted(pairs[0], entries, pairs[1])]

        for scope in np.flatnonzero(n_pairs >= _MIN_PAIRS_FOR_MATMUL):
            prompt_idx, entry_idx = (
                side[scope].values.to_numpy() for side in (self.askers, entry_lists)
            )
            if (
                self.k
                and len(entry_idx) > _STRIPES_PER_HIT * self.k
                and not self.conditions
            ):
                chunks = iter_slices(entry_idx, _ENTRIES_PER_DUPLICATE_CHECK)
                entry_idx = np.hstack(
                    [
                        _drop_excess_duplicates(entries.vectors, c, self.k)
                        for c in chunks
                    ]
                )
            is_large = np.greater_equal(
                (len(prompt_idx), len(entry_idx)), _MIN_SHAPE_FOR_WORD_COUNTS
            ).all()
            if self.prompts.is_sparse and is_large:
                yield from self._added(scope, prompt_idx, entries, entry_idx)
            else:
                yield from self._multiplied(prompt_idx, entries, entry_idx)

    def _added(
        self, scope: int, prompt_idx: np.ndarray, entries: Block, entry_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidates by summing word counts. Fall back to matmul if either side has none."""
        if scope not in self.counted:
            self.counted[scope] = PromptCounts(self.prompts.vectors, prompt_idx)
        prompt_counts = self.counted[scope]
        entry_counts = EntryCounts(entries.vectors, entry_idx)
        yield from prompt_counts.possible_hits(entry_counts, self.floors, self.k)
        yield from self._multiplied(prompt_counts.rows, entries, entry_counts.others)
        is_zero = self.prompts.lengths[prompt_counts.others] == 0
        yield from self._multiplied(prompt_counts.others[~is_zero], entries, entry_idx)
        yield from self._multiplied(
            prompt_counts.others[is_zero], entries, entry_idx[: self.k]
        )

    def _multiplied(
        self, prompt_idx: np.ndarray, entries: Block, entry_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        for columns in iter_slices(entry_idx, _MATMUL_SHAPE[1]):
            vectors = entries.vectors[columns]
            norms = entries.lengths[columns]
            for rows in iter_slices(prompt_idx, _MATMUL_SHAPE[0]):
                is_eligible = self._admitted(rows[:, None], entries, columns)
                candidate_rows, positions = self._possible_hits(
                    rows, vectors, norms, is_eligible
                )
                yield np.stack([candidate_rows, columns[positions]])

    def _admitted(
        self, prompt_idx: np.ndarray, entries: Block, entry_idx: np.ndarray
    ) -> np.ndarray:
        pairs = self.prompts.rows, prompt_idx, entries.rows, entry_idx
        masks = (condition.admits(*pairs) for condition in self.conditions)
        shape = np.broadcast_shapes(prompt_idx.shape, entry_idx.shape)
        return np.broadcast_to(reduce(np.logical_and, masks, True), shape)

    def _possible_hits(
        self,
        rows: np.ndarray,
        entries: np.ndarray,
        entry_norms: np.ndarray,
        is_eligible: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return prompt indices and entry positions of possible hits, allowing for rounding error."""
        norms = self.prompts.lengths[rows]
        max_entry_norm = entry_norms.max()
        magnitude = (
            (norms + max_entry_norm) ** 2
            if self.metric == L2
            else norms * max_entry_norm
        )
        dtype = np.float32 if magnitude.max() < 1e30 else np.float64
        approx = np.matmul(self.prompts.vectors[rows], entries.T, dtype=dtype)
        if self.metric == L2:
            approx *= 2
            approx -= (entry_norms**2).astype(dtype)
            approx -= (norms**2).astype(dtype)[:, None]
        if self.conditions:
            approx[~is_eligible] = -np.inf
        elif self.k and self.metric != L2:
            # A zero vector scores the same against every entry, so only the first k can be hits.
            approx[norms == 0, self.k :] = -np.inf
        limits = np.finfo(dtype)
        error = (entries.shape[1] + 4) * (
            float(limits.eps) * magnitude + float(limits.tiny)
        )

        if not (
            has_candidates := approx.max(axis=1) >= self.floors[rows] - error
        ).all():
            rows = rows[has_candidates]
            approx = approx[has_candidates]
            error = error[has_candidates]
        if self.k and len(entries) > self.k and len(rows):
            lower_bound = _kth_score_lower_bound(approx, self.k) - error
            self.floors[rows] = np.maximum(self.floors[rows], lower_bound)
        is_candidate = (
            approx
            >= (self.floors[rows] - error).clip(limits.min).astype(dtype)[:, None]
        )
        row_positions, entry_positions = np.divmod(
            np.flatnonzero(is_candidate), len(entries)
        )
        return rows[row_positions], entry_positions

    def _exact_scores(
        self, prompt_idx: np.ndarray, entries: Block, entry_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(prompt_idx))
        for start in range(0, len(scores), _PAIRS_PER_RESCORE):
            chunk = slice(start, start + _PAIRS_PER_RESCORE)
            left = self.prompts.vectors[prompt_idx[chunk]]
            right = entries.vectors[entry_idx[chunk]]
            if self.metric == L2:
                left = np.subtract(left, right, dtype=np.float64)
                right = -left
            scores[chunk] += row_products(left, right)
        return scores


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th best score, using the maxima of column stripes."""
    n_stripes = min(scores.shape[1], _STRIPES_PER_HIT * k)
    trimmed = scores[:, : scores.shape[1] // n_stripes * n_stripes]
    return np.partition(
        trimmed.reshape(len(scores), -1, n_stripes).max(axis=1), -k, axis=1
    )[:, -k]


def _drop_excess_duplicates(
    vectors: np.ndarray, rows: np.ndarray, k: int
) -> np.ndarray:
    """Keep the first k rows per distinct vector, since later duplicates cannot reach the top k."""
    buffers = [None, pa.py_buffer(vectors[rows])]
    packed = pa.Array.from_buffers(pa.binary(vectors[0].nbytes), len(rows), buffers)
    codes = packed.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return rows[np.sort(order[_positions_in_runs(codes[order]) < k])]


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _batch_candidates(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    pending, n_pairs = [], 0
    for pairs in candidates:
        pending.append(pairs)
        n_pairs += pairs.shape[1]
        if n_pairs >= _PAIRS_PER_OUTPUT:
            yield np.hstack(pending)
            pending, n_pairs = [], 0
    if n_pairs:
        yield np.hstack(pending)
