"""Approximate dense vector index: an inverted file (IVF) of k-means cells (Jégou et al., 2011).

Each entry is assigned to one cell. Oversized cells are split into parts, whose centroids are stored
in a separate table, so the index can have more centroids than fit in a task's memory.

Each cell and part stores its centroid and its entries' distance statistics, which bound the score a
prompt can reach there. A top-k search probes a few parts to establish a score floor, then probes
the parts whose bound exceeds it. A threshold-only search needs a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.functions.binding import with_column_evaluated_once
from visitlore.functions.vectors import (
    iter_batch_slices,
    pack,
    row_norms,
    row_products,
    unpack,
    extract_valid_vectors,
)
from visitlore.operators.balance import fits_broadcast, join_with_skew_handling
from visitlore.operators.blocks import L2, Selection
from visitlore.operators.cells import (
    CELL_SHIFT,
    PART_SCHEMA,
    Cells,
    assign_cells,
    shard_counts,
    split_cells,
    train_cells,
)
from visitlore.operators.conditions import InBitmap
from visitlore.operators.matrices import load_matrix, save_matrix
from visitlore.operators.search_index import (
    ROW_COLUMNS,
    SearchIndex,
    IndexState,
    with_kth_best,
)
from visitlore.operators.similarity import nearest
from visitlore.schemas import EMBEDDING_DIM
from visitlore.sources.pruning import one_of
from visitlore.sources.stored import StoredTable
from visitlore.sources.workspace import materialize, run_concurrently

# Cell for appended entries that are much farther from the nearest centroid than its own entries.
# Every prompt probes it, so the index is rebuilt before it exceeds _MAX_OUTLIER_FRACTION.
OUTLIER_CELL = -1
_OUTLIER_DISTANCE_FACTOR = 1.1
_MAX_OUTLIER_FRACTION = 0.1

# Wildcard scope, used when there are many cells and an exact search prunes fewer than half of them.
# Listing their parts would cost more than it saves, and the lists would grow with the index.
_ALL_CELLS = -2
_FEW_CELLS = 256
# A prompt with more candidate split cells than this uses the wildcard scope during part selection,
# and tracks its cells in a bitmap instead of a list.
_MOST_LISTED_SPLIT_CELLS = 64
# Maximum number of parts (50 MB of centroids) to broadcast instead of joining to a large prompt table.
_MOST_SENT_PARTS = 32_768

_ROUNDING_TOLERANCE = 1e-5
_NO_MIN_SCORE = -1e18
# Limits task memory: routing holds several values for each (prompt, cell) pair in a batch.
_PROMPTS_PER_BATCH = 128


@dataclass(frozen=True)
class ProbeConfig:
    """Probe each prompt's top ``first_parts``, plus any part whose score bound reaches its floor.

    The bound is the inner product with the part's centroid plus a margin, in standard deviations of
    the prompt's scores there: ``reach`` for top-k search, ``threshold_reach`` for threshold search.
    An ``exact`` search uses the part's full radius. It has perfect recall but prunes far less.
    """

    first_parts: int = 8
    reach: float = 2.5
    threshold_reach: float = 3.1
    exact: bool = False


class _CellLayout(NamedTuple):
    """Cells with the RMS (``spread``) and maximum (``radius``) entry-to-centroid distance."""

    cells: Cells
    spread: np.ndarray
    radius: np.ndarray
    parts: DataFrame | None


class _Parts(NamedTuple):
    """Parts sorted by ID. Each row of ``extended`` is a centroid followed by its margin and 1."""

    numbers: np.ndarray
    cells: np.ndarray
    extended: np.ndarray


class ApproximateIndex(SearchIndex):
    """An index that clusters entries by cell. Scores are exact, but some hits may be missed.

    Each task holds two rows per cell for up to ``max_cells`` cells (13 MB by default). Cells with
    more than ``part_size`` entries are split.
    """

    name = "approximate_index"
    placement = "cell int, part long"
    rows_per_page = 64

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        width: int = EMBEDDING_DIM,
        max_cells: int = 4_096,
        part_size: int = 512,
        probing: ProbeConfig = ProbeConfig(),
    ):
        super().__init__(spark, folder, width)
        self.max_cells = max_cells
        self.part_size = part_size
        self.probing = probing
        self._layouts: dict[int, _CellLayout] = {}

    def _arranged(self, rows: DataFrame, state: IndexState) -> DataFrame:
        cells = train_cells(
            rows.filter("NOT deleted"), state.n_laid_out, self.width, self.max_cells
        )
        cell_stats = np.zeros((len(cells.means), 2))
        parts = None
        if cells.sizes.max() > self.part_size:
            centroids, assigned = self._split(rows.filter("NOT deleted"), cells)
            self._parts(state).replace(
                centroids.join(_part_distance_stats(assigned), "part")
            )
            parts = self._parts(state).read()
            cell_rows = assigned.selectExpr(
                "deleted", "cell AS part", "from_cell AS distance"
            )
            deleted = _with_cell(rows.filter("deleted"), cells).select(
                *ROW_COLUMNS, "cell"
            )
            rows = assigned.unionByName(
                materialize(deleted, "deleted"), allowMissingColumns=True
            )
        else:
            rows = cell_rows = materialize(_with_cell(rows, cells), "in-cells")
        for cell, *stats in _part_distance_stats(cell_rows).collect():
            cell_stats[cell] = stats
        matrices = zip(
            [np.hstack([*cells[:-1], cell_stats]), cells.scatter], self._paths(state)
        )
        run_concurrently(
            self.spark, [partial(save_matrix, self.spark, *args) for args in matrices]
        )
        self._layouts = {state.layout: _CellLayout(cells, *cell_stats.T, parts)}
        stored = self._as_stored(rows, state)
        return stored if parts else _sort_by_cell_and_part(stored)

    def _split(self, live_rows: DataFrame, cells: Cells) -> tuple[DataFrame, DataFrame]:
        """Run ``split_cells``, then reassign entries of sharded cells to the cell's nearest part.

        Entries are first assigned to a cell; ``from_cell`` keeps their distance to its centroid.
        """
        rows = _with_cell(live_rows, cells).selectExpr(
            *ROW_COLUMNS, "cell", "distance AS from_cell"
        )
        centroids, assigned = split_cells(rows, cells, self.part_size)
        if sharded_cells := np.flatnonzero(shard_counts(cells) > 1).tolist():
            is_sharded = one_of("cell", sharded_cells)
            reassigned = _sort_by_cell_and_part(
                self._with_part(assigned.filter(is_sharded), centroids)
            )
            assigned = assigned.filter(~is_sharded).unionByName(
                materialize(reassigned, "in-parts")
            )
        return centroids, assigned

    def _extend(
        self, rows: DataFrame, n_rows: int, state: IndexState, tag: str
    ) -> bool:
        """Append entries, or return False if the index would have too many outliers.

        An entry is assigned to a cell or part only within its radius, so stored bounds stay valid.
        """
        layout = self._layout(state)
        max_distances = np.minimum(
            layout.radius, _OUTLIER_DISTANCE_FACTOR * layout.spread
        )
        rows = _with_cell(
            rows, layout.cells, layout.radius if layout.parts else max_distances
        )
        rows = materialize(rows, "in-cells")
        if layout.parts:
            limit = f"least(radius, {_OUTLIER_DISTANCE_FACTOR} * spread) AS farthest"
            rows = materialize(self._with_part(rows, layout.parts), "in-parts")
            rows = join_with_skew_handling(
                rows, "record_id", {"part": layout.parts.selectExpr("part", limit)}
            )
            inlier = F.expr("deleted OR distance <= farthest")
            rows = rows.withColumns(
                {
                    name: F.when(inlier, F.col(name)).otherwise(OUTLIER_CELL)
                    for name in ("cell", "part")
                }
            )
        state = state._replace(
            n_strays=state.n_strays + rows.filter(f"cell = {OUTLIER_CELL}").count()
        )
        if state.n_strays > _MAX_OUTLIER_FRACTION * state.n_laid_out:
            return False
        self._at(state).append(
            _sort_by_cell_and_part(self._as_stored(rows, state)), tag
        )
        return True

    def _hits(
        self, prompts: DataFrame, selection: Selection, useful: float, state: IndexState
    ) -> DataFrame:
        layout, k = self._layout(state), selection.k
        queries = with_score_floor(prompts, selection.threshold)
        n_first = self.probing.first_parts
        has_outliers = bool(state.n_strays)
        if not k:
            n_first = n_first * (not self.probing.exact)
            n_stddevs = self.probing.threshold_reach
            probes = self._probes(
                queries, layout, n_stddevs, n_first, True, has_outliers
            )
            return self._probe(probes, selection, state)

        # The first pass should cover several times k entries, or its k-th best score is a weak floor.
        part_size = min(max(1, layout.cells.sizes.mean()), self.part_size / 2)
        n_first = max(n_first, math.ceil(4 * k / part_size))
        n_stddevs = self.probing.reach
        first_probes = self._probes(
            queries, layout, n_stddevs, n_first, False, has_outliers
        )
        first_hits = materialize(
            self._probe(first_probes, selection, state), "first-hits"
        )
        queries = with_raised_score_floor(first_probes, first_hits, k, useful)
        remaining = self._probes(
            queries.withColumn("probed", F.col("scopes")), layout, n_stddevs, 0, True
        )
        return first_hits.union(self._probe(remaining, selection, state))

    def _probes(
        self,
        prompts: DataFrame,
        layout: _CellLayout,
        n_stddevs: float,
        n_best: int,
        by_floor: bool,
        include_outliers: bool = False,
    ) -> DataFrame:
        """Materialize the valid prompts with the ``scopes`` to probe, excluding ``probed`` ones.

        Selects the ``n_best`` parts by score bound and, if ``by_floor`` is set, every part whose
        bound reaches the prompt's ``floor``.
        """
        # Double the margin for split cells: both a part's centroid and its entries can be offset
        # towards the prompt.
        cells = layout.cells
        margins = n_stddevs * layout.spread * (2 if layout.parts else 1)
        if self.probing.exact:
            cells = cells._replace(scatter=np.eye(self.width))
            margins = layout.radius
        max_listed = self._most_listed(layout) if by_floor else math.inf
        route = partial(
            _with_candidate_cells, prompts, cells, margins, n_best, by_floor, max_listed
        )
        margin = F.col("radius") if self.probing.exact else n_stddevs * F.col("spread")
        if not layout.parts:
            probes = route(marked=False)
        elif not fits_broadcast(prompts) and layout.parts.count() <= _MOST_SENT_PARTS:
            probes = route(marked=False, sent=self._sent_parts(layout.parts, margin))
        else:
            probes = materialize(route(marked=by_floor), "probed-cells")
            parts = self._hopeful_parts(probes, layout.parts, margin, n_best, by_floor)
            probes = probes.drop("scopes").join(
                parts.hint("merge"), "prompt_id", "left"
            )
        outliers = f"array({OUTLIER_CELL}L)" if include_outliers else "array()"
        listed_scopes = f"array_except(coalesce(scopes, array()), probed) || {outliers}"
        scopes = f"if(is_everywhere, array({_ALL_CELLS}L), {listed_scopes}) AS scopes"
        return materialize(
            probes.selectExpr("prompt_id", "embedding", "floor", scopes), "probes"
        )

    def _most_listed(self, layout: _CellLayout) -> float:
        """Return the candidate cell count above which a prompt falls back to a full scan."""
        return (
            max(_FEW_CELLS, len(layout.radius) / 2) if self.probing.exact else math.inf
        )

    def _sent_parts(self, parts: DataFrame, margin: Column) -> Broadcast[_Parts]:
        table = parts.select(
            "part", "cell", "embedding", margin.alias("hope")
        ).toArrow()
        part_ids, cells, centroids, margins = (
            col.combine_chunks() for col in table.sort_by("part")
        )
        extended = np.column_stack(
            [unpack(centroids, self.width), margins, np.ones(len(table))]
        )
        payload = _Parts(
            part_ids.to_numpy(), cells.to_numpy(), extended.astype(np.float32)
        )
        return self.spark.sparkContext.broadcast(payload)

    def _hopeful_parts(
        self,
        probes: DataFrame,
        parts: DataFrame,
        margin: Column,
        n_best: int,
        by_floor: bool,
    ) -> DataFrame:
        """Find each prompt's candidate parts with a similarity join.

        Appending two dimensions to each vector turns ``bound - floor`` into an inner product.
        """
        extended = extend_embedding(
            self.width, F.col("deviation"), -F.col("floor") * int(by_floor)
        )
        scopes = (
            f"explode(array(bigint(cell), {_ALL_CELLS}L))"
            if by_floor
            else "bigint(cell)"
        )
        candidates = parts.select(
            F.col("part").alias("record_id"),
            extend_embedding(self.width, margin, F.lit(1.0)),
            "cell",
            F.expr(scopes).alias("scope"),
        )
        search = partial(
            nearest, probes.select("prompt_id", extended, "scopes", "marks"), candidates
        )
        make_selection = partial(
            Selection, conditions=(InBitmap("marks", "cell"),) if by_floor else ()
        )
        selections = [make_selection(n_best)] if n_best else []
        selections += [make_selection(threshold=0.0)] if by_floor else []
        hits = (
            search(sel, ranked=False, width=self.width + 2).drop("rank")
            for sel in selections
        )
        by_prompt = reduce(DataFrame.union, hits).groupBy("prompt_id")
        return by_prompt.agg(F.collect_set("record_id").alias("scopes"))

    def _probe(
        self, probes: DataFrame, selection: Selection, state: IndexState
    ) -> DataFrame:
        """Return each prompt's hits within its scopes."""
        layout = self._layout(state)
        is_full_scan = F.array_contains("scopes", _ALL_CELLS)
        if len(layout.radius) <= self._most_listed(layout):
            return self._probe_listed(probes, selection, state)
        scope = F.lit(_ALL_CELLS).cast("long").alias("scope")
        entries = self.entries.current().select("record_id", "embedding", scope)
        hits = self._probe_listed(probes.filter(~is_full_scan), selection, state)
        if (full_scan_probes := probes.filter(is_full_scan)).isEmpty():
            return hits
        return hits.union(self._compare(full_scan_probes, entries, selection, state))

    def _probe_listed(
        self, probes: DataFrame, selection: Selection, state: IndexState
    ) -> DataFrame:
        """Search the parts listed in ``scopes``, reading only the cells that contain them."""
        cells = parts = probes.selectExpr("explode(scopes) AS part").distinct()
        entries = self.entries.current()
        if self._layout(state).parts:
            parts = materialize(parts, "parts")
            cells = parts.select(F.shiftright("part", CELL_SHIFT)).distinct()
            if fits_broadcast(parts):
                entries = entries.join(F.broadcast(parts), "part", "left_semi")
        entries = entries.filter(one_of("cell", sorted(cells.toArrow()[0].to_pylist())))
        entries = entries.selectExpr("record_id", "embedding", "part AS scope")
        return self._compare(
            probes.filter("size(scopes) > 0"), entries, selection, state
        )

    def _compare(
        self,
        probes: DataFrame,
        entries: DataFrame,
        selection: Selection,
        state: IndexState,
        **options,
    ) -> DataFrame:
        options |= {"ranked": False, "width": self.width, "compared": self.compared}
        if selection.k:
            # The floor is just above the current k-th best score; lower it so ties can still be hits.
            cutoff = F.when(
                F.col("floor") > _NO_MIN_SCORE, F.col("floor") - 2 * _ROUNDING_TOLERANCE
            )
            probes = probes.withColumn("least_score", cutoff.otherwise(-math.inf))
        return nearest(probes, entries, selection, **options).drop("rank")

    def _as_stored(self, rows: DataFrame, state: IndexState) -> DataFrame:
        return rows.select(*ROW_COLUMNS, "cell", "part")

    def _with_part(self, rows: DataFrame, parts: DataFrame) -> DataFrame:
        """Add the nearest ``part`` within each row's cell and the ``distance`` to its centroid."""
        queries = rows.selectExpr(
            "record_id AS prompt_id", "embedding", "cell AS scope"
        ).dropna()
        centroids = parts.selectExpr("part AS record_id", "embedding", "cell AS scope")
        hits = nearest(
            queries, centroids, Selection(1, metric=L2), width=self.width
        ).selectExpr(
            "prompt_id AS record_id",
            "record_id AS part",
            "sqrt(abs(score)) AS distance",
        )
        return rows.drop("part", "distance").join(
            hits.hint("merge"), "record_id", "left"
        )

    def _layout(self, state: IndexState) -> _CellLayout:
        if state.layout not in self._layouts:
            cell_matrix, scatter = (
                load_matrix(self.spark, path) for path in self._paths(state)
            )
            cell_fields = np.hsplit(
                cell_matrix[:, :-2].astype(np.float32), [self.width + 1, -1]
            )
            cells = Cells(*cell_fields, scatter)
            parts = table.read() if (table := self._parts(state)).exists() else None
            self._layouts = {
                state.layout: _CellLayout(cells, *cell_matrix[:, -2:].T, parts)
            }
        return self._layouts[state.layout]

    def _paths(self, state: IndexState) -> list[str]:
        return [
            f"{self.path}/{matrix}-{state.layout}" for matrix in ("cells", "scatter")
        ]

    def _parts(self, state: IndexState) -> StoredTable:
        schema = f"{PART_SCHEMA}, spread double, radius double"
        return StoredTable(self.spark, f"{self.path}/parts-{state.layout}", schema)


def with_score_floor(prompts: DataFrame, threshold: float | None) -> DataFrame:
    """Add the ``floor`` that a score bound must reach and an empty ``probed`` array."""
    floor = (
        _NO_MIN_SCORE
        if threshold is None
        else max(threshold - _ROUNDING_TOLERANCE, _NO_MIN_SCORE)
    )
    return prompts.withColumns(
        {"floor": F.lit(floor), "probed": F.array().cast("array<long>")}
    )


def with_raised_score_floor(
    prompts: DataFrame, found: DataFrame, k: int, useful: float
) -> DataFrame:
    """Raise the ``floor`` of each prompt that already has k hits in ``found``.

    The new floor is at least ``useful`` and exceeds the k-th best score, as a tie is not worth a probe.
    """
    raised = F.greatest(F.col("kth_best") + _ROUNDING_TOLERANCE, F.lit(useful))
    floor = F.greatest("floor", F.when(F.isnotnull("kth_best"), raised))
    return with_kth_best(prompts, found, k).withColumn("floor", floor)


def _sort_by_cell_and_part(rows: DataFrame) -> DataFrame:
    """Rebalance by cell and sort each partition by cell and part. A large cell may span files."""
    return rows.hint("rebalance", "cell").sortWithinPartitions("cell", "part")


def _part_distance_stats(rows: DataFrame) -> DataFrame:
    spread = F.expr("sqrt(avg(distance * distance))")
    radius = F.max("distance")
    live_rows = rows.filter("NOT deleted")
    return live_rows.groupBy("part").agg(spread.alias("spread"), radius.alias("radius"))


def _with_cell(
    rows: DataFrame, cells: Cells, max_distances: np.ndarray | None = None
) -> DataFrame:
    """Add each row's ``cell``, also used as its ``part``, and the ``distance`` to its centroid.

    Rows beyond their cell's limit in ``max_distances`` are assigned to ``OUTLIER_CELL``.
    """

    @F.arrow_udf("struct<cell: int, distance: double>")
    def assign_cell(packed: pa.Array) -> pa.Array:
        is_valid, vectors = extract_valid_vectors(packed, cells.means.shape[1])
        cell_ids = np.zeros(len(packed), np.int32)
        distances = np.zeros(len(packed))
        if len(vectors):
            cell_ids[is_valid] = labels = assign_cells(vectors, cells.sorters)
            distances[is_valid] = row_norms(vectors - cells.means[labels])
        if max_distances is not None:
            cell_ids[distances > max_distances[cell_ids]] = OUTLIER_CELL
        null_mask = pa.array(~is_valid)
        return pa.StructArray.from_arrays(
            [cell_ids, distances], ["cell", "distance"], mask=null_mask
        )

    assigned = with_column_evaluated_once(rows, "place", assign_cell("embedding"))
    return assigned.selectExpr(*ROW_COLUMNS, "place.*", "bigint(place.cell) AS part")


def _with_candidate_cells(
    prompts: DataFrame,
    cells: Cells,
    hopes: np.ndarray,
    n_best: int,
    by_floor: bool,
    most_listed: float,
    marked: bool,
    sent: Broadcast[_Parts] | None = None,
) -> DataFrame:
    """Return the valid prompts with packed embeddings and their candidate cells as ``scopes``.

    ``hopes`` holds the margin of each cell's score bound. ``deviation`` is the standard deviation of
    a prompt's scores in a cell with unit spread. A prompt with no previous probes and more than
    ``most_listed`` candidate cells gets no scopes and is flagged ``is_everywhere`` for a full scan.
    If ``marked`` is set, cells are also encoded in the ``marks`` bitmap, which replaces long lists.
    If ``sent`` provides broadcast parts, the scopes are the candidate parts of those cells instead.
    """
    centroids, scatter = cells.means, cells.scatter

    def select_cells(bounds: np.ndarray, floors: np.ndarray) -> np.ndarray:
        is_selected = by_floor & (bounds >= floors[:, None])
        top_cells = np.argpartition(-bounds, min(n_best, len(centroids) - 1))[
            :, :n_best
        ]
        np.put_along_axis(is_selected, top_cells, True, axis=1)
        return is_selected

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_matrix = np.column_stack([centroids, hopes])
        scopes = np.append(
            sent.value.numbers if sent else np.arange(len(centroids)), _ALL_CELLS
        )
        part_matrix = sent.value.extended.astype(np.float64) if sent else None
        for batch in iter_batch_slices(batches, _PROMPTS_PER_BATCH):
            is_valid, vectors = extract_valid_vectors(
                batch["embedding"], centroids.shape[1]
            )
            if not len(valid_rows := batch.drop_columns("embedding").filter(is_valid)):
                continue
            deviations = np.sqrt(np.abs(row_products(vectors @ scatter, vectors)))
            bounds = np.column_stack([vectors, deviations]) @ cell_matrix.T
            is_selected = select_cells(bounds, valid_rows["floor"].to_numpy())
            is_first_pass = valid_rows["probed"].value_lengths().to_numpy() == 0
            is_full_scan = is_first_pass & (is_selected.sum(axis=1) > most_listed)
            is_selected[is_full_scan] = False
            if sent:
                neg_floors = -valid_rows["floor"].to_numpy() * by_floor
                extended = np.column_stack([vectors, deviations, neg_floors]).astype(
                    np.float32
                )
                slack = extended @ part_matrix.T
                in_cells = is_selected.take(sent.value.cells, axis=1)
                is_top_n = _top_n_mask(np.where(in_cells, slack, -np.inf), n_best)
                is_selected = in_cells & (is_top_n | by_floor & (slack >= 0))
            bitmaps = [
                row.tobytes() if marked else b""
                for row in np.packbits(is_selected, axis=1)
            ]
            is_wildcard = marked & (
                is_selected.sum(axis=1, keepdims=True) > _MOST_LISTED_SPLIT_CELLS
            )
            prompt_idx, scope_idx = np.nonzero(
                np.hstack([is_selected & ~is_wildcard, is_wildcard])
            )
            offsets = np.searchsorted(prompt_idx, np.arange(len(valid_rows) + 1))
            yield (
                valid_rows.append_column("embedding", pack(vectors))
                .append_column("deviation", pa.array(deviations))
                .append_column("is_everywhere", pa.array(is_full_scan))
                .append_column("marks", pa.array(bitmaps))
                .append_column(
                    "scopes", pa.ListArray.from_arrays(offsets, scopes[scope_idx])
                )
            )

    base_schema = "prompt_id long, floor double, probed array<long>"
    queries = prompts.select("prompt_id", "floor", "probed", "embedding")
    added_schema = (
        "embedding binary, deviation double, is_everywhere boolean, marks binary"
    )
    return queries.mapInArrow(
        route_batches, f"{base_schema}, {added_schema}, scopes array<long>"
    )


def _top_n_mask(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the top n scores in each row, breaking ties by lowest column index."""
    if not 0 < n < scores.shape[1]:
        return np.full(scores.shape, n > 0)
    cutoff = np.partition(scores, -n, axis=1)[:, [-n]]
    mask = scores >= cutoff
    n_excess = mask.sum(axis=1) - n
    for row in np.flatnonzero(n_excess > 0):
        mask[row, np.flatnonzero(scores[row] == cutoff[row])[-n_excess[row] :]] = False
    return mask


def extend_embedding(width: int, first: Column, second: Column) -> Column:
    """Append two dimensions to the packed ``embedding`` column."""

    @F.arrow_udf("binary")
    def append_dimensions(
        packed: pa.Array, first: pa.Array, second: pa.Array
    ) -> pa.Array:
        return pack(np.column_stack([unpack(packed, width), first, second]))

    return append_dimensions("embedding", first, second).alias("embedding")
