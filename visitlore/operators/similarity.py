"""Exact similarity join between a table of prompts and a table of entries.

Prompts have ``prompt_id`` and ``embedding``; entries have ``record_id`` and ``embedding``. Both
may have ``scopes``, an array of keys: an entry is then a candidate only for the prompts that it
shares a key with. Patient filters, keyword filters and the cells of an approximate index are all
scopes. Entries with a single scope may use a ``scope`` column instead. Vectors are arrays or
``packed``, and rows with an invalid vector are skipped.

Candidate pairs are never emitted as rows. Tasks multiply blocks of vectors and emit only their
hits, using one of three join strategies:

* Broadcast: if the prompts' measured size is small enough, they are broadcast and the entries are
  only scanned.
* Tiled: otherwise both sides are shuffled into tiles of bounded size. Scopes are hashed to buckets,
  and a bucket that is large on either side, such as a hot patient's, is split into a grid of tiles.
* Block nested loop: if tiling would replicate the rows many times, as when most prompts are
  compared with most entries, the entries are materialized once and scanned for each block of
  prompts. With few blocks, this is also cheaper for rows with only a few scopes, such as a
  patient's name and record number.

Word-count prompt vectors are stored in sparse form. Many more of them then fit in a block, so the
documents are read and embedded only a few times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlore.functions.vectors import (
    SparseRows,
    iter_slices,
    iter_batch_slices,
    extract_valid_vectors,
)
from visitlore.operators.balance import broadcast_limit, join_multiplied, spread
from visitlore.operators.blocks import Block, Selection, search_block
from visitlore.operators.encoders import Encoder
from visitlore.operators.ordering import with_rank
from visitlore.operators.sweeps import block_nested_loop_join
from visitlore.schemas import EMBEDDING_DIM
from visitlore.sources.pruning import MAX_IN_LIST_VALUES, filter_by_keys
from visitlore.sources.workspace import materialize

# Min and max rows per tile side. Larger tiles replicate less; the largest holds 100 MB of vectors.
TILE_SIDE = (1_024, 32_768)

# The session's broadcast limit is meant for compressed files, while prompts are measured as raw
# vectors, so they may exceed it by this factor, but never exceed the size of one tile side.
_PROMPT_BROADCAST_FACTOR = 5
_MAX_PROMPT_BROADCAST = 50 << 20
_HIT_BYTES = 64
# With fewer prompts, searching an entry costs less than shuffling it to another core.
_MIN_PROMPTS_TO_DISTRIBUTE = 2_048

_ROWS_PER_BUCKET = 2_048
_MAX_BUCKETS = 1 << 20
_MAX_TASKS = 1 << 17

# A nested loop join is considered only if tiling replicates rows and shuffles more than this many.
_FEW_COPIES = 1 << 16
# Maximum replication factor for tiling, regardless of the nested loop join's read cost.
_MAX_COPIES_PER_ROW = 4
# Reading this many stored rows costs about as much as shuffling and sorting one.
_READS_PER_COPY = 8
_BLOCK_BYTES = 24 << 20
# Bounds memory use, since a task makes several copies of each batch of entries.
_ENTRIES_PER_BATCH = 8_192

# In a word-count search, most of a task's memory goes to the prompts' hits.
_HITS_PER_BLOCK = 3 << 19
_MAX_WORD_COUNT_PROMPTS = 1 << 18
# Summing counts is efficient on large batches of entries, which are embedded in smaller slices.
_WORD_COUNT_BATCH_ROWS = 32_768
_WORD_COUNT_BATCH_BYTES = 32 << 20
_VECTORS_PER_BATCH = 2_048


def nearest(
    prompts: DataFrame,
    entries: DataFrame,
    selection: Selection,
    *,
    columns: Sequence[str] = (),
    ranked: bool = True,
    width: int = EMBEDDING_DIM,
    encoder: Encoder | None = None,
    tile_side: tuple[int, int] = TILE_SIDE,
    in_scopes: Callable[[list], Column] | None = None,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Find the nearest entries for each prompt.

    The result has ``prompt_id``, ``record_id``, ``rank``, ``score`` and the entry ``columns``.
    Ranks start at 1, ordered by descending score and then ascending ``record_id``. If ``ranked`` is
    false and there is no ``k``, ranks are omitted to avoid a sort. With an ``encoder``, entries
    need no vectors: each task embeds the ``document`` of the entries that it has prompts for.

    A prompt may set its own threshold in ``least_score``, which must not be null.
    ``in_scopes`` builds a predicate from a short list of scopes, for pushdown to the entries' store.
    ``compared`` accumulates the number of pairs that the tasks compare.
    """
    search = _SearchTask(
        selection, encoder.width if encoder else width, encoder, compared
    )
    required_cols = ["prompt_id", "embedding"], [
        "record_id",
        "document" if encoder else "embedding",
    ]
    if "least_score" in prompts.columns:
        required_cols[0].append("least_score")
    for condition in selection.conditions:
        required_cols = tuple(
            cols + extra for cols, extra in zip(required_cols, condition.columns)
        )
    prompts_df, entries_df = map(
        _select_search_columns, (prompts, entries), required_cols
    )
    prompt_stats = _measure_size(prompts_df)
    if dict(prompts_df.dtypes)["embedding"] != "binary":
        # A filter would recompute a derived vector, in a second Python worker per task.
        has_valid_dim = F.size("embedding") == search.width
        prompts_df = prompts_df.withColumn(
            "embedding", F.when(has_valid_dim, F.col("embedding"))
        )
    limit = _PROMPT_BROADCAST_FACTOR * broadcast_limit(prompts.sparkSession)
    if prompt_stats.bytes(search.width) <= min(limit, _MAX_PROMPT_BROADCAST):
        prompt_table = prompts_df.selectExpr(
            "*", "transform(scopes, s -> hash(s)) AS hashes"
        ).toArrow()
        if (
            in_scopes
            and len(scopes := pc.list_flatten(prompt_table["scopes"]).unique())
            <= MAX_IN_LIST_VALUES
        ):
            entries = entries.filter(in_scopes(scopes.to_pylist()))
            entries_df = _select_search_columns(entries, required_cols[1])
        # Documents are already repartitioned for rendering, and a scope's entries are best co-located.
        if prompt_stats.rows >= _MIN_PROMPTS_TO_DISTRIBUTE and not (
            encoder or "scope" in entries.columns
        ):
            entries_df = spread(entries_df, "record_id")
        hits = _broadcast_search(
            prompt_table, entries_df, search, _hit_schema(prompts_df, entries_df)
        )
    elif (
        search.counts_words
        and 0 < (n_blocks := search.n_blocks(prompt_stats)) <= _READS_PER_COPY
    ):
        hits = _sweep_entries(prompts_df, n_blocks, entries_df, search)
    else:
        hits = _tiled_search(prompts_df, entries_df, search, prompt_stats, tile_side)

    # A pair that shares two scopes may be duplicated across two tiles, with an identical score.
    hits = select_top_hits(
        hits, selection, ranked, may_repeat="scopes" in entries.columns
    )
    max_hits = prompt_stats.rows * selection.k if selection.k else math.inf
    return with_entry_columns(hits, entries, columns, max_hits)


def select_top_hits(
    hits: DataFrame, selection: Selection, ranked: bool = True, may_repeat: bool = False
) -> DataFrame:
    """Rank the combined hits of separate searches and keep the top ``k`` per prompt."""
    rank_order = [F.desc("score"), "record_id"]
    if selection.k:
        rank = F.dense_rank().over(Window.partitionBy("prompt_id").orderBy(*rank_order))
        hits = hits.withColumn("rank", rank).filter(f"rank <= {selection.k}").distinct()
    elif ranked:
        hits = with_rank(hits, "prompt_id", rank_order, distinct=may_repeat)
    elif may_repeat:
        hits = hits.distinct()
    return hits.select(*hits.drop("score").columns, "score")


def with_entry_columns(
    hits: DataFrame,
    entries: DataFrame,
    columns: Sequence[str],
    max_hits: float = math.inf,
) -> DataFrame:
    """Join the given entry columns onto the hits.

    If ``max_hits`` is small, the hits are broadcast to avoid shuffling the entries. If it is very
    small, the entries are also filtered by key first.
    """
    if not columns:
        return hits
    if max_hits <= MAX_IN_LIST_VALUES:
        hits = materialize(hits, "hits")
        entries = filter_by_keys(entries, hits.select("record_id"))
    projected_entries = entries.select("record_id", *columns)
    if max_hits * _HIT_BYTES <= broadcast_limit(hits.sparkSession):
        joined = projected_entries.join(F.broadcast(hits), "record_id")
    else:
        joined = join_multiplied(hits, projected_entries, "record_id")
    return joined.select(*hits.columns, *columns)


@dataclass(frozen=True)
class _SearchTask:
    """The search configuration and logic that each Spark task runs."""

    selection: Selection
    width: int
    encoder: Encoder | None
    compared: Accumulator | None

    @property
    def counts_words(self) -> bool:
        return (
            getattr(self.encoder, "counts_words", False) and self.selection.is_plain_top
        )

    def n_blocks(self, prompt_stats: _SizeStats) -> int:
        """Return the number of prompt blocks needed for each to fit in a task's memory."""
        n_dense_blocks = math.ceil(prompt_stats.bytes(self.width) / _BLOCK_BYTES)
        if not self.counts_words:
            return n_dense_blocks
        block_rows = min(_MAX_WORD_COUNT_PROMPTS, _HITS_PER_BLOCK / self.selection.k)
        return min(
            n_dense_blocks,
            math.ceil(
                max(
                    prompt_stats.rows / block_rows,
                    prompt_stats.scope_bytes / _BLOCK_BYTES,
                )
            ),
        )

    def hits(
        self, prompts: pa.Table, entries: Iterable[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        if self.counts_words:
            return self._counted_hits(prompts, entries)

        def read_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return extract_valid_vectors(rows["embedding"], self.width)

        def embed_documents(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            texts = rows["document"].combine_chunks().fill_null("")
            return np.ones(len(texts), dtype=bool), encode(texts).astype(
                np.float32, copy=False
            )

        encode = self.encoder.load() if self.encoder else None
        prompt_block = Block(prompts, "prompt_id", read_vectors)
        get_vectors = embed_documents if encode else read_vectors
        entry_batches = iter_batch_slices(entries, _ENTRIES_PER_BATCH)
        return search_block(
            prompt_block, entry_batches, get_vectors, self.selection, self.compared
        )

    def _counted_hits(
        self, prompts: pa.Table, entries: Iterable[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        def read_sparse_vectors(rows: pa.Table) -> tuple[np.ndarray, SparseRows]:
            batches = list(
                iter_batch_slices(rows["embedding"].chunks, _VECTORS_PER_BATCH)
            )
            masks = [
                np.zeros(0, bool),
                *(extract_valid_vectors(batch, self.width)[0] for batch in batches),
            ]
            vectors = SparseRows(
                (extract_valid_vectors(batch, self.width)[1] for batch in batches),
                self.width,
            )
            return np.concatenate(masks), vectors

        def embed_documents(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            texts = rows["document"].combine_chunks().fill_null("")
            vectors = np.empty((len(texts), self.width), np.float32)
            for text_slice, vector_slice in zip(
                *(iter_slices(a, _VECTORS_PER_BATCH) for a in (texts, vectors))
            ):
                vector_slice[:] = encode(text_slice)
            return np.ones(len(texts), dtype=bool), vectors

        encode = self.encoder.load()
        prompt_block = Block(prompts, "prompt_id", read_sparse_vectors)
        return search_block(
            prompt_block,
            _coalesce_batches(entries),
            embed_documents,
            self.selection,
            self.compared,
        )


def _coalesce_batches(entries: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in iter_batch_slices(entries, _VECTORS_PER_BATCH):
        buffer.append(batch)
        n_rows = n_rows + len(batch)
        n_bytes = n_bytes + batch.nbytes
        if n_rows >= _WORD_COUNT_BATCH_ROWS or n_bytes >= _WORD_COUNT_BATCH_BYTES:
            yield pa.concat_tables(buffer)
            buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.concat_tables(buffer)


class _SizeStats(NamedTuple):
    rows: int
    scopes: int
    scope_bytes: int

    def bytes(self, width: int) -> int:
        return self.rows * (4 * width + 64) + self.scope_bytes


def _measure_size(df: DataFrame) -> _SizeStats:
    agg_exprs = (
        "count(*)",
        "sum(size(scopes))",
        "sum(octet_length(CAST(scopes AS string)))",
    )
    return _SizeStats(*(value or 0 for value in df.selectExpr(*agg_exprs).first()))


def _select_search_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    if "scopes" not in rows.columns:
        rows = rows.withColumn(
            "scopes", F.array("scope" if "scope" in rows.columns else F.lit(0))
        )
    return rows.select(*columns, "scopes")


def _hit_schema(prompts: DataFrame, entries: DataFrame) -> str:
    return f"prompt_id {prompts.dtypes[0][1]}, record_id {entries.dtypes[0][1]}, score double"


def _broadcast_search(
    prompt_table: pa.Table, entries: DataFrame, search: _SearchTask, hit_schema: str
) -> DataFrame:
    """Broadcast the prompts and search each partition of entries.

    If the prompts have few scopes, entries outside them are filtered out before reaching Python.
    """
    broadcast_prompts = entries.sparkSession.sparkContext.broadcast(
        prompt_table.drop("hashes")
    )
    if (
        0
        < len(hashes := pc.list_flatten(prompt_table["hashes"]).unique())
        <= MAX_IN_LIST_VALUES
    ):
        in_list = ", ".join(map(str, hashes.to_pylist()))
        entries = entries.filter(f"exists(scopes, scope -> hash(scope) IN ({in_list}))")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search.hits(broadcast_prompts.value, map(pa.table, batches))

    return entries.mapInArrow(search_partition, hit_schema)


def _tiled_search(
    prompts: DataFrame,
    entries: DataFrame,
    search: _SearchTask,
    prompt_stats: _SizeStats,
    tile_side: tuple[int, int],
) -> DataFrame:
    spark = prompts.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # The entries are read three times. Vectors come from storage, but documents would rerun joins.
    entries = materialize(entries, "documents") if search.encoder else entries
    entry_stats = _measure_size(entries)
    # A prompt is replicated to each of its scopes' buckets, so use fewer buckets for many scopes.
    bucket_rows = min(
        TILE_SIDE[1],
        _ROWS_PER_BUCKET * max(1, prompt_stats.scopes // max(1, prompt_stats.rows)),
    )
    n_buckets = min(
        _MAX_BUCKETS, max(cores, (prompt_stats.rows + entry_stats.rows) // bucket_rows)
    )
    bucketed = (
        _explode_by_bucket(spread(prompts, "prompt_id"), n_buckets)
        .unionByName(_explode_by_bucket(entries, n_buckets), allowMissingColumns=True)
        .withColumn("is_prompt", F.expr("prompt_id IS NOT NULL"))
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        F.expr("count_if(is_prompt) AS prompts"),
        F.expr("count_if(NOT is_prompt) AS entries"),
    )
    # Safe to collect: one small row per bucket, and at most _MAX_BUCKETS buckets.
    bucket_sizes = bucket_sizes.filter("prompts > 0 AND entries > 0").toArrow()
    grids, n_tiles = _plan_tile_grids(bucket_sizes, cores, tile_side)
    shuffle_rows = np.dot(bucket_sizes["prompts"], grids["across"]) + np.dot(
        bucket_sizes["entries"], grids["down"]
    )
    n_blocks = math.ceil(prompt_stats.bytes(search.width) / _BLOCK_BYTES)
    rescan_is_cheaper = n_blocks * entry_stats.rows <= _READS_PER_COPY * shuffle_rows
    max_replication = 1 if rescan_is_cheaper else _MAX_COPIES_PER_ROW
    if shuffle_rows > max(
        _FEW_COPIES, max_replication * (prompt_stats.rows + entry_stats.rows)
    ):
        return _sweep_entries(prompts, n_blocks, entries, search)

    # A prompt goes to one row of its bucket's grid and an entry to one column, so each pair in the
    # bucket shares exactly one tile.
    tiles_expr = """if(is_prompt,
        transform(sequence(0L, across - 1), i -> first_tile + pmod(salt, down) * across + i),
        transform(sequence(0L, down - 1), i -> first_tile + i * across + pmod(salt, across)))"""
    n_tasks = min(_MAX_TASKS, max(cores, n_tiles))

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each tile's prompts, which sort first, then stream its entries against them."""
        prompts_by_tile = {}
        for side, side_batches in groupby(
            _split_by_side(batches), lambda rows: rows["side"][0].as_py()
        ):
            tile, is_entry_side = divmod(side, 2)
            if not is_entry_side:
                prompts_by_tile = {tile: pa.concat_tables(side_batches)}
            elif tile in prompts_by_tile:
                yield from search.hits(prompts_by_tile.pop(tile), side_batches)

    return (
        bucketed.join(F.broadcast(spark.createDataFrame(grids)), "bucket")
        .withColumn("salt", F.xxhash64("prompt_id", "record_id"))
        .selectExpr(
            *sorted({*prompts.columns, *entries.columns}),
            f"explode({tiles_expr}) AS tile",
        )
        .withColumn("task", F.expr(f"CAST(tile % {n_tasks} AS int)"))
        .repartitionById(n_tasks, "task")
        .withColumn("side", F.expr("2 * tile + int(prompt_id IS NULL)"))
        .sortWithinPartitions("side")
        .mapInArrow(search_tiles, _hit_schema(prompts, entries))
    )


def _split_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split the batches wherever the ``side`` value changes."""
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["side"].to_numpy(), prepend=-1)).tolist()
        yield from (
            pa.table(batch[start:stop])
            for start, stop in pairwise([*starts, len(batch)])
        )


def _sweep_entries(
    prompts: DataFrame, n_blocks: int, entries: DataFrame, search: _SearchTask
) -> DataFrame:
    """Search the entries with a block nested loop join.

    Single-scope prompts are range-partitioned by scope, so few blocks need each scope's entries.
    """
    single_scope = F.when(F.size("scopes") == 1, F.get("scopes", 0))
    blocks = prompts.repartitionByRange(
        n_blocks, single_scope, F.xxhash64("prompt_id", "scopes")
    )
    return block_nested_loop_join(
        blocks, n_blocks, entries, search.hits, _hit_schema(prompts, entries)
    )


def _explode_by_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Emit each row once per bucket that its scopes hash to, with only that bucket's scopes."""
    bucket_expr = f"pmod(xxhash64(scope), {n_buckets})"
    return rows.selectExpr(
        "*",
        f"explode(array_distinct(transform(scopes, scope -> {bucket_expr}))) AS bucket",
    ).withColumn("scopes", F.expr(f"filter(scopes, scope -> {bucket_expr} = bucket)"))


def _plan_tile_grids(
    bucket_sizes: pa.Table, cores: int, tile_side: tuple[int, int]
) -> tuple[pa.Table, int]:
    """Return each bucket's tile grid and the total tile count.

    Tiles are as large as possible while still keeping every core busy.
    """
    prompt_counts = bucket_sizes["prompts"].to_numpy()
    entry_counts = bucket_sizes["entries"].to_numpy()
    n_pairs = float(np.dot(prompt_counts.astype(float), entry_counts))
    rows_per_side = int(np.clip(math.sqrt(n_pairs / (2 * cores)), *tile_side))
    grid_rows = -(-prompt_counts // rows_per_side)
    grid_cols = -(-entry_counts // rows_per_side)
    tile_counts = grid_rows * grid_cols
    grids = {
        "down": grid_rows,
        "across": grid_cols,
        "first_tile": np.cumsum(tile_counts) - tile_counts,
    }
    return pa.table({"bucket": bucket_sizes["bucket"], **grids}), int(tile_counts.sum())
