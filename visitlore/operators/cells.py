"""K-means clustering of vectors into cells, and of large cells into parts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.functions.vectors import (
    iter_slices,
    iter_batch_slices,
    pack,
    row_products,
    sum_by_group,
    normalize_rows,
    unpack,
)
from visitlore.operators.matrices import sum_over_partitions
from visitlore.operators.ordering import sample_bottom_n, seeded_hash
from visitlore.sources.workspace import materialize

PART_SCHEMA = "cell int, part long, embedding binary"
# Bit offset of the cell ID within a part ID.
CELL_SHIFT = 44

_TRAINING_PASSES = 3
_PRODUCTS_PER_BATCH = 1 << 22
# Approximate upper bound on the vectors that one task splits (about 100 MB).
_ROWS_PER_SHARD = 1 << 16
_ROWS_PER_BATCH = 2_048


class Cells(NamedTuple):
    """A trained cell model. ``sorters``, ``means`` and ``sizes`` have one row per cell.

    ``sorters`` holds the vectors used for cell assignment, and ``means`` holds the centroids.
    A prompt's inner product with a centroid is its expected score in that cell.
    ``scatter`` is the within-cell covariance matrix, scaled to a trace of 1.
    """

    sorters: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    scatter: np.ndarray


def batched_inner_products(
    vectors: np.ndarray, cell_vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the inner products of ``vectors`` with ``cell_vectors`` in bounded-size batches."""
    batches = iter_slices(vectors, _PRODUCTS_PER_BATCH // len(cell_vectors))
    return (batch @ cell_vectors.T for batch in batches)


def assign_cells(vectors: np.ndarray, assignment_vectors: np.ndarray) -> np.ndarray:
    score_batches = batched_inner_products(_with_intercept(vectors), assignment_vectors)
    return np.concatenate(
        [scores.argmax(axis=1) for scores in score_batches], dtype=np.int32
    )


def train_cells(
    entries: DataFrame, n_entries: int, width: int, max_cells: int
) -> Cells:
    """Fit spherical k-means on all entries' packed vectors. ``n_entries`` may be approximate."""
    n_cells = min(max_cells, math.ceil(min(4 * math.sqrt(n_entries), n_entries / 4)))
    sampled = sample_bottom_n(entries, seeded_hash(0, "cells", "record_id"), n_cells)
    seeds = unpack(sampled.select("embedding").toArrow()[0].combine_chunks(), width)
    if not len(seeds):
        zero_arrays = (
            np.zeros((1, size), np.float32) for size in (width + 1, width, 1)
        )
        return Cells(*zero_arrays, np.eye(width) / width)
    vectors = entries.select("embedding")
    n_tasks = vectors.rdd.getNumPartitions()
    moments = _moments(vectors, width, n_tasks)
    whitening = _whitening_matrix(moments)
    sums = _with_intercept(seeds)
    for _ in range(_TRAINING_PASSES):
        sums = _cell_sums(vectors, _assignment_vectors(sums, whitening), n_tasks)
        sums = sums[sums[:, -1] > 0]
    sizes = sums[:, -1:]
    centroids = sums[:, :-1] / sums[:, -1:]
    scatter = (
        moments[:-1, :-1]
        - centroids.T @ sums[:, :-1] / sizes.sum()
        + 1e-6 * np.eye(width)
    )
    assignment_vectors = _assignment_vectors(sums, whitening)
    return Cells(
        assignment_vectors,
        centroids.astype(np.float32),
        sizes,
        scatter / scatter.trace(),
    )


def shard_counts(cells: Cells) -> np.ndarray:
    """Return the number of shards (tasks) used to split each cell."""
    return np.ceil(cells.sizes[:, 0] / _ROWS_PER_SHARD).astype(np.int32)


def split_cells(
    entries: DataFrame, cells: Cells, part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split cells into parts, and return the part centroids and the entries ordered by part.

    Parts hold about half of ``part_size`` entries. The input must have a ``cell`` column; the
    output adds the nearest ``part`` and the ``distance`` to its centroid. A cell too large for one
    task is hashed into shards. Each shard is clustered independently, so an entry is only compared
    with the parts of its own shard.
    """
    width = cells.means.shape[1]
    n_shards = F.lit(shard_counts(cells))[F.col("cell")]
    hashed = entries.withColumn("draw", seeded_hash(0, "parts", "record_id"))

    def split_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows, (cell, shard) = pa.Table.from_batches(batches).combine_chunks(), key
        means = _train_part_centroids(rows, width, part_size)
        part_ids = (cell.as_py() << CELL_SHIFT | shard.as_py() << 20) + np.arange(
            len(means)
        )
        packed_batches = iter_batch_slices(rows["embedding"].chunks, _ROWS_PER_BATCH)
        nearest = [
            _nearest_centroids(unpack(batch, width), means) for batch in packed_batches
        ]
        labels, distances = map(np.concatenate, zip(*nearest))
        assigned = (
            rows.drop_columns(["draw", "shard"])
            .append_column("part", pa.array(part_ids[labels]))
            .append_column("distance", pa.array(distances))
            .append_column("mean", pa.nulls(len(rows), pa.binary()))
        )
        for indices in iter_slices(np.argsort(labels, kind="stable"), _ROWS_PER_BATCH):
            yield from assigned.take(indices).to_batches()
        parts = pa.table(
            {"cell": pa.repeat(cell, len(means)), "part": part_ids, "mean": pack(means)}
        )
        yield from pa.concat_tables(
            [assigned[:0], parts], promote_options="default"
        ).to_batches()

    added_columns = [("part", "long"), ("distance", "double"), ("mean", "binary")]
    schema = ", ".join(map(" ".join, entries.dtypes + added_columns))
    shards = hashed.withColumn("shard", F.pmod("draw", n_shards)).groupBy(
        "cell", "shard"
    )
    combined = materialize(shards.applyInArrow(split_shard, schema), "in-parts")
    means = combined.filter("mean IS NOT NULL").selectExpr(
        "cell", "part", "mean AS embedding"
    )
    return materialize(means, "part-means"), combined.filter("mean IS NULL").drop(
        "mean"
    )


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and distance. Ties go to the lowest index."""
    centroids = centroids.astype(np.float64)
    labels = (vectors @ centroids.T - row_products(centroids, centroids) / 2).argmax(
        axis=1
    )
    residuals = vectors - centroids[labels]
    return labels, np.sqrt(row_products(residuals, residuals))


def _train_part_centroids(rows: pa.Table, width: int, part_size: int) -> np.ndarray:
    """Fit k-means, seeded with the first rows by ``draw``, on one matrix filled in batches."""
    ranks = np.argsort(np.argsort(rows["draw"].to_numpy(), kind="stable"))
    augmented = np.ones((len(rows), width + 1), np.float32)
    for indices, batch in zip(
        *(iter_slices(data, _ROWS_PER_BATCH) for data in (ranks, rows))
    ):
        augmented[indices, :-1] = unpack(batch["embedding"].combine_chunks(), width)
    centroids = augmented[: math.ceil(2 * len(rows) / part_size), :-1]
    for _ in range(_TRAINING_PASSES):
        assignment_vectors = np.column_stack(
            [centroids, (centroids**2).sum(axis=1) / -2]
        )
        labels = np.concatenate(
            [
                scores.argmax(axis=1)
                for scores in batched_inner_products(augmented, assignment_vectors)
            ]
        )
        sums = sum_by_group(labels, augmented, len(centroids))[np.unique(labels)]
        centroids = sums[:, :-1] / sums[:, -1:]
    return centroids


def _with_intercept(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows and append a 1, which acts as a count in sums and lets products centre them."""
    return np.pad(normalize_rows(vectors), ((0, 0), (0, 1)), constant_values=1)


def _assignment_vectors(sums: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    return (normalize_rows(sums @ whitening) @ whitening.T).astype(np.float32)


def _cell_sums(
    entries: DataFrame, assignment_vectors: np.ndarray, n_tasks: int
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(assignment_vectors.shape)
        for vectors in (
            unpack(batch["embedding"], assignment_vectors.shape[1] - 1)
            for batch in batches
        ):
            sums += sum_by_group(
                assign_cells(vectors, assignment_vectors),
                _with_intercept(vectors),
                len(assignment_vectors),
            )
        return sums

    return sum_over_partitions(
        entries, sum_partition, assignment_vectors.shape, n_tasks
    )


def _moments(entries: DataFrame, width: int, n_tasks: int) -> np.ndarray:
    """Return the second-moment matrix of the unit vectors, with their mean in the last row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (
            _with_intercept(unpack(batch["embedding"], width)) for batch in batches
        )
        return sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width + 1, width + 1))
        )

    moments = sum_over_partitions(
        entries, sum_partition, (width + 1, width + 1), n_tasks
    )
    return moments / moments[-1, -1]


def _whitening_matrix(moments: np.ndarray) -> np.ndarray:
    """Return a transform that centres vectors and downweights their highest-variance directions.

    Those directions encode values that many records share, such as a status. Without whitening they
    would dominate the clustering and spread the records of one patient or study across cells, even
    though prompts typically search by patient or study.
    """
    mean = moments[-1, :-1]
    variances, directions = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    scaled = directions / np.sqrt(
        np.maximum(variances, max(2 * variances.mean(), 1e-6))
    )
    return np.vstack([scaled, -mean @ scaled])
