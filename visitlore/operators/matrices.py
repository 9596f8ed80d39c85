"""Aggregate, save and load fixed-size matrices, such as model weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from visitlore.functions.vectors import from_matrix, to_matrix
from visitlore.sources.stored import StoredTable

_STRIP_SCHEMA = "strip int, numbers binary"
_MAX_STRIPS = 512
_MAX_COLLECTED_BYTES = 64 << 20

_STORED_SCHEMA = "row int, weights array<double>"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
    n_partitions: int | None = None,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting matrices.

    The matrices are summed in chunks on the executors, so the driver collects only the total,
    regardless of the number of tasks. That shuffle is skipped if ``n_partitions`` shows that all
    partial matrices together are small enough to collect.
    """
    is_small = (
        n_partitions and 8 * math.prod(shape) * n_partitions <= _MAX_COLLECTED_BYTES
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_chunks = 1 if is_small else min(_MAX_STRIPS, parallelism)

    def serialize_chunk(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
        columns = {
            "strip": pa.array([chunk_id], pa.int32()),
            "numbers": [values.tobytes()],
        }
        return pa.record_batch(columns)

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(filter(len, batches)).astype(np.float64).ravel()
        for chunk_id, chunk in enumerate(np.array_split(values, n_chunks)):
            yield serialize_chunk(chunk_id, chunk)

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            np.frombuffer(blob.as_py())
            for batch in batches
            for blob in batch["numbers"]
        )
        yield serialize_chunk(key[0].as_py(), sum(chunks))

    chunks = df.mapInArrow(compute_chunks, _STRIP_SCHEMA)
    if is_small:
        matrices = (
            np.frombuffer(blob.as_buffer()) for blob in chunks.toArrow()["numbers"]
        )
        return sum(matrices, np.zeros(math.prod(shape))).reshape(shape)
    sums = chunks.groupBy("strip").applyInArrow(sum_chunks, _STRIP_SCHEMA).collect()
    if not sums:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(row.numbers) for row in sorted(sums)]).reshape(
        shape
    )


def save_matrix(spark: SparkSession, matrix: np.ndarray, path: str) -> None:
    """Write the matrix to ``path``, overwriting any existing one."""
    columns = {
        "row": np.arange(len(matrix), dtype=np.int32),
        "weights": from_matrix(np.asarray(matrix, dtype=np.float64)),
    }
    StoredTable(spark, path).replace(
        spark.createDataFrame(pa.table(columns)).coalesce(1)
    )


def load_matrix(spark: SparkSession, path: str) -> np.ndarray:
    table = StoredTable(spark, path, _STORED_SCHEMA).required()
    return to_matrix(table.read().toArrow().sort_by("row")["weights"])
