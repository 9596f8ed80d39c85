"""Block nested loop join of two large tables, without replicating rows in a shuffle.

The build side is split into blocks of bounded size, and each task holds one block in memory. The
stream side is materialized once and divided into stripes, at most one per core, and each task reads
one stripe a chunk at a time. Shuffle and write volume therefore scale linearly with the table
sizes, and only read volume scales with their product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlore.sources.workspace import materialize

BlockJoinFn = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.RecordBatch]]

_CHUNK_BYTES = 8 << 20
# Chunks are large and already compressed, so a row group should hold only one or two.
_CHUNK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#content": "false",
}
# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within a task.
_ROWS_PER_TASK = 1 << 33
# Enough to balance blocks of unequal cost. More stripes would only add partial results.
_TASKS_PER_CORE = 16


def block_nested_loop_join(
    build_df: DataFrame,
    n_blocks: int,
    stream_df: DataFrame,
    meet: BlockJoinFn,
    schema: str,
) -> DataFrame:
    """Apply the join function ``meet`` to each pair of ``build_df`` block and ``stream_df`` stripe.

    The blocks are the ``n_blocks`` partitions of ``build_df``. Each must fit in a task's memory.
    """
    # A task reads one partition from each side, so it processes exactly one block.
    blocks = build_df.mapInArrow(_serialize_in_chunks, "content binary")
    blocks = blocks.selectExpr("content AS block", "spark_partition_id() AS number")
    chunks = stream_df.mapInArrow(
        partial(_serialize_in_chunks, size=_CHUNK_BYTES), "content binary"
    )
    cores = build_df.sparkSession.sparkContext.defaultParallelism
    n_stripes = min(cores, math.ceil(_TASKS_PER_CORE * cores / n_blocks))
    stripes = materialize(chunks, "chunks", **_CHUNK_WRITE_OPTIONS).coalesce(n_stripes)
    joined = stripes.hint("shuffle_replicate_nl").crossJoin(
        blocks.repartitionById(n_blocks, "number")
    )
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    task_input = joined.select(
        F.when(is_first_row, F.col("block")).alias("block"), "content"
    )
    return task_input.mapInArrow(partial(_join_stripe, meet), schema)


def _join_stripe(
    meet: BlockJoinFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass the leading block and a lazy stream of chunks to ``meet``, without retaining them."""
    values = (
        value for batch in batches for row in zip(*batch.columns) for value in row
    )
    tables = (_deserialize_chunk(value) for value in values if value.is_valid)
    block = next(tables, None)
    return iter(()) if block is None else meet(block, tables)


def _serialize_in_chunks(
    batches: Iterator[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into chunks of about ``size`` uncompressed bytes, or one chunk by default."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        rows_per_slice = (
            max(1, size * len(batch) // batch.nbytes) if size else len(batch)
        )
        for start in range(0, len(batch), rows_per_slice):
            buffer.append(batch[start : start + rows_per_slice])
            n_bytes += buffer[-1].nbytes
            if size and 2 * n_bytes >= size:
                yield _serialize_chunk(buffer)
                buffer, n_bytes = [], 0
    if buffer:
        yield _serialize_chunk(buffer)


def _serialize_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        writer.write_table(pa.Table.from_batches(batches))
    return pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _deserialize_chunk(chunk: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(chunk.as_buffer(), options=options).read_all()
