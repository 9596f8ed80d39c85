"""Run streaming queries that write to a sink one micro-batch at a time.

A sink is a callable that takes a micro-batch and its tag. Spark commits its checkpoint only after
the sink returns, and replays an interrupted batch with the same tag. Sinks write to stored tables,
which use the tag as an idempotency key, so every message is applied exactly once.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from visitlore.sources.workspace import short_lived_results

Sink = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.05


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    With a ``trigger_interval``, such as ``"30 seconds"``, the query runs until it is stopped.
    Otherwise it terminates after processing all currently available input.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint directory; the query id keeps tags unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_results(batch_df.sparkSession):
            sink(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def process_available(stream: DataFrame, sink: Sink, checkpoint_dir: str) -> None:
    """Process all currently available input, resuming from the last checkpoint."""
    start(stream, sink, checkpoint_dir).awaitTermination()


def run_batches(
    stream: DataFrame, sink: Sink, checkpoint_dir: str, max_batches: int
) -> None:
    """Process at most ``max_batches`` micro-batches, leaving remaining input for a later run."""
    n_processed = 0
    limit_reached = threading.Event()
    stop_requested = threading.Event()

    def counting_sink(batch_df: DataFrame, tag: str) -> None:
        nonlocal n_processed
        sink(batch_df, tag)
        n_processed += 1
        if n_processed >= max_batches:
            # Block after writing the final batch so that the next one cannot start.
            limit_reached.set()
            stop_requested.wait()
            while query.isActive:
                time.sleep(_POLL_SECONDS)

    query = start(stream, counting_sink, checkpoint_dir)
    try:
        while query.isActive and not limit_reached.wait(_POLL_SECONDS):
            pass
    finally:
        stop_requested.set()
        query.stop()
    if not limit_reached.is_set():
        query.awaitTermination()
