"""Tests that search tasks keep batch sizes and memory usage bounded."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tests.support import measure_peak_memory
from visitlore.functions.vectors import pack, extract_valid_vectors
from visitlore.operators import sweeps
from visitlore.operators.blocks import Selection
from visitlore.operators.encoders import embed
from visitlore.operators.similarity import nearest


def test_full_tile_is_scored_in_batches(spark, no_broadcasts):
    @dataclass(frozen=True)
    class BatchSizeEncoder:
        """Fake encoder that embeds each text as the size of its batch."""

        name, width = "counting", 1

        def load(self):
            return lambda texts: np.full((len(texts), 1), len(texts))

    prompts_df = spark.range(1).selectExpr(
        "id AS prompt_id", "array(1.0F) AS embedding"
    )
    entries_df = spark.range(30_000).selectExpr("id AS record_id", "'text' AS document")
    options = {
        "encoder": BatchSizeEncoder(),
        "tile_side": (32_768, 32_768),
        "ranked": False,
    }
    hits_df = nearest(prompts_df, entries_df, Selection(threshold=0.0), **options)
    n_hits, max_batch_size = hits_df.selectExpr(
        "count(DISTINCT record_id)", "max(score)"
    ).first()
    assert n_hits == 30_000 and max_batch_size <= 8_192


def test_sweep_releases_processed_chunks():
    chunk_bytes = 1 << 20

    def make_chunk():
        noise = np.random.default_rng(0).integers(0, 256, chunk_bytes, np.uint8)
        return sweeps._serialize_chunk([pa.record_batch({"noise": noise})])["content"]

    def generate_batches():
        yield pa.record_batch({"block": make_chunk(), "content": make_chunk()})
        for _ in range(5):
            yield pa.record_batch(
                {"block": pa.nulls(1, pa.binary()), "content": make_chunk()}
            )

    def measure_allocations(block, stripe):
        return (pa.total_allocated_bytes() - baseline_bytes for _ in stripe)

    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = list(sweeps._join_stripe(measure_allocations, generate_batches()))
    # Only one chunk should be in memory, in both compressed and decompressed form.
    assert len(allocated_bytes) == 6 and allocated_bytes[-1] < 2.5 * chunk_bytes


def test_vector_block_is_unpacked_without_extra_copies():
    vectors = np.random.default_rng(0).standard_normal((20_000, 384), np.float32)
    block = pa.chunked_array(
        [pack(vectors[:7]), pa.nulls(1, pa.binary()), pack(vectors[7:])]
    )
    valid_mask, matrix = extract_valid_vectors(block)
    assert np.flatnonzero(~valid_mask).tolist() == [7] and np.array_equal(
        matrix, vectors
    )
    proxy_pool = pa.proxy_memory_pool(default_pool := pa.default_memory_pool())
    pa.set_memory_pool(proxy_pool)
    try:
        peak_bytes = (
            measure_peak_memory(lambda: extract_valid_vectors(block))
            + proxy_pool.max_memory()
        )
    finally:
        pa.set_memory_pool(default_pool)
    assert peak_bytes < 1.5 * vectors.nbytes


def test_tile_entries_are_scored_per_arrow_batch(spark, no_broadcasts, request):
    @dataclass(frozen=True)
    class BatchSizeEncoder:
        """Fake encoder that embeds each text as the size of its batch."""

        name, width = "counting", 1

        def load(self):
            return lambda texts: np.full((len(texts), 1), len(texts))

    spark.conf.set(
        batch_size_key := "spark.sql.execution.arrow.maxRecordsPerBatch", "100"
    )
    request.addfinalizer(lambda: spark.conf.unset(batch_size_key))
    prompts_df = spark.range(1).selectExpr(
        "id AS prompt_id", "array(1.0F) AS embedding"
    )
    entries_df = spark.range(1_000).selectExpr("id AS record_id", "'text' AS document")
    hits_df = nearest(
        prompts_df,
        entries_df,
        Selection(threshold=0.0),
        encoder=BatchSizeEncoder(),
        ranked=False,
    )
    n_hits, max_batch_size = hits_df.selectExpr(
        "count(DISTINCT record_id)", "max(score)"
    ).first()
    assert n_hits == 1_000 and max_batch_size <= 100


def test_full_arrow_batch_is_embedded_in_mini_batches(spark):
    @dataclass(frozen=True)
    class BatchSizeEncoder:
        """Fake encoder that embeds each text as its integer value and the size of its batch."""

        name, width = "counting", 2

        def load(self):
            return lambda texts: np.array(
                [[int(text), len(texts)] for text in texts.to_pylist()]
            )

    input_df = spark.range(10_000, numPartitions=1).selectExpr("nullif(id, 5000) AS n")
    embedded_df = input_df.withColumn(
        "v", embed(input_df.n.cast("string"), BatchSizeEncoder())
    )
    n_aligned, max_batch_size = embedded_df.selectExpr(
        "count_if(v[0] <=> n)", "max(v[1])"
    ).first()
    assert n_aligned == 10_000 and max_batch_size <= 2_048
