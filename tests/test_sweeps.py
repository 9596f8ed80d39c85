"""Test that searches too large for tiling return the same hits without shuffling the entries."""

import re

import pyarrow as pa
import pytest

from tests.support import get_query_plan, collect_sorted_rows
from tests.test_similarity import (
    SELECTIONS,
    EMBEDDING_DIM,
    assert_matches_brute_force,
    make_join_inputs,
)
from visitlore.operators import similarity, sweeps
from visitlore.operators.blocks import Selection
from visitlore.operators.conditions import InInterval
from visitlore.operators.encoders import DEFAULT_ENCODER, embed

SMALL_TILES = {"tile_side": (4, 4)}


@pytest.fixture
def small_blocks(no_broadcasts, monkeypatch):
    monkeypatch.setattr(similarity, "_FEW_COPIES", 0)
    monkeypatch.setattr(similarity, "_BLOCK_BYTES", 1_000)
    monkeypatch.setattr(sweeps, "_CHUNK_BYTES", 2_000)


@pytest.mark.parametrize("selection", SELECTIONS, ids=str)
def test_nested_loop_join_matches_brute_force(spark, small_blocks, selection):
    assert_matches_brute_force(spark, *make_join_inputs(5), selection, **SMALL_TILES)


def test_unscoped_search_does_not_shuffle_entries(spark, small_blocks):
    prompts, entries = (
        spark.createDataFrame(table.drop("scopes")) for table in make_join_inputs(6)
    )
    options = {"ranked": False, "width": EMBEDDING_DIM, **SMALL_TILES}
    plan = get_query_plan(
        similarity.nearest(prompts, entries, Selection(threshold=2.0), **options)
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchanges and not re.search("record_id|content", " ".join(exchanges))
    assert "Broadcast" not in plan


def test_nested_loop_join_embeds_documents_and_applies_conditions(
    spark, request, monkeypatch
):
    prompts = spark.range(40).selectExpr(
        "id AS prompt_id", "id AS at", "'w' || id % 7 AS text"
    )
    prompts = prompts.withColumn("embedding", embed("text"))
    entries = spark.range(90).selectExpr(
        "id AS record_id",
        "'w' || id % 7 || ' v' || id AS document",
        "id AS since",
        "99 AS until",
    )
    selection = Selection(3, conditions=(InInterval("at", "since", "until"),))
    options = {"encoder": DEFAULT_ENCODER, **SMALL_TILES}
    expected = collect_sorted_rows(
        similarity.nearest(prompts, entries, selection, **options)
    )
    request.getfixturevalue("small_blocks")
    monkeypatch.setattr(similarity, "_BLOCK_BYTES", 40_000)
    result_df = similarity.nearest(prompts, entries, selection, **options)
    assert collect_sorted_rows(
        result_df
    ) == expected != [] and "tile" not in get_query_plan(result_df)


def test_one_partial_result_per_block_when_blocks_use_all_cores(spark, monkeypatch):
    def count_pairs(block, batches):
        yield pa.record_batch({"pairs": [len(block) * sum(map(len, batches))]})

    monkeypatch.setattr(sweeps, "_TASKS_PER_CORE", 1, raising=False)
    cores = spark.sparkContext.defaultParallelism
    build_df, streamed_df = (
        spark.range(n * cores, numPartitions=cores) for n in (2, 5)
    )
    joined_df = sweeps.block_nested_loop_join(
        build_df, cores, streamed_df, count_pairs, "pairs long"
    )
    assert collect_sorted_rows(joined_df) == [(2 * 5 * cores,)] * cores
