"""Tests for data movement when searching an index with many prompts, using synthetic vectors."""

import numpy as np
import pytest

from tests.support import get_query_plan, collect_sorted_rows
from tests.test_split_cells import EMBEDDING_DIM, random_rows
from visitlore.operators import approximate, similarity
from visitlore.operators.approximate import ApproximateIndex
from visitlore.operators.blocks import Selection
from visitlore.sources.workspace import materialize


@pytest.fixture
def stored_plans(monkeypatch):
    plans = {}

    def materialize_spy(df, label):
        plans[label] = get_query_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(approximate, "materialize", materialize_spy)
    return plans


def test_large_prompt_set_selects_same_probes_without_shuffle(
    spark, tmp_path, stored_plans, request, monkeypatch
):
    index = ApproximateIndex(
        spark, str(tmp_path), EMBEDDING_DIM, max_cells=80, part_size=8
    )
    index.build(random_rows(spark, "record_id", np.arange(1_000).astype(str)))
    layout = index._layout(index._state())
    # The first prompt is a zero vector, so all index parts tie on score for it.
    scaled_embedding_sql = (
        "transform(embedding, x -> float(x * prompt_id / 40)) AS embedding"
    )
    prompts_df = random_rows(spark, "prompt_id", np.arange(40)).selectExpr(
        "prompt_id", scaled_embedding_sql
    )

    def collect_probes(n_best, use_score_floor):
        probes_df = index._probes(
            approximate.with_score_floor(prompts_df, 0.4),
            layout,
            3.1,
            n_best,
            use_score_floor,
        )
        return collect_sorted_rows(probes_df, "prompt_id", "explode(scopes)")

    probe_configs = [(8, False), (0, True), (8, True)]
    expected = [collect_probes(*config) for config in probe_configs]
    request.getfixturevalue("no_broadcasts")
    assert [collect_probes(*config) for config in probe_configs] == expected and all(
        expected
    )
    assert "Exchange" not in stored_plans["probes"] and "in-cells" not in stored_plans

    monkeypatch.setattr(approximate, "_MOST_SENT_PARTS", 10)
    assert (
        collect_probes(0, True) == expected[1] and "Exchange" in stored_plans["probes"]
    )


def test_prompts_with_many_scopes_are_not_replicated_regardless_of_block_count(
    spark, request, monkeypatch
):
    df = spark.range(200, numPartitions=1).selectExpr(
        "id", "array(float(id)) AS embedding"
    )
    prompts_df = df.selectExpr(
        "id AS prompt_id", "embedding", "sequence(0L, 49L) AS scopes"
    )
    entries_df = df.filter("id < 50").selectExpr(
        "id AS record_id", "embedding", "id AS scope"
    )
    options = {"selection": Selection(threshold=8e3), "ranked": False, "width": 1}
    expected = collect_sorted_rows(
        similarity.nearest(prompts_df, entries_df, **options)
    )
    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(similarity, "_FEW_COPIES", 0)
    monkeypatch.setattr(similarity, "_READS_PER_COPY", 0)
    hits_df = similarity.nearest(prompts_df, entries_df, tile_side=(4, 4), **options)
    assert (
        "tile" not in get_query_plan(hits_df)
        and collect_sorted_rows(hits_df) == expected != []
    )
