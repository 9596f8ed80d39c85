"""Tests for filtered search where each synthetic entry has two scopes, as with a patient filter."""

from tests.support import get_query_plan, collect_sorted_rows
from visitlore.operators.blocks import Selection
from visitlore.operators.similarity import nearest


def test_entries_are_not_shuffled_per_identifier(spark, no_broadcasts):
    prompts_df = spark.range(400).selectExpr(
        "id AS prompt_id",
        "array(1.0F) AS embedding",
        "array(if(id % 2 = 0, 'name:', 'mrn:') || id) AS scopes",
    )
    entries_df = spark.range(70_000).selectExpr(
        "id AS record_id",
        "array(float(id)) AS embedding",
        "array('name:' || id % 1000, 'mrn:' || id % 1000) AS scopes",
    )
    hits_df = nearest(prompts_df, entries_df, Selection(1), width=1)
    assert "tile" not in get_query_plan(hits_df)
    assert collect_sorted_rows(hits_df) == [
        (n, 69_000 + n, 1, 69_000 + n) for n in range(400)
    ]
