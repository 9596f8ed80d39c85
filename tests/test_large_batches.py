"""Tests for shuffle behaviour when a change batch affects too many rows to list their IDs."""

import re

from tests.support import get_query_plan, collect_sorted_rows
from visitlore.operators import changes
from visitlore.sources.layouts import SortedTable
from visitlore.sources.pruning import IdSet
from visitlore.sources.stored import as_initial_snapshot


def test_lookup_and_diff_shuffle_stored_rows_once(spark, tmp_path, no_broadcasts):
    table = SortedTable(spark, str(tmp_path), ["id"], "id")
    table.replace(
        as_initial_snapshot(spark.range(6_000).selectExpr("id", "'old' AS text"))
    )
    incoming_df = spark.range(1, 5_001).selectExpr(
        "nullif(id, 5000) AS id", "if(id = 9, 'new', 'old') AS text"
    )
    stored_df = table.lookup(IdSet.union_of(spark.range(5_000)))
    events_df = changes.difference(stored_df, incoming_df, ["id"], never_null=["id"])
    exchanges = re.findall(r"\) Exchange\nInput .*", get_query_plan(events_df))
    assert (
        len(
            [exchange for exchange in exchanges if re.search("text#|before#", exchange)]
        )
        == 1
    )
    expected = [("c", None, None), ("d", 0, None), ("u", 9, 9)]
    assert collect_sorted_rows(events_df, "op", "before.id", "after.id") == expected
