"""Tests for the output of index tasks when many synthetic vectors pass the score threshold."""

import numpy as np
import pyarrow as pa

from tests.support import get_query_plan
from visitlore.operators.ordering import sample_bottom_n, seeded_hash

EMBEDDING_DIM = 12


def test_sample_bottom_n_filters_rows_before_transfer(spark):
    df = spark.range(500).selectExpr("id", "id * 2 AS content")
    sort_key = seeded_hash(0, "a", "id")
    sample_df = sample_bottom_n(df, sort_key, 7)
    assert "Filter" in get_query_plan(sample_df) and sample_df.collect() == df.orderBy(
        sort_key
    ).take(7)
    assert sample_bottom_n(df, sort_key, 600).count() == 500
    assert (
        sample_bottom_n(df, sort_key, 0).isEmpty()
        and sample_bottom_n(df.limit(0), sort_key, 7).isEmpty()
    )
