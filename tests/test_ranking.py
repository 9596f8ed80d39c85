"""Tests for the number of shuffles needed to rank results without a top-k limit."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_sorted_rows
from visitlore.operators import ordering
from visitlore.operators.blocks import Selection
from visitlore.operators.similarity import nearest

ORDER_COLUMNS = ["score", "id"]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two hot keys (0 and null) and many small groups."""
    key_sql = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    return spark.range(6_000).selectExpr("id", key_sql, "nullif(id % 7, 3) AS score")


@pytest.fixture
def shuffles(monkeypatch):
    """Return a function listing the partitioning of score shuffles, including intermediate writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    pattern = r"\) Exchange\nInput .*score.*\nArguments: (\w+)partitioning"
    return lambda result_df: re.findall(
        pattern, "".join([*plans, get_query_plan(result_df)])
    )


def rank_with_single_window(df):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    return collect_sorted_rows(df.withColumn("rank", rank))


def test_only_large_groups_are_range_partitioned_and_rows_are_shuffled_once(
    rows, shuffles
):
    ranked_df = ordering.with_rank(rows, "key", ORDER_COLUMNS, small=100)
    sliced_files = [path for path in ranked_df.inputFiles() if "/sliced-" in path]
    assert set(
        collect_sorted_rows(rows.sparkSession.read.parquet(*sliced_files), "key")
    ) == {(None,), (0,)}
    assert shuffles(ranked_df) == [
        "range",
        "hash",
    ] and "hashpartitioning(key" in get_query_plan(ranked_df)
    assert collect_sorted_rows(ranked_df) == rank_with_single_window(rows)


@pytest.mark.parametrize("small", [100, 6_000])
def test_sort_partition_count_scales_with_row_count(rows, monkeypatch, small):
    monkeypatch.setattr(ordering, "_ROWS_PER_SORT", 500)
    ranked_df = ordering.with_rank(rows, "key", ORDER_COLUMNS, small)
    assert re.search(r"hashpartitioning\(key#\w+, 12\)", get_query_plan(ranked_df))
    assert collect_sorted_rows(ranked_df) == rank_with_single_window(rows)


def test_deduplicates_hits_without_extra_shuffle(spark, shuffles):
    id_exprs = "id % 3 AS prompt_id", "id % 3 AS record_id"
    duplicated_df = spark.range(6).selectExpr(
        *id_exprs, "array(1F) AS embedding", "array(1, 2) AS scopes"
    )
    hits_df = nearest(duplicated_df, duplicated_df, Selection(threshold=0.0), width=1)
    assert shuffles(hits_df) == ["hash"]
    assert collect_sorted_rows(hits_df) == [
        (prompt_id, n, n + 1, 1.0) for prompt_id in range(3) for n in range(3)
    ]


def test_distinct_ranking_deduplicates_small_and_large_groups(rows):
    duplicated_df = rows.union(rows.filter("id % 2 = 0")).union(
        rows.filter("id % 5 = 0")
    )
    ranked_df = ordering.with_rank(
        duplicated_df, "key", ORDER_COLUMNS, small=200, distinct=True
    )
    assert collect_sorted_rows(ranked_df) == rank_with_single_window(rows)


def test_drops_consecutive_duplicates_across_batches():
    batch_values = [[None], [None, 1], [], [1], [1, 2, 2], [3]]
    batches = (
        pa.record_batch({"n": pa.array(values, pa.int64())}) for values in batch_values
    )
    deduplicated = pa.Table.from_batches(ordering._drop_consecutive_duplicates(batches))
    assert deduplicated["n"].to_pylist() == [None, 1, 2, 3]
