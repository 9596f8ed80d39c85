"""Tests for query plans and partition balance with skewed keys and broadcast joins disabled."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_query_plan, collect_sorted_rows
from visitlore.operators import balance, keywords, ordering, similarity
from visitlore.plans import (
    evaluation,
    messages,
    search,
    training,
)

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_salts_hot_and_null_keys_without_changing_join_result(spark, fixed_partitions):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    names_df = spark.range(5000).selectExpr("id AS key", "'name ' || id AS name")
    unsalted_df = skewed_df.join(names_df, "key", "left")
    salted_df = balance.join_with_skew_handling(skewed_df, "id", {"key": names_df})
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 0.25 < max_partition_fraction(unsalted_df)
    )


def test_high_frequency_word_is_spread_across_partitions(
    spark, fixed_partitions, monkeypatch
):
    texts_df = spark.range(3000).selectExpr(
        "id", "concat('w', id, ' day ', id % 2) AS text"
    )
    phrases_df = spark.createDataFrame([("day 1",), ("day 7",)], "phrase string")
    skew_ratios = []

    def join_spy(left_df, right_df, key):
        joined_df = balance.join_multiplied(left_df, right_df, key)
        skew_ratios.append(
            max_partition_fraction(joined_df)
            / max_partition_fraction(left_df.join(right_df, key))
        )
        return joined_df

    monkeypatch.setattr(keywords, "join_multiplied", join_spy)
    assert keywords.mentions(texts_df, ["id"], "text", phrases_df).count() == 1500
    assert len(skew_ratios) == 2 and max(skew_ratios) < 0.5


def test_range_partitioned_ranks_match_single_window(spark):
    df = spark.range(6000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key",
        "least(id % 7, 2) AS score",
    )
    order_by = [F.desc("score"), "id"]
    ranked_df = ordering.with_rank(df, "key", order_by, small=0)
    expected_df = df.select(
        "id", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert collect_sorted_rows(ranked_df, "id", "rank") == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize(
    "job",
    [
        messages.redundant_write_audit,
        search.metadata_filter,
        search.keyword_filter,
        search.topk_inner_product,
        evaluation.retrieval_grade,
        training.negative_pairs,
        training.minibatch_assign,
    ],
)
def test_jobs_avoid_cross_joins_and_row_at_a_time_udfs(spark, tiny_dir, job):
    plan = get_query_plan(job(spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_partial_top_k_is_applied_before_shuffle(spark, tiny_dir, monkeypatch):
    for module in balance, similarity:
        monkeypatch.setattr(module, "materialize", lambda df, label: df)
    plan = get_query_plan(search.filtered_search(spark, tiny_dir))
    assert re.search(r"dense_rank\(.*\), 10, Partial", plan)


def test_messages_are_parsed_once_with_topic_filter_pushdown(spark, tiny_dir):
    plan = get_query_plan(messages.ingest_outcomes(spark, tiny_dir))
    assert plan.count("parseJson") == 1
    assert "EqualTo(topic,appointments.scheduler.appointment_summary)" in plan
    assert "Python" not in plan


def test_scans_prune_unused_columns(spark, tiny_dir, monkeypatch):
    # Disable materialization so that all scans appear in a single query plan.
    monkeypatch.setattr(balance, "materialize", lambda df, label: df)
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_query_plan(search.keyword_filter(spark, tiny_dir))
    )
    assert set(read_schemas) == {
        "struct<prompt_id:bigint,body:string>",
        "struct<metadata:struct<visit_template:string,study_name:string>>",
    }
