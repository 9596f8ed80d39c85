import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCS_SCHEMA, write_table_dir, generate_prose
from tests.support import assert_matches_sql, get_query_plan, collect_sorted_rows
from visitlore.llm import filter_audit, jobs, jobs_sql

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def test_audit_matches_sql_for_every_filter_order(spark, sample_dir, no_broadcasts):
    audit = jobs.filter_interactions(spark, sample_dir)
    assert_matches_sql(audit, jobs_sql.FILTER_INTERACTIONS, sample_dir)


def test_audit_matches_sql_for_boundary_cases_and_long_texts(spark, tmp_path):
    words = [f"w{n}" for n in range(200)]
    long_text = generate_prose(0, 200_000)
    texts = [
        " ".join(word_list)
        for word_list in (words, words[1:], words * 2, [*words * 2, "w0"])
    ]
    texts += [
        "A" + "é" * 49,
        "A" + "é" * 48,
        long_text,
        long_text,
        f"{long_text}|",
        None,
        "",
    ]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    write_table_dir(labels, tmp_path, "labels")
    docs = spark.createDataFrame(
        [(n, text, str(n)) for n, text in enumerate(texts)], DOCS_WITH_SOURCE_SCHEMA
    )
    audit = jobs.filter_interactions(spark, write_table_dir(docs, tmp_path))
    assert_matches_sql(audit, jobs_sql.FILTER_INTERACTIONS, tmp_path)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.lit(7).cast("long"))
    rows = [
        (1, "a", "x"),
        (2, "b", "x"),
        (3, "a", "y"),
        (None, "a", None),
        (1, "a", "x"),
    ]
    counts_df = filter_audit.count_failure_combinations(
        spark.createDataFrame(rows, DOCS_WITH_SOURCE_SCHEMA), []
    )
    assert collect_sorted_rows(counts_df) == [("", 0, 1), ("x", 0, 3), ("y", 1, 1)]


def test_large_duplicate_group_does_not_skew_join_partitions(spark):
    text_expr = "if(id % 3 = 0, string(id), 'copied')"
    texts = spark.range(30_000).selectExpr(
        f"struct(id, xxhash64({text_expr}) AS hash) AS doc", text_expr
    )
    texts = texts.toDF("doc", "text")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        duplicates = filter_audit._find_exact_duplicates(texts, texts)
        partition_sizes = [
            size
            for _, size in duplicates.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "LeftSemi" in get_query_plan(duplicates)
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_supports_custom_filters_and_flags(spark):
    counts = [("p", 0, 5, 0), ("p", 1, 2, 1), ("p", 3, 4, 3)]
    combinations = spark.createDataFrame(
        counts, "part string, failed int, n long, rare long"
    )
    assert collect_sorted_rows(
        filter_audit.compute_order_effects(combinations, "XY").drop("part")
    ) == [
        ("XY", 1, 5, 6, 0, 2, 4, 8),
        ("XY", 2, 5, 0, 4, 0, 0, 4),
        ("YX", 1, 7, 4, 0, 0, 3, 4),
        ("YX", 2, 5, 2, 4, 2, 1, 8),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        filter_audit.compute_order_effects(combinations, "XX")


def test_empty_input_returns_no_rows(spark):
    counts_df = filter_audit.count_failure_combinations(
        spark.createDataFrame([], DOCS_WITH_SOURCE_SCHEMA), [F.lit(True)]
    )
    assert filter_audit.compute_order_effects(counts_df, "AB").isEmpty()
