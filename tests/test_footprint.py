"""Tests for the disk footprint and shuffle behaviour of stored tables."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import get_query_plan, collect_sorted_rows
from visitlore.sources.layouts import BucketedTable
from visitlore.sources.stored import as_initial_snapshot, save


def test_save_uses_zstd_regardless_of_session_codec(spark, tmp_path):
    config_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(config_key)
    spark.conf.set(config_key, "snappy")
    try:
        save(spark.range(100, numPartitions=1), str(tmp_path))
    finally:
        spark.conf.set(config_key, original_codec)
    [part_file] = Path(tmp_path).glob("*/part-*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_join_does_not_shuffle_bucketed_table(spark, tmp_path, no_broadcasts):
    table = BucketedTable(spark, str(tmp_path), "key")
    df = spark.range(50).selectExpr("string(id) AS key", "'about ' || id AS document")
    table.replace(as_initial_snapshot(df))
    joined_df = table.joinable().join(df.select("key"), "key").select(df.columns)
    assert get_query_plan(joined_df).count(") Exchange\n") == 1 and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(df)
    table.append(
        df.filter("key = '7'").selectExpr("*", "1L AS seq", "true AS deleted"), "gone"
    )
    assert collect_sorted_rows(
        table.joinable(), "key", "document"
    ) == collect_sorted_rows(df.filter("key != '7'"))
