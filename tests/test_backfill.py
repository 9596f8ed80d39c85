"""Tests for backfilling a collection without sorting or shuffling vectors on disk."""

from pyspark.sql import functions as F

from visitlore.operators.balance import input_bytes
from visitlore.sources import layouts
from visitlore.sources.stored import as_initial_snapshot


def test_uses_more_buckets_when_rows_grow_after_bucketing(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    df = as_initial_snapshot(spark.range(500 * cores).selectExpr("string(id) AS key"))
    monkeypatch.setattr(
        layouts, "_INPUT_BYTES_PER_BUCKET", 4 * input_bytes(df) // cores
    )
    base_table, enriched_table = (
        layouts.BucketedTable(spark, f"{tmp_path}/{name}", "key") for name in "ab"
    )
    base_table.replace(df)
    enriched_table.replace_with(
        df, lambda bucketed_df: bucketed_df.withColumn("document", F.repeat("key", 100))
    )
    assert len(enriched_table.read().inputFiles()) >= 2 * len(
        base_table.read().inputFiles()
    )
    assert enriched_table.current().count() == df.count()
