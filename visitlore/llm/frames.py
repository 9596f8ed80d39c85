"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlore.sources.workspace import materialize_with_count, short_lived_results

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already sets a limit.

    The JVM and every Python worker retain the memory allocated for their largest batch.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")


def stage_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame to shared storage, count its rows, and clean up its shuffle files.

    Spark would otherwise keep the shuffle files of all steps until a garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_count(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Like ``stage_and_count``, but return only the DataFrame."""
    return stage_and_count(df, label)[0]


def stage_final_result(
    spark: SparkSession, steps: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run ``steps``, stage the result, and delete the intermediate tables."""
    outer_context = copy_context()
    with short_lived_results(spark):
        return outer_context.run(stage, steps(), label)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly stops Spark from coalescing partitions that are small but compute-heavy.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges, grouped by ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )
