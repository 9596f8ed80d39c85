"""SparkSession builder and default configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One study or placeholder patient can account for a third of visits, so always split skewed keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting visits when AQE finds the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Half the size of the default codec for documents and vectors, and no slower to write.
    "spark.sql.parquet.compression.codec": "zstd",
    # With isolation enabled, each streaming query starts its own Python workers and class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default of 100 entries is too small to cache generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also work with externally created sessions."""
    builder = SparkSession.builder.appName("visitlore").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
