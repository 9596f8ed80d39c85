"""File and Kafka streaming sources for change messages, requests and entries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlore.schemas import FILE_SCHEMAS, ddl
from visitlore.sources.files import Folder
from visitlore.sources.tables import read_table, table_path

# Target compressed input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 64 << 20

_MAX_KAFKA_PARTITIONS = 1 << 16
# Estimated message size, needed because the Kafka source limits micro-batches by message count.
_MESSAGE_BYTES = 256


def read_file_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    min_batch_bytes: int = 0,
) -> DataFrame:
    """Read a table in the data directory as a stream, starting from its oldest file."""
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(ddl(FILE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", _compute_batch_bytes(spark, min_batch_bytes)
        )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def replay_stream(
    spark: SparkSession, data_dir: str, name: str, batches: int
) -> DataFrame:
    """Replay an archived table in at most ``batches`` micro-batches of whole files."""
    n_files = len(read_table(spark, data_dir, name).inputFiles())
    return read_file_stream(spark, data_dir, name, math.ceil(n_files / batches))


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    min_batch_bytes: int = 0,
    **options: str,
) -> DataFrame:
    """Stream change messages from Kafka, starting at the earliest offset on the first run.

    Reads are parallelized across all cores, even for a single-partition topic. Requires Spark's
    Kafka connector on the classpath.
    """
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .option(
            "maxOffsetsPerTrigger",
            _compute_batch_bytes(spark, min_batch_bytes) // _MESSAGE_BYTES,
        )
        .options(**options)
        .load()
    )
    return kafka_to_change_messages(records)


def kafka_to_change_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``change_message`` schema.

    All changes to a row go to the same partition, so they are ordered by offset. The partition
    number is included only to make ``seq`` unique within a topic.
    """
    return records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias("seq"),
        "topic",
        F.expr(
            "timestampadd(MICROSECOND, unix_micros(timestamp), timestamp_ntz'1970-01-01')"
        ).alias("logged_at"),
        F.col("value").cast("string").alias("value"),
    )


def _compute_batch_bytes(spark: SparkSession, min_bytes: int) -> int:
    return max(min_bytes, spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE)
